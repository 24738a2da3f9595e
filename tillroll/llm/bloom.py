"""A Bloom filter built with Spark from a column of 64-bit hashes and probed with NumPy inside tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftrightunsigned

# Right shifts used to derive the bit positions that each hash sets.
_SHIFTS = (35, 24, 12, 0)

# A sparse filter rejects nearly all non-members on the first probe. Its size is capped at 64 MB.
_BITS_PER_HASH, _MOST_BITS = 256, 1 << 29


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of hashes with no false negatives. The false positive rate rises as it fills."""

    bits: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, rows: int) -> "BloomFilter":
        """Build a filter from a DataFrame's hash column, sized for the given number of rows."""
        num_bits = min(1 << (_BITS_PER_HASH * max(rows, 1)).bit_length(), _MOST_BITS)
        positions = array(
            *(
                shiftrightunsigned(column, shift).bitwiseAND(num_bits - 1)
                for shift in _SHIFTS
            )
        )
        nonzero_words = (
            df.select(explode(positions).alias("place"))
            .groupBy(expr("CAST(place DIV 64 AS int) AS word"))
            .agg(expr("bit_or(shiftleft(1L, CAST(place % 64 AS int))) AS bits"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, "<i8")
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint8))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        candidate_indices = np.arange(len(hashes))
        for shift in _SHIFTS:
            positions = (hashes >> np.uint64(shift)).astype(np.uint32) & np.uint32(
                8 * len(self.bits) - 1
            )
            hits = np.flatnonzero(
                self.bits.take(positions >> 3) >> (positions & 7).astype(np.uint8) & 1
                != 0
            )
            hashes = hashes[hits]
            candidate_indices = candidate_indices[hits]
        return candidate_indices
