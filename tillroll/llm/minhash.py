"""Build shingle sets and MinHash signatures (Broder, 1997), and cluster similar sets within a task."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillroll.llm.words import (
    RaggedArray,
    sort_and_deduplicate_segments,
    mix64,
    generate_odd_multipliers,
    tokenize_whitespace,
    hash_windows,
)

Counts = int | np.ndarray | Column


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their shingle sets have a Jaccard similarity of at least ``threshold``.

    Shingles have ``shingle_words`` words and signatures have ``coordinates`` values. The false negative rate is at
    most ``miss_rate`` for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.min_collisions < 1
        ):
            raise ValueError(
                "Shingles need a word, and a threshold from 0 to 1 that the coordinates can tell"
            )

    @cached_property
    def min_collisions(self) -> int:
        """The minimum number of matching signature values for a candidate pair.

        Each value matches with probability equal to the pair's Jaccard similarity.
        """
        n, p = self.coordinates, self.threshold
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)

    @cached_property
    def tolerance(self) -> tuple[int, int]:
        """The maximum ratio of two similar sets' symmetric difference to their summed sizes, as an exact fraction."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return ((1 - threshold) / (1 + threshold)).as_integer_ratio()

    def allows(self, distance: Counts, total_size: Counts) -> Counts:
        """Return whether two sets meet the threshold, given their symmetric difference size and summed sizes."""
        numerator, denominator = self.tolerance
        return distance * denominator <= total_size * numerator

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than ``shingle_words`` yields one shingle, and a text with no words yields an empty set.
        """
        (hashes, offsets), width = tokenize_whitespace(texts).hashes, self.shingle_words
        shingles = mix64(hash_windows(hashes, range(width)))
        segments = [
            (
                shingles[start : end - width + 1]
                if end - start >= width
                else mix64(hash_windows(hashes[start:end], range(width))[:1])
            )
            for start, end in zip(offsets, offsets[1:])
        ]
        return sort_and_deduplicate_segments(segments)

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Return one MinHash signature row per set, holding its minimum value under each permutation."""
        permuted = (
            RaggedArray(sets.values * factor, sets.offsets)
            for factor in generate_odd_multipliers(self.coordinates, seed=1)
        )
        return np.column_stack([values.reduce(np.minimum) for values in permuted])


def merge_similar(
    labels: Sequence[int],
    sets: Sequence[np.ndarray],
    signatures: np.ndarray,
    num_probes: int,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Merge the labels of similar sets, and return the smallest label in each set's connected component.

    The first ``num_probes`` sets are compared with the rest, or with each other if there are no other sets. Pairs
    that already share a label are skipped, so a group of duplicates costs one comparison per member.
    """
    labels = np.array(labels)
    sizes = np.array([len(shingles) for shingles in sets])
    # Comparing only the low bits can overcount collisions, but never undercount them.
    low_bits = signatures.astype(np.uint16)
    parities = _build_parity_bitmaps(sets, 64 * (int(sizes.mean()) // 16 + 1))
    for probe in range(num_probes):
        start = num_probes if num_probes < len(sets) else probe + 1
        candidates = start + np.flatnonzero(labels[start:] != labels[probe])
        if len(candidates):
            candidates = candidates[
                (low_bits[candidates] == low_bits[probe]).sum(axis=1)
                >= similarity.min_collisions
            ]
            min_distances = np.bitwise_count(
                parities[candidates] ^ parities[probe]
            ).sum(axis=1, dtype=np.int64)
            candidates = candidates[
                similarity.allows(min_distances, sizes[candidates] + sizes[probe])
            ]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            distance = len(
                np.setxor1d(sets[probe], sets[candidate], assume_unique=True)
            )
            if similarity.allows(distance, sizes[probe] + sizes[candidate]):
                min_label, max_label = sorted((labels[probe], labels[candidate]))
                labels[labels == max_label] = min_label
                candidates = candidates[labels[candidates] != min_label]
    return labels


def _build_parity_bitmaps(sets: Sequence[np.ndarray], num_bits: int) -> np.ndarray:
    """Build bitmaps where each shingle flips one bit. Hamming distance lower-bounds the symmetric difference size."""
    counts = (
        np.bincount((shingles % np.uint64(num_bits)).view(np.int64), minlength=num_bits)
        for shingles in sets
    )
    return np.array([np.packbits(count & 1) for count in counts]).view(np.uint64)
