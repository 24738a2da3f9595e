"""Vectorized word tokenization and hashing, using NumPy on the byte buffers of Arrow arrays."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SPACE = ord(" ")

# The golden ratio as a 64-bit fraction: an odd multiplier that spreads small integers over all bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.whitespace).encode(),
    (string.ascii_lowercase + " " * len(string.whitespace)).encode(),
)
_PUNCTUATION_TO_SPACE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)


class RaggedArray(NamedTuple):
    """Variable-length segments, one per text. Segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def runs(self) -> list[np.ndarray]:
        return [
            self.values[start:end]
            for start, end in zip(self.offsets[:-1], self.offsets[1:])
        ]

    def reduce(self, ufunc: np.ufunc, dtype: type | None = None) -> np.ndarray:
        """Reduce each segment with ``ufunc``. Empty segments produce zero."""
        non_empty = np.flatnonzero(self.sizes)
        result = np.zeros(len(self.offsets) - 1, dtype or self.values.dtype)
        result[non_empty] = ufunc.reduceat(
            self.values, self.offsets[non_empty], dtype=dtype
        )
        return result

    def room(self) -> np.ndarray:
        """Return the number of values remaining in the segment at each position, including the current one."""
        return np.repeat(self.offsets[1:], self.sizes) - np.arange(len(self.values))


class TokenBatch(NamedTuple):
    """Tokens of a text batch: 64-bit ``hashes``, eight-byte prefixes (``heads``), and byte ``starts`` and ``lengths``."""

    hashes: RaggedArray
    heads: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def tokenize_whitespace(texts: pa.Array) -> TokenBatch:
    """Split texts into tokens matching ``WORD_PATTERN``, lowercasing ASCII letters only."""
    data, offsets = encode_texts(texts)
    return tokenize_bytes(
        np.frombuffer(data.tobytes().translate(_ASCII_NORMALIZATION_TABLE), np.uint8),
        offsets,
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenBatch:
    """Split texts into lowercase alphanumeric tokens, treating whitespace and punctuation as delimiters."""
    data, offsets = encode_texts(pc.utf8_lower(texts))
    data = np.frombuffer(
        bytearray(data).translate(_PUNCTUATION_TO_SPACE_TABLE), np.uint8
    )
    # In UTF-8, Latin-1 symbols start with C2, general punctuation with E2 80 and CJK punctuation with E3 80.
    symbol_idx = np.flatnonzero(data == 0xC2)
    punct_idx = np.flatnonzero(data | 1 == 0xE3)
    punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
    data[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = SPACE
    return tokenize_bytes(data, offsets)


def encode_texts(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of non-null texts, with one space appended to each."""
    empty = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    _, offsets, data = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), empty, space
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return RaggedArray(np.frombuffer(data, np.uint8, offsets[-1]), offsets)


def hash_windows(hashes: np.ndarray, offsets: range | tuple[int, ...]) -> np.ndarray:
    """Hash the tokens at the given ``offsets`` in each sliding window. Hashes of disjoint offsets are additive.

    Windows can cross text boundaries; use ``RaggedArray.room`` to find those that lie within a single text.
    """
    result = np.zeros(len(hashes), np.uint64)
    for offset, multiplier in zip(
        offsets, generate_odd_multipliers(max(offsets) + 1)[list(offsets)]
    ):
        result[: max(len(hashes) - offset, 0)] += hashes[offset:] * multiplier
    return result


def generate_odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate deterministic pseudo-random odd numbers. Multiplying by any of them permutes the 64-bit integers."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * GOLDEN_RATIO_64
    ) | np.uint64(1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a permutation in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sort_and_deduplicate_segments(segments: list[np.ndarray]) -> RaggedArray:
    """Sort and deduplicate the values within each segment. Requires at least one segment."""
    values = np.concatenate([np.sort(seg) for seg in segments])
    offsets = sizes_to_offsets([len(seg) for seg in segments])
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return RaggedArray(values[unique_idx], np.searchsorted(unique_idx, offsets))


def to_list_array(hashes: np.ndarray) -> pa.ListArray:
    """Convert a hash matrix to one Arrow list per row, for a Spark column of type ``array<long>``."""
    offsets = np.arange(len(hashes) + 1, dtype=np.int32) * hashes.shape[1]
    return pa.ListArray.from_arrays(offsets, hashes.ravel().view(np.int64))


def tokenize_bytes(data: np.ndarray, offsets: np.ndarray) -> TokenBatch:
    """Split a byte buffer on spaces and hash the tokens. Expects the layout produced by :func:`encode_texts`."""
    bounds = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = bounds[::2].copy()
    lengths = bounds[1::2] - bounds[::2]
    # Element i of this strided view is the eight bytes starting at i, so tokens are read eight bytes at a time.
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    prefixes = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    long_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_idx] - 1) // 8
    token_idx = np.repeat(long_idx, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = (
        uint64_view[starts[token_idx] + chunk_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[token_idx] - chunk_offsets, 8)]
    )
    hashes[long_idx] += RaggedArray(
        mix64(mix64(chunks) + chunk_offsets.astype(np.uint64)),
        sizes_to_offsets(n_extra_chunks),
    ).reduce(np.add)
    return TokenBatch(
        RaggedArray(hashes, np.searchsorted(starts, offsets)), prefixes, starts, lengths
    )
