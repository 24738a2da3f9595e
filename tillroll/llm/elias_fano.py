"""Elias-Fano encoding of sorted integers, with random access (Elias 1974, Fano 1971).

Each value takes about ``2 + log2(mean gap)`` bits. Its low bits are stored verbatim. Value ``i`` with high part ``h``
sets bit ``h + i`` of a bit vector, so decoding it means selecting the ``i``-th set bit. The position of every 256th
set bit is sampled to speed this up.

    count: uint32 | low width: uint32 | select samples: uint32 each | low bits | high bits     (little-endian)
"""

import numpy as np

_SAMPLE_INTERVAL = 256


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing sequence of non-negative integers."""
    values = np.asarray(values, np.int64)
    if not len(values) or values[0] < 0 or (np.diff(values) < 0).any():
        raise ValueError("Elias-Fano needs one or more ascending values from zero on")
    low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    set_bits = (values >> low_width) + np.arange(len(values))
    high_bits = np.zeros(set_bits[-1] + 1, bool)
    high_bits[set_bits] = True
    low_bits = (values[:, None] >> np.arange(low_width)) & 1
    header = np.array([len(values), low_width, *set_bits[::_SAMPLE_INTERVAL]], "<u4")
    return b"".join(
        [
            header.tobytes(),
            *(
                np.packbits(bits, bitorder="little").tobytes()
                for bits in (low_bits, high_bits)
            ),
        ]
    )


class EliasFano:
    """A random-access view over the bytes produced by :func:`encode`."""

    def __init__(self, packed: bytes):
        self._count, self._width = np.frombuffer(packed, "<u4", 2).tolist()
        self._samples = np.frombuffer(
            packed, "<u4", -(-self._count // _SAMPLE_INTERVAL), 8
        )
        bits = np.frombuffer(packed, np.uint8, offset=8 + self._samples.nbytes)
        self._low, self._high = np.split(bits, [-(-self._count * self._width // 8)])

    def __len__(self) -> int:
        return self._count

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, reading only the bits between the nearest samples."""
        if not 0 <= start < stop <= self._count:
            raise IndexError(f"No values from {start} up to {stop} among {self._count}")
        first_sample, offset = divmod(start, _SAMPLE_INTERVAL)
        last_sample = -(-stop // _SAMPLE_INTERVAL)
        first_bit = int(self._samples[first_sample])
        end_bit = (
            int(self._samples[last_sample])
            if last_sample < len(self._samples)
            else 8 * len(self._high)
        )
        set_bits = (
            first_bit
            + np.flatnonzero(_bits(self._high, first_bit, end_bit))[
                offset : offset + stop - start
            ]
        )
        low_bits = _bits(self._low, start * self._width, stop * self._width).reshape(
            stop - start, self._width
        )
        return (set_bits - np.arange(start, stop)) << self._width | low_bits @ (
            1 << np.arange(self._width)
        )


def _bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
