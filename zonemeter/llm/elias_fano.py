"""Elias-Fano encoding of a sorted sequence, using about ``2 + log2(max_value / length)`` bits per value.

The low bits of the values are bit-packed. The high bits of value ``i`` are stored as a set bit at position
``high + i`` of a bit vector, so each zero terminates a bucket of values that share the same high bits.
"""

import numpy as np

_HEADER_BYTES = 16
_WORD_DTYPE = np.dtype("<i8")


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty, non-decreasing sequence of non-negative integers as a byte array."""
    values = np.ascontiguousarray(values, _WORD_DTYPE)
    width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    upper_bits = np.zeros(len(values) + (int(values[-1]) >> width) + 2, bool)
    upper_bits[(values >> width) + np.arange(len(values))] = True
    high = np.packbits(upper_bits, bitorder="little")
    bits = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8)[:, : width // 8 + 1],
        axis=1,
        bitorder="little",
    )
    low = np.packbits(bits[:, :width], bitorder="little")
    header = np.array([width, len(high)], _WORD_DTYPE).view(np.uint8)
    return np.concatenate([header, high, low, np.zeros(_WORD_DTYPE.itemsize, np.uint8)])


class EliasFano:
    """Vectorized reader for an encoded sequence. Low bits are read in place, e.g. from a memory-mapped file.

    The select index over the upper bits is built eagerly, which is worthwhile because tasks access most entries.
    """

    def __init__(self, data: np.ndarray):
        self._width, high_bytes = np.frombuffer(
            data[:_HEADER_BYTES].tobytes(), _WORD_DTYPE
        ).tolist()
        high, low = np.split(data[_HEADER_BYTES:], [high_bytes])
        self._low_words = np.ndarray(
            len(low) - _WORD_DTYPE.itemsize + 1, _WORD_DTYPE, low, strides=(1,)
        )
        upper_bits = np.unpackbits(high, bitorder="little").view(bool)
        self._ones = np.flatnonzero(upper_bits).astype(np.int32)
        zeros = np.flatnonzero(~upper_bits)
        self._bucket_bounds = np.concatenate(
            [[0], zeros - np.arange(len(zeros))], dtype=np.int32
        )

    def __len__(self) -> int:
        return len(self._ones)

    def _low_bits(self, places: np.ndarray) -> np.ndarray:
        bit_offsets = places * self._width
        return self._low_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._ones.take(places) - places) << self._width | self._low_bits(
            places
        )

    def successor(
        self, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the first index in each range whose value is at least the target, or the range's end if none is."""
        buckets = np.minimum(targets >> self._width, len(self._bucket_bounds) - 2)
        indices = np.minimum(
            np.maximum(self._bucket_bounds.take(buckets), starts), ends
        )
        sizes = np.minimum(self._bucket_bounds.take(buckets + 1), ends) - indices
        active = np.flatnonzero(sizes > 0)
        sizes = sizes[active]
        target_low_bits = targets[active] & ((1 << self._width) - 1)
        while len(active):
            half, left = sizes >> 1, indices[active]
            is_below = self._low_bits(left + half) < target_low_bits
            indices[active] = left + is_below * (half + 1)
            sizes = (sizes - is_below) >> 1
            remaining = np.flatnonzero(sizes > 0)
            active = active[remaining]
            sizes = sizes[remaining]
            target_low_bits = target_low_bits[remaining]
        return indices
