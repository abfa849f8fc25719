"""NumPy helpers for hashing and for flattened lists, where list ``i`` is ``offsets[i]:offsets[i + 1]``."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a pseudorandom bijection on unsigned 64-bit integers."""
    values = values + _INCREMENT
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash for each row of the given integer columns. The hash depends on column order."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix64(hashes ^ column.astype(np.uint64, copy=False))
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from their predecessor. The first element is always True."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct pairs from two columns of integers between 0 and 2 ** 31."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[is_run_start(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def to_list_array(
    parent_indices: np.ndarray, values: pa.Array | np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group values into ``num_lists`` lists. The values must be sorted by parent index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def concat_binary_lists(
    values: pa.LargeBinaryArray, list_offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Concatenate the byte strings of each list without copying the data."""
    _, value_offsets, data = values.buffers()
    byte_offsets = np.frombuffer(
        value_offsets, np.int64, len(values) + 1, values.offset * 8
    )[list_offsets]
    return pa.Array.from_buffers(
        values.type, len(byte_offsets) - 1, [None, pa.py_buffer(byte_offsets), data]
    )
