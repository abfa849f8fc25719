"""Wu-Manber multi-pattern search over sequences of integer symbols.

A block is the last few symbols ending at a cursor. The shift table gives how far the cursor can advance before that
block could be part of a pattern. When the shift is zero, patterns ending in the block are compared with the
text. The scan is vectorized: the text is split into segments, and their cursors advance in lockstep.
"""

import numpy as np

from zonemeter.llm.arrays import hash_rows, concat_ranges

_SEGMENT_LENGTH = 128
_MAX_COMPARISONS = 1 << 16


class WuManber:
    """Shift and hash tables for distinct, equal-length patterns, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray):
        self.length = patterns.shape[1]
        self._patterns = patterns
        self._block = min(3, (self.length + 1) // 2)
        self._table_bits = min(24, max(12, (8 * patterns.size).bit_length()))
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for end in range(self._block, self.length + 1):
            self._shifts[self._slots(patterns.T[end - self._block : end])] = (
                self.length - end
            )
        keys = self._bucket_keys(patterns)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def _slots(self, block_columns: np.ndarray) -> np.ndarray:
        return hash_rows(block_columns) >> np.uint64(64 - self._table_bits)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Combine the suffix's table slot with a prefix hash, which limits comparisons in large buckets."""
        bucket = self._slots(windows.T[-self._block :]) << np.uint64(
            64 - self._table_bits
        )
        return bucket | hash_rows(windows.T[: -self._block]) >> np.uint64(
            self._table_bits
        )

    def possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the inclusive end positions of candidate matches that the shift table cannot rule out."""
        cursors = np.arange(self.length - 1, len(text), _SEGMENT_LENGTH)
        limits = np.minimum(cursors + _SEGMENT_LENGTH, len(text))
        block_offsets = np.arange(1 - self._block, 1)[:, None]
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(text[cursors + block_offsets])]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        candidate_starts = self.possible_ends(text) - (self.length - 1)
        matches = []
        for starts in np.array_split(
            candidate_starts, len(candidate_starts) // _MAX_COMPARISONS + 1
        ):
            windows = text[starts[:, None] + np.arange(self.length)]
            keys = self._bucket_keys(windows)
            left = np.searchsorted(self._keys, keys)
            sizes = np.searchsorted(self._keys, keys, "right") - left
            window_ids = np.repeat(np.arange(len(keys)), sizes)
            pattern_ids = self._by_key[concat_ranges(left, sizes)]
            is_match = (windows[window_ids] == self._patterns[pattern_ids]).all(axis=1)
            matches.append(
                np.stack([starts[window_ids[is_match]], pattern_ids[is_match]])
            )
        starts, matched_pattern_ids = np.hstack(matches)
        return starts, matched_pattern_ids
