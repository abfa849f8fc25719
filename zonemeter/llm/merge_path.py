"""Find overlaps between two tokenizations of the same bytes using merge-path partitioning (Odeh et al., 2012).

Merging the end offsets of the A and B tokens traces a path through a grid, with one step per offset. A binary search
along a diagonal finds where the path crosses it. This splits the path into independent, equal-length segments
regardless of how the tokens are distributed, so all segments can advance in lockstep using vectorized operations.
"""

from typing import NamedTuple

import numpy as np

from zonemeter.llm.arrays import lengths_to_offsets

PIECE_STEPS = 64


class TokenLinks(NamedTuple):
    """Indices of each overlapping token pair, in order, and its ``group``. Groups end at shared token boundaries."""

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray


def find_diagonal_crossings(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Return how many A offsets the merge has consumed at each diagonal (step count). Ties go to A."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_consumed = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[is_consumed]] = mid[is_consumed] + 1
        high[active[~is_consumed]] = mid[~is_consumed]
    return low


def find_token_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, segment_steps: int = PIECE_STEPS
) -> TokenLinks:
    """Return the overlapping token pairs. Both arrays of end offsets must be increasing and end at the same offset."""
    total_steps = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, total_steps, segment_steps)
    a_cursor = find_diagonal_crossings(a_ends, b_ends, diagonals)
    a_bounds = np.concatenate([[0], a_ends, [np.iinfo(np.int64).max]])

    shape = segment_steps, len(diagonals)
    a_indices = np.empty(shape, np.int64)
    groups = np.empty(shape, np.int64)
    is_link = np.empty(shape, bool)
    closed_groups = np.zeros(len(diagonals), np.int64)
    for step in range(segment_steps):
        b_end = b_ends.take(diagonals + step - a_cursor, mode="clip")
        # A shared boundary is consumed from A first. Consuming it from B then emits no link and closes the group.
        a_indices[step], groups[step], is_link[step] = (
            a_cursor,
            closed_groups,
            a_bounds[a_cursor] < b_end,
        )
        closed_groups += ~is_link[step]
        a_cursor = a_cursor + (a_bounds[a_cursor + 1] <= b_end)

    # Convert per-segment group ids to global ones. A segment's first group continues the previous segment's open group.
    groups += lengths_to_offsets(closed_groups)[:-1]
    link_steps = np.flatnonzero(is_link.T)
    linked_a = a_indices.T.reshape(-1)[link_steps]
    return TokenLinks(linked_a, link_steps - linked_a, groups.T.reshape(-1)[link_steps])
