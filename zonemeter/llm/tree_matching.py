"""Simple tree matching (Yang, 1991) over whole sibling lists, using memory roughly linear in their length."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import accumulate, pairwise

import numpy as np

# Maximum number of dynamic programming (DP) table cells held in memory. Other rows are recomputed on demand.
_HELD_CELLS = 1 << 22


@dataclass(frozen=True, eq=False, repr=False)
class Outline:
    """The structure used to match a tree of ``size`` nodes. Within a ``TreeMatcher``, equal trees share an instance."""

    tag: str
    name: str
    children: tuple["Outline", ...]
    size: int

    @property
    def labels(self) -> list[tuple[str, str]]:
        """The root's (tag, word) labels. Two roots can match if they share a label."""
        return [(self.tag, word) for word in self.name.split() or [""]]


NextRowFn = Callable[[np.ndarray, Outline], np.ndarray]


def _iter_rows_reversed(
    next_row: NextRowFn, first_row: np.ndarray, left: Sequence[Outline]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the DP table's (row, previous row) pair for each tree in ``left``, in reverse order."""
    if len(left) < 2 or len(left) * len(first_row) <= _HELD_CELLS:
        yield from pairwise(
            reversed(list(accumulate(left, next_row, initial=first_row)))
        )
        return
    mid = len(left) // 2
    yield from _iter_rows_reversed(
        next_row, reduce(next_row, left[:mid], first_row), left[mid:]
    )
    yield from _iter_rows_reversed(next_row, first_row, left[:mid])


def _group_by_label(
    outlines: Sequence[Outline],
) -> dict[tuple[str, str], list[Outline]]:
    by_label = defaultdict(list)
    for outline in dict.fromkeys(outlines):
        for label in outline.labels:
            by_label[label].append(outline)
    return by_label


def _find_candidates(
    node: Outline, by_label: dict[tuple[str, str], list[Outline]]
) -> set[Outline]:
    return {candidate for label in node.labels for candidate in by_label.get(label, ())}


class TreeMatcher:
    def __init__(self):
        self._outlines: dict[tuple, Outline] = {}
        self._totals: dict[tuple, int] = {}

    def outline(self, tag: str, name: str, children: tuple[Outline, ...]) -> Outline:
        if (key := (tag, name, children)) not in self._outlines:
            self._outlines[key] = Outline(
                *key, 1 + sum(child.size for child in children)
            )
        return self._outlines[key]

    def _table(self, right: Sequence[Outline]) -> tuple[NextRowFn, np.ndarray]:
        """Return the row recurrence and first row of the DP table of best weights against prefixes of ``right``."""
        outline_ids = {
            outline: index for index, outline in enumerate(dict.fromkeys(right))
        }
        right_ids = np.array([outline_ids[outline] for outline in right], np.intp)
        by_label = _group_by_label(right)

        @lru_cache
        def compute_weights(node: Outline) -> np.ndarray:
            weights = np.zeros(len(outline_ids), np.int32)
            for other in _find_candidates(node, by_label):
                weights[outline_ids[other]] = (
                    3 if node.name == other.name else 1
                ) + self.total(node.children, other.children)
            return weights

        def next_row(prev_row: np.ndarray, node: Outline) -> np.ndarray:
            if by_label.keys().isdisjoint(node.labels):
                return prev_row
            row = prev_row.copy()
            np.maximum(
                prev_row[1:],
                prev_row[:-1] + compute_weights(node)[right_ids],
                out=row[1:],
            )
            return np.maximum.accumulate(row)

        return next_row, np.zeros(len(right) + 1, np.int32)

    def _known_total(
        self, left: tuple[Outline, ...], right: tuple[Outline, ...]
    ) -> int | None:
        if not (left and right):
            return 0
        return (
            3 * sum(outline.size for outline in left)
            if left == right
            else self._totals.get((left, right))
        )

    def total(self, left: tuple[Outline, ...], right: tuple[Outline, ...]) -> int:
        """Return the weight of the best order-preserving matching between two lists of trees of any depth."""
        stack = [(left, right, False)]
        while stack:
            left_nodes, right_nodes, children_scored = stack.pop()
            if children_scored:
                next_row, first_row = self._table(right_nodes)
                self._totals[left_nodes, right_nodes] = int(
                    reduce(next_row, left_nodes, first_row)[-1]
                )
            elif self._known_total(left_nodes, right_nodes) is None:
                stack.append((left_nodes, right_nodes, True))
                by_label = _group_by_label(right_nodes)
                for node in set(left_nodes):
                    stack += [
                        (node.children, other.children, False)
                        for other in _find_candidates(node, by_label)
                    ]
        return self._known_total(left, right)

    def partners(
        self, left: Sequence[Outline], right: Sequence[Outline]
    ) -> dict[int, int]:
        """Return an optimal matching from indices in ``right`` to indices in ``left``. Ties go to earlier indices.

        No match weighs more than one between identical trees, so the common prefix needs no DP table.
        """
        min_len = min(len(left), len(right))
        prefix_len = next(
            (index for index in range(min_len) if left[index] is not right[index]),
            min_len,
        )
        matches = {index: index for index in range(prefix_len)}
        column = len(right) - prefix_len
        if prefix_len < min_len:
            rows = _iter_rows_reversed(
                *self._table(right[prefix_len:]), left[prefix_len:]
            )
            for index, (row, prev_row) in zip(
                reversed(range(prefix_len, len(left))), rows, strict=True
            ):
                if row[column] > prev_row[column]:
                    column = int(row.searchsorted(row[column])) - 1
                    matches[prefix_len + column] = index
        return matches
