"""Wrapper induction from a site's pages using simple tree matching (Yang, 1991).

The wrapper is a tree of slots. Each page is aligned with it, and unmatched nodes become new slots.
Adjacent siblings with the same shape, such as paragraphs or comments, share a slot. Trees can be arbitrarily deep,
so they are traversed iteratively and serialized as flat lists.
"""

from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter

from zonemeter.llm.dom import Node
from zonemeter.llm.tree_matching import TreeMatcher, Outline


@dataclass(eq=False, repr=False)
class Slot:
    """A node in a site's page template. Caches the alignment of each sequence of child shapes seen so far."""

    tag: str
    name: str
    children: list["Slot"] = field(default_factory=list)
    alignments: dict[tuple[int, ...], list["Slot"]] = field(default_factory=dict)


def group_child_runs(node: Node) -> list[list[Node]]:
    return [list(run) for _, run in groupby(node.children, attrgetter("shape"))]


class Alignment:
    """Aligns one tree with the slots top-down, caching subtree outlines to avoid recomputing them at each level."""

    def __init__(self):
        self._matcher = TreeMatcher()
        self._outlined: dict[Slot | Node, Outline] = {}

    def _outlines(self, trees: list[Slot] | list[Node]) -> tuple[Outline, ...]:
        stack, preorder = list(trees), []
        while stack:
            if (tree := stack.pop()) not in self._outlined:
                children = (
                    tree.children
                    if isinstance(tree, Slot)
                    else [run[0] for run in group_child_runs(tree)]
                )
                preorder.append((tree, children))
                stack += children
        for tree, children in reversed(preorder):
            self._outlined[tree] = self._matcher.outline(
                tree.tag, tree.name, tuple(map(self._outlined.get, children))
            )
        return tuple(map(self._outlined.get, trees))

    def weight(self, slot: Slot, node: Node) -> int:
        """Return the simple tree matching score: 1 per matched node, or 3 if the names are equal.

        Roots match if they have the same tag, unless their names have nothing in common.
        """
        return self._matcher.total(self._outlines([slot]), self._outlines([node]))

    def child_slots(self, slot: Slot, nodes: list[Node]) -> list[Slot]:
        """Return the slot for each child node, inserting slots for unmatched nodes after the previous match."""
        self._outlined.pop(slot, None)
        shapes = tuple(node.shape for node in nodes)
        if shapes not in slot.alignments:
            matches = self._matcher.partners(
                self._outlines(slot.children), self._outlines(nodes)
            )
            aligned_slots = []
            insertions = {}
            last_match = None
            for index, node in enumerate(nodes):
                if index in matches:
                    aligned_slots.append(last_match := slot.children[matches[index]])
                else:
                    aligned_slots.append(Slot(node.tag, node.name))
                    insertions.setdefault(last_match, []).append(aligned_slots[-1])
            merged = (
                child
                for existing in slot.children
                for child in (existing, *insertions.get(existing, ()))
            )
            slot.children, slot.alignments[shapes] = [
                *insertions.get(None, ()),
                *merged,
            ], aligned_slots
        return slot.alignments[shapes]


class Wrapper:
    def __init__(self):
        self.root = Slot("body", "")
        self._numbers = {self.root: 0}

    def number(self, slot: Slot) -> int:
        """Return a slot ID that remains stable as the wrapper grows. The root's ID is 0."""
        return self._numbers.setdefault(slot, len(self._numbers))

    def numbered_slots(self) -> list[list]:
        """Serialize the slots as ``[id, tag, name, child_ids]`` lists, with parents before their children."""
        serialized_slots, stack = [], [self.root]
        while stack:
            slot = stack.pop()
            serialized_slots.append(
                [
                    self.number(slot),
                    slot.tag,
                    slot.name,
                    list(map(self.number, slot.children)),
                ]
            )
            stack += slot.children
        return serialized_slots

    def absorb(self, serialized_slots: list[list]) -> list[int]:
        """Merge another wrapper's ``numbered_slots`` and return their IDs in this wrapper, indexed by original ID."""
        nodes = {}
        for slot_id, tag, name, child_ids in reversed(serialized_slots):
            children = [nodes[child_id] for child_id in child_ids]
            # Include the ID in the shape hash so that distinct slots are never grouped into a run.
            shape = hash((slot_id, tag, name, *(child.shape for child in children)))
            nodes[slot_id] = Node(tag, name, children=children, shape=shape)
        slots, alignment = {0: self.root}, Alignment()
        for slot_id, _, _, child_ids in serialized_slots:
            slots.update(
                zip(
                    child_ids,
                    alignment.child_slots(slots[slot_id], nodes[slot_id].children),
                    strict=True,
                )
            )
        return [self.number(slots[slot_id]) for slot_id in range(len(slots))]
