"""Split a page into passages and extract its article once the site's template is known.

The article is the non-template text in the slot that has the most such text. Class names do not determine its location:
the ``BoilerplateLevel`` they imply only lowers the weight of the text in their subtree.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import dropwhile, pairwise
from operator import attrgetter
from typing import NamedTuple

from zonemeter.llm.dom import HEADING_TAGS, LINKS, BoilerplateLevel, Node
from zonemeter.llm.wrappers import Alignment, Slot, group_child_runs

# Elements that are part of the text flow, as opposed to its containers.
_PROSE_TAGS = frozenset("blockquote p pre".split())
_FLOW_TAGS = (
    HEADING_TAGS
    | _PROSE_TAGS
    | frozenset("caption dd dl dt figcaption figure hgroup li ol ul".split())
)
_INLINE_LINK_TAGS = HEADING_TAGS | _PROSE_TAGS | {"td"}
_LIST_ITEM_TAGS = frozenset("dd dt li".split())

# The weight of an element's text is divided by this factor once per boilerplate level.
_DISCOUNT = 8.0


def _is_prose(node: Node) -> bool:
    """Return whether an element is a paragraph, or a section with paragraphs as direct children."""
    child_tags = [child.tag for child in node.children]
    return node.tag in _PROSE_TAGS or (
        "p" in child_tags and (node.tag == "section" or child_tags[0] in HEADING_TAGS)
    )


class Step:
    """A node visited while traversing a page, with its template ``slot`` and its pre-order index, ``number``.

    ``container`` is the container of its text flow, and ``doubts`` sums its own and its ancestors' boilerplate levels.
    ``box`` is the nearest enclosing boilerplate element, which is excluded unless it contains the article.
    """

    def __init__(
        self,
        node: Node,
        slot: Slot | None,
        parent: "Step | None",
        index: int,
        is_repeated: bool,
    ):
        self.node = node
        self.slot = slot
        self.parent = parent
        self.number = index
        self.is_repeated = is_repeated
        if not parent:
            self.container = self
            self.box = None
            self.doubts = 0
            self.is_in_story = False
            self.is_set_apart = False
            return
        is_flow = node.tag in _FLOW_TAGS or (
            is_repeated and all(child.text for child in node.children)
        )
        self.container = parent.container if is_flow else self
        self.is_in_story = parent.is_in_story or node.is_story
        # A heading in the article's own header does not inherit that header's boilerplate level.
        while (
            parent.box
            and node.tag in HEADING_TAGS
            and parent.box.node.is_header
            and parent.box.is_in_story
        ):
            parent = parent.box.parent
        self.box = parent.box
        self.doubts = parent.doubts
        self.is_set_apart = parent.is_set_apart
        if node.doubt:
            self.doubts += node.doubt
            self.is_set_apart |= node.doubt == BoilerplateLevel.CERTAIN
            self.box = (
                self.box
                if node.doubt == BoilerplateLevel.HINTED and _is_prose(node)
                else self
            )

    def holds(self, other: "Step") -> bool:
        return 0 <= other.number - self.number < self.node.size


class Passage(Step):
    """The step for a text node, which inherits the context of its parent element."""

    def __init__(
        self, node: Node, slot: Slot | None, parent: Step, index: int, is_repeated: bool
    ):
        self.node = node
        self.slot = slot
        self.parent = parent
        self.number = index
        self.is_repeated = is_repeated
        self.text = node.text
        self.container = parent.container
        self.box = parent.box
        self.doubts = parent.doubts
        self.is_in_story = parent.is_in_story
        self.is_set_apart = parent.is_set_apart

    @property
    def is_heading(self) -> bool:
        return self.parent.node.tag in HEADING_TAGS

    @property
    def is_headline(self) -> bool:
        return self.parent.node.tag == "h1"

    @property
    def is_bare_link(self) -> bool:
        return self.node.tag == LINKS and self.parent.node.tag not in _INLINE_LINK_TAGS

    @property
    def may_be_content(self) -> bool:
        return not self.is_set_apart and (
            not self.is_bare_link or self.parent.node.tag in _LIST_ITEM_TAGS
        )

    @property
    def weight(self) -> float:
        if self.node.tag == LINKS:
            return 0.0
        weight = len(self.text) + 200 * self.is_headline * (
            len(self.container.node.children) > 1
        )
        return weight * (4 if self.is_in_story else 1) * _DISCOUNT**-self.doubts


class Page(NamedTuple):
    """A page's candidate content passages, and its ``title`` if the title contains a headline."""

    passages: list[Passage]
    title: str | None

    @property
    def names(self) -> list[str]:
        """Keys that identify duplicate pages regardless of ads. Unlike passage text, each starts with whitespace."""
        content_key = "".join(
            f"\n{p.text}"
            for p in self.passages
            if not p.doubts or p.parent.node.tag in _PROSE_TAGS
        )
        return [content_key, f"\t{self.title}"] if self.title else [content_key]


def _iter_passages(tree: Node, root_slot: Slot | None) -> Iterator[Passage]:
    stack = [Step(tree, root_slot, None, 0, False)]
    alignment = Alignment()
    while stack:
        if isinstance(step := stack.pop(), Passage):
            yield step
            continue
        runs, index, children = group_child_runs(step.node), step.number + 1, []
        slots = (
            alignment.child_slots(step.slot, [run[0] for run in runs])
            if root_slot
            else [None] * len(runs)
        )
        for run, slot in zip(runs, slots, strict=True):
            for node in run:
                # Skip definite boilerplate, except for headers, which may contain the article's headline.
                if (
                    not node.doubt
                    or node.doubt < BoilerplateLevel.CERTAIN
                    or node.is_header
                ):
                    children.append(
                        (Passage if node.text else Step)(
                            node, slot, step, index, len(run) > 1
                        )
                    )
                index += node.size
        stack += reversed(children)


def build_page(title: str, tree: Node, root_slot: Slot | None = None) -> Page:
    """Collect the passages of a page, aligning them with the slots under ``root_slot`` if it is given."""
    passages = list(_iter_passages(tree, root_slot))
    title_has_headline = any(p.is_headline and p.text in title for p in passages)
    return Page(
        [passage for passage in passages if passage.may_be_content],
        title if title_has_headline else None,
    )


@dataclass(frozen=True)
class PassageClassification:
    """The classification of a page's passages, by index, derived from the pages of its site.

    ``template`` passages are constant across pages, ``records`` are in repeating slots, and ``richest`` is the first
    passage in the highest-scoring slot.
    """

    template: Collection[int]
    records: Collection[int]
    richest: int


def _find_article_region(container: Step, content: list[Passage]) -> Step:
    """Expand the container with the most text to the region that covers the whole article."""
    region, step = None, container
    while step:
        region = step if step.node.tag == "article" else region
        step = step.parent
    if region:
        return region
    region = container
    other_containers = {passage.container.node for passage in content} - {
        container.node
    }
    while region.parent and region.parent.parent:
        node, siblings = region.node, region.parent.node.children
        has_same_name_sibling = (
            region is container
            and node.name
            and any(s.name == node.name for s in other_containers & set(siblings))
        )
        if not (
            has_same_name_sibling
            or region.is_repeated
            or sum(s.tag == "section" == node.tag for s in siblings) > 1
        ):
            break
        region = region.parent
    return region


def _filter_boilerplate(
    passages: list[Passage], classification: PassageClassification, region: Step
) -> Iterator[Passage]:
    """Drop template passages, and records inside a widget with a template heading, such as a comments section."""
    widget = None
    for index, passage in enumerate(passages):
        container = passage.container
        widget = widget if widget and widget.holds(passage) else None
        if index not in classification.template:
            is_record = index in classification.records and container.node.tag in (
                "article",
                "div",
            )
            if not (is_record and widget and container is not widget):
                yield passage
        elif passage.is_heading and container is not region and region.holds(container):
            widget = widget or container


def _drop_menu_items(passages: list[Passage]) -> Iterator[Passage]:
    """Drop link-only list items that look like navigation.

    An item is kept only if it follows prose and also precedes prose, is inside an article, or shares a list with prose.
    """
    prose = [passage for passage in passages if not passage.is_bare_link]
    prose_lists = {
        passage.parent.parent
        for passage in prose
        if passage.parent.node.tag in _LIST_ITEM_TAGS
    }
    for candidate in dropwhile(attrgetter("is_bare_link"), passages):
        if (
            candidate.number <= prose[-1].number
            or candidate.is_in_story
            or candidate.parent.parent in prose_lists
        ):
            yield candidate


def extract_article_text(
    passages: list[Passage], classification: PassageClassification
) -> str:
    """Return the non-template text in the region around the ``richest`` passage, with its headings."""
    main_container = passages[classification.richest].container

    def drop_boilerplate_blocks(candidates: Iterable[Passage]) -> list[Passage]:
        return [
            passage
            for passage in candidates
            if not passage.box or passage.box.holds(main_container)
        ]

    region = _find_article_region(
        main_container,
        drop_boilerplate_blocks(
            p for i, p in enumerate(passages) if i not in classification.template
        ),
    )
    content = drop_boilerplate_blocks(
        _filter_boilerplate(passages, classification, region)
    )
    if not (
        body := list(
            _drop_menu_items([passage for passage in content if region.holds(passage)])
        )
    ):
        return ""
    selected = {*body, *(passage for passage in content if passage.is_headline)}
    preceding = [
        passage
        for passage in content
        if passage.number < region.number and not passage.is_bare_link
    ]
    selected.update(
        passage
        for passage in preceding[-1:]
        if passage.is_heading and passage.parent.parent is region.parent
    )
    # Within the article, keep a heading with the text that follows it, even if it appears on every page of the site.
    for heading, following in pairwise(
        drop_boilerplate_blocks(p for p in passages if p.number > body[0].number)
    ):
        if (
            heading.is_heading
            and following in selected
            and region.holds(following)
            and heading.container.holds(following)
        ):
            selected.add(heading)
    return "\n".join(passage.text for passage in passages if passage in selected)
