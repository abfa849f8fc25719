"""A lenient parser that reduces HTML to a tree of block elements and the text runs between them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from html import unescape

TEXT, LINKS = "#text", "#links"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements by their role in the HTML standard: block elements, elements that only end a text run, void
# elements, and elements whose content is not readable text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup li main menu nav ol p pre section summary table td th tr ul".split()
)
_BREAK_TAGS = frozenset("body br head hr html".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# For each start tag, the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}

# Elements that the standard defines as outside the main content, and class, id or role words that suggest boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe".split()
)
# Exempt from the keyword check: headings are named after their topic, and these table elements after their position.
_CONTENT_NAMED_TAGS = HEADING_TAGS | {"caption", "th", "tr"}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PAGE_MODIFIER_PATTERN = re.compile(
    r"(?:\b(?:has|no|with|without)|(?<!\S)(?:category|tag))[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_LINK_DENSITY_THRESHOLD = 0.8


class BoilerplateLevel(IntEnum):
    """How strongly the markup indicates that an element is not part of the article."""

    NONE = 0
    # A boilerplate keyword within a longer name. This matches "ad-slot", but also "related-work".
    HINTED = 1
    # A name made up only of boilerplate keywords, or a form. Some sites still put their articles in these.
    NAMED = 2
    # An element that the standard defines as outside the main content, or a hidden element.
    CERTAIN = 3


@dataclass(eq=False, repr=False)
class Node:
    """A block element or a run of ``text``. Nodes with the same ``shape`` hash differ only in text and repetitions."""

    tag: str
    name: str = ""
    doubt: BoilerplateLevel = BoilerplateLevel.NONE
    text: str = ""
    children: list["Node"] = field(default_factory=list)
    shape: int = 0
    size: int = 1

    @property
    def is_header(self) -> bool:
        return not {"banner", "header", "masthead"}.isdisjoint(
            [self.tag, *self.name.split()]
        )

    @property
    def is_story(self) -> bool:
        """Whether the markup identifies this node as an article or an article header."""
        has_article_name = self.name != "" and not {
            "article",
            "entry",
            "post",
            "story",
        }.isdisjoint(self.name.split())
        return self.tag in ("article", "main") or (has_article_name and self.is_header)


def _create_node(tag: str, attribute_text: str) -> Node:
    level = (
        BoilerplateLevel.CERTAIN
        if tag in _BOILERPLATE_TAGS
        else BoilerplateLevel.NAMED if tag == "form" else BoilerplateLevel.NONE
    )
    if not attribute_text:
        return Node(tag, "", level)
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    name_text = _PAGE_MODIFIER_PATTERN.sub(
        "", " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    )
    tokenized_names = [
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        for name in name_text.split()
    ]
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        level = BoilerplateLevel.CERTAIN
    for words in tokenized_names:
        if tag not in _CONTENT_NAMED_TAGS and not _BOILERPLATE_WORDS.isdisjoint(words):
            level = max(
                level,
                (
                    BoilerplateLevel.NAMED
                    if _BOILERPLATE_WORDS.issuperset(words)
                    else BoilerplateLevel.HINTED
                ),
            )
    return Node(
        tag, " ".join(word for words in tokenized_names for word in words), level
    )


class _TreeBuilder:
    def __init__(self):
        self.open = [Node("body")]
        self.elements = self.open.copy()
        self._pieces: list[str] = []
        self._link_length = 0
        self._in_link = False
        self._muted: list[str] = []
        self._open_tags: Counter[str] = Counter()

    def text(self, raw: str) -> None:
        if not self._muted:
            self._pieces.append(unescape(raw))
            self._link_length += len(self._pieces[-1].strip()) if self._in_link else 0

    def end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            is_link_dense = (
                self._link_length
                and self._link_length
                >= _LINK_DENSITY_THRESHOLD * (len(text) - text.count(" "))
            )
            tag = LINKS if is_link_dense else TEXT
            self.open[-1].children.append(Node(tag, text=text, shape=hash(tag)))
        self._pieces, self._link_length, self._muted = [], 0, []

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag in _BREAK_TAGS:
            self.end_text()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif self._muted:
            self._muted += [tag] * (tag == self._muted[0])
        elif attributes and tag not in _VOID_TAGS and self.open[-1].tag != "pre":
            self._muted = (
                [tag]
                if _create_node(tag, attributes).doubt >= BoilerplateLevel.NAMED
                else []
            )

    def _start_block(self, tag: str, attributes: str) -> None:
        self.end_text()
        if self.open[-1].tag == "p" or (
            self.open[-1].tag in HEADING_TAGS and tag != "div"
        ):
            self._open_tags[self.open.pop().tag] -= 1
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        element = _create_node(tag, attributes)
        self.open[-1].children.append(element)
        self.open.append(element)
        self.elements.append(element)
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self.end_text()
            self._in_link = False
            if tag == self.open[-1].tag != "body":
                self._open_tags[self.open.pop().tag] -= 1
            else:
                self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, set())
        elif tag == "a":
            self._in_link = False
        elif tag in self._muted[:1]:
            self._muted.pop()

    def _close(self, tags: set[str], boundary_tags: set[str]) -> None:
        if not any(map(self._open_tags.get, tags)):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in boundary_tags:
                return
            if self.open[depth].tag in tags:
                while len(self.open) > depth:
                    self._open_tags[self.open.pop().tag] -= 1
                return


def _finalize_nodes(elements: list[Node]) -> None:
    """Compute shapes and sizes bottom-up, and clear the boilerplate level of wrappers around the whole article."""
    total_articles = [node.tag for node in elements].count("article")
    subtree_stats: dict[Node, tuple[set[str], int]] = {}
    for node in reversed(elements):
        tags = {node.tag}
        num_articles = node.tag == "article"
        shapes = {}
        for child in node.children:
            shapes[child.shape] = None
            node.size += child.size
            if not child.text:
                child_tags, child_articles = subtree_stats.pop(child)
                tags |= child_tags
                num_articles += child_articles
        if node.doubt:
            has_headline_and_body = (
                node.doubt < BoilerplateLevel.CERTAIN and {"h1", "p"} <= tags
            )
            has_every_article = (
                node.doubt == BoilerplateLevel.HINTED
                and num_articles == total_articles > 0
            )
            if "main" in tags - {node.tag} or (
                (has_headline_and_body or has_every_article) and not node.is_header
            ):
                node.doubt = BoilerplateLevel.NONE
        node.shape = hash((node.tag, node.name, *shapes))
        subtree_stats[node] = tags, num_articles


def parse_html(html: str) -> tuple[str, Node]:
    """Parse any text into a title and a tree of any depth, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    position = 0
    title = ""
    unclosed_tags = set()
    while markup := _MARKUP_PATTERN.search(html, position):
        (start, end), (is_end_tag, name, attributes) = markup.span(), markup.groups("")
        if start > position:
            builder.text(html[position:start])
        position, tag = end, name.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag not in _SKIPPED_TAGS:
            builder.start(tag, attributes)
        elif tag not in unclosed_tags and not attributes.endswith("/"):
            if closing_tag := re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                html, position
            ):
                if tag == "title" and not title:
                    title = " ".join(
                        unescape(html[position : closing_tag.start()]).split()
                    )
                position = closing_tag.start()
            elif tag in ("script", "style"):
                position = len(html)
            else:
                unclosed_tags.add(tag)
    builder.text(html[position:])
    builder.end_text()
    _finalize_nodes(builder.elements)
    return title, builder.open[0]
