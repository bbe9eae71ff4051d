"""Parse an HTML page into text blocks annotated with their DOM context."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

ARTICLE, UNMARKED, FURNITURE = 1, 0, -1

# HTML tags grouped by rendering and semantic role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture"
    " q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template"
    " textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Keywords in class, id or role attributes that indicate article content or boilerplate.
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr"
    " masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo"
    " related replies reply search share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar widget".split()
)
# Classes with these prefixes describe a state or topic, e.g. `has-sidebar` or `tag-social`.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects strings with thousands of digits, and no code point needs this many.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """A DOM element and its inherited state. `furniture` is its boilerplate container, if any."""

    tag: str
    parent: "Element | None" = None
    depth: int = 0
    block_level: "Element | None" = None
    hidden: bool = False
    in_link: bool = False
    in_article: bool = False
    in_form: bool = False
    furniture: "Element | None" = None

    @property
    def zone(self) -> int:
        if self.furniture or self.in_form:
            return FURNITURE
        return ARTICLE if self.in_article else UNMARKED


@dataclass
class Block:
    """Whitespace-normalized text between two block boundaries, with its containing element."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Return visible text blocks in document order, tolerating unclosed and unmatched tags."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()
    _unmark_layout_containers(parser.blocks)
    return parser.blocks


def tree_distance(left: Element, right: Element, max_distance: int) -> int:
    """Return the path length between two DOM elements, capped at `max_distance`."""
    for distance in range(max_distance):
        if left is right:
            return distance
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
    return max_distance


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._top = Element("")
        self._top.block_level = self._top
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.end_block()
            return
        is_block = tag not in _INLINE_TAGS and tag not in _NON_PROSE_TAGS
        outer_tag = self._top.block_level.tag
        if is_block and (
            outer_tag == "p" or (outer_tag == tag and tag in _SIBLING_CLOSED_TAGS)
        ):
            self.handle_endtag(outer_tag)
        element = _create_child_element(
            self._top, tag, {name: value or "" for name, value in attrs}
        )
        if is_block or (
            element.furniture is not self._top.furniture and not element.hidden
        ):
            self.end_block()
            element.block_level = element
        self._top = element
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            closed = self._top
            if closed.block_level is closed:
                self.end_block()
            self._top = closed.parent
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._top.hidden:
            self._pieces.append(data)
            if self._top.in_link:
                self._linked_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip `<![...]>` as browsers do. The base class raises an error for unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            link_density = min(self._linked_chars / len(text), 1.0)
            self.blocks.append(Block(text, link_density, self._top.block_level))
        self._pieces, self._linked_chars = [], 0


def _create_child_element(
    parent: Element, tag: str, attributes: dict[str, str]
) -> Element:
    tokens = set()
    if attributes and tag not in ("html", "body"):
        attr_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        tokens = set(
            map(
                str.lower,
                _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", attr_text)),
            )
        )
    is_main = tag == "main" or attributes.get("role") == "main"
    is_article = is_main or tag == "article" or bool(tokens & _ARTICLE_KEYWORDS)
    is_page_header = (tag == "header" or "header" in tokens) and not parent.in_article
    is_boilerplate = (
        is_page_header
        or tag in _BOILERPLATE_TAGS
        or bool(tokens & _BOILERPLATE_KEYWORDS)
    )
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    child = Element(
        tag,
        parent,
        parent.depth + 1,
        parent.block_level,
        hidden=parent.hidden or tag in _NON_PROSE_TAGS or bool(is_hidden),
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        in_article=parent.in_article or is_article,
        # Some sites wrap the whole page in a form, so an article can be nested inside one.
        in_form=tag == "form" or (parent.in_form and not is_article),
    )
    if not is_main:
        child.furniture = child if is_boilerplate else parent.furniture
    return child


def _unmark_layout_containers(blocks: list[Block]) -> None:
    """Clear the boilerplate marker for containers that hold an `h1` and most of the page text."""
    for container in {
        block.element.furniture for block in blocks if block.element.tag == "h1"
    } - {None}:
        nested = [block for block in blocks if block.element.furniture is container]
        if 2 * sum(len(block.text) for block in nested) > sum(
            len(block.text) for block in blocks
        ):
            for block in nested:
                block.element.furniture = None
