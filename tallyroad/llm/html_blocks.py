"""Split an HTML page into text blocks in a single linear-time pass that tolerates malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr")} | dict.fromkeys(
    [*HEADING_TAGS, "p"], tuple(HEADING_TAGS)
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))                                                   # a comment
    | <(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?           # a tag and its attributes
    | <[!?/][^>]*+>?                                                                  # a declaration""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits; eight digits already exceed the Unicode range.
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the index range of the text blocks it fully contains."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    depth: int
    start: int
    end: int = 0


@dataclass(eq=False, slots=True)
class Block:
    """The text between two block-level tags, with its link density and enclosing element."""

    text: str
    link_density: float
    element: Element

    @property
    def unlinked_chars(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_density)


def parse_page(page: str) -> tuple[list[Block], list[Element]]:
    """Return a page's visible blocks and all its elements, in document order. The first element is the root."""
    parser, pos = _PageParser(), 0
    while markup := _MARKUP.search(page, pos):
        parser.text(page[pos : markup.start()])
        pos, (closing, tag, attributes) = markup.end(), markup.groups()
        tag = tag and tag.lower()
        if closing:
            parser.close(tag)
        elif tag in _RAW_TEXT_END and not attributes.endswith("/"):
            pos = _RAW_TEXT_END[tag].search(page, pos).end()
        elif tag:
            parser.open(tag, attributes)
    parser.text(page[pos:])
    return parser.finish()


class _PageParser:
    def __init__(self):
        root = Element("", {}, None, 0, 0)
        self._blocks: list[Block] = []
        self._elements = [root]
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter({"": 1})
        self._hiding: Element | None = None
        self._parts: list[str] = []
        self._holder: Element | None = None
        self._linked = self._breaks = 0

    def text(self, raw_text: str) -> None:
        if not raw_text or self._hiding:
            return
        text = (
            html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._parts.append(text)
        if text and not text.isspace():
            self._breaks = 0
            self._linked += len(" ".join(text.split())) if self._open_tags["a"] else 0
            # Track the innermost element that stays open from the block's first word to its last.
            self._holder = self._holder or self._open[-1]
            while (
                self._holder.depth >= len(self._open)
                or self._open[self._holder.depth] is not self._holder
            ):
                self._holder = self._holder.parent

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if not self._hiding or self._hiding.tag not in _IGNORED_TAGS:
                while self._open_blocks[-1].tag in (
                    "p",
                    *_IMPLIED_END_TAGS.get(tag, ()),
                ):
                    self.close(self._open_blocks[-1].tag)
            self._end_block()
        elif tag == "a":
            self.close("a")
        elif tag == "br" and not self._hiding:
            self._parts.append(" ")
            self._breaks += 1
            if self._breaks > 1:
                self._end_block()
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return

        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        if tag == "a" and "href" not in attributes:
            return
        element = Element(
            tag, attributes, self._open[-1], len(self._open), len(self._blocks)
        )
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
        hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        if hidden and not self._hiding and tag not in ("html", "body"):
            self._hiding = element

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag] and self._pop().tag != tag:
            pass

    def finish(self) -> tuple[list[Block], list[Element]]:
        self._hiding = None
        self._end_block()
        self.close("")
        return self._blocks, self._elements

    def _pop(self) -> Element:
        element = self._open[-1]
        if element is self._open_blocks[-1]:
            self._end_block()
            self._open_blocks.pop()
        self._open.pop()
        self._open_tags[element.tag] -= 1
        element.end = len(self._blocks)
        if element is self._hiding:
            self._hiding = None
        return element

    def _end_block(self) -> None:
        if self._hiding:
            return
        if container := self._holder:
            text = " ".join("".join(self._parts).split())
            self._blocks.append(Block(text, self._linked / len(text), container))
            while (
                container.depth >= len(self._open)
                or self._open[container.depth] is not container
            ):
                container.end, container = len(self._blocks), container.parent
        self._parts, self._holder, self._linked = [], None, 0
