"""Lenient HTML parser that builds a tree of elements and their text blocks."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Block-level tags delimit text blocks, void tags have no content, and non-content tags contain no prose.
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr"), **dict.fromkeys(HEADINGS, HEADINGS)}


@dataclass(eq=False)
class Element:
    """An HTML element. ``parent`` is its nearest block-level ancestor, while ``depth`` counts all ancestors."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    parent: Element | None = None
    depth: int = 0
    silent: bool = False


class TextBlock(NamedTuple):
    """Whitespace-normalized text, with its number of link characters and its enclosing block-level element."""

    text: str
    link_chars: int
    element: Element


class PageParser(HTMLParser):
    """Collects block-level ``elements`` (parents before children) and text ``blocks`` in document order.

    Missing end tags are inferred and unmatched ones ignored. Parsing is iterative, so nesting depth is unlimited.
    """

    def __init__(self) -> None:
        super().__init__()
        root = Element("")
        self.elements, self.blocks = [root], []
        self._open = [root]
        self._open_tags = Counter()
        self._block = root
        self._pieces, self._link_chars = [], 0

    def hides(self, element: Element) -> bool:
        """Return whether the content of ``element`` is excluded from the text blocks."""
        return element.tag in _NON_CONTENT_TAGS

    def read(self, html: str) -> None:
        self.feed(html)
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                self._block.tag == "p"
                and not self._in_silent_inline()
                or self._block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_from(self._block.depth)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a" and self._open[-1].tag == "a":
            self._close_from(len(self._open) - 1)
        if tag in _VOID_TAGS:
            return
        element = Element(tag, dict(attrs), self._block, len(self._open))
        element.silent = self._open[-1].silent or self.hides(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self.elements.append(element)
            self._block = element

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if not self._open_tags[tag] or tag in ("body", "html"):
            return
        can_close_blocks = tag in BLOCK_TAGS or tag in _NON_CONTENT_TAGS or tag == "a"
        for depth in range(
            len(self._open) - 1, 0 if can_close_blocks else self._block.depth, -1
        ):
            if self._open[depth].tag == tag:
                self._close_from(depth)
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The standard library parser may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _in_silent_inline(self) -> bool:
        return self._open[-1].silent and not self._block.silent

    def _close_from(self, depth: int) -> None:
        if self._block.depth >= depth:
            self._end_block()
        while len(self._open) > depth:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            self._block = closed.parent

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(TextBlock(text, self._link_chars, self._block))
            self._pieces, self._link_chars = [], 0
