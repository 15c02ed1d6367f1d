"""Parse possibly malformed HTML into elements and text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)

# Block-level elements, void elements (no end tag), and elements whose content is never rendered as text.
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup hr html "
    "main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)

# Start tag -> (item tags it implicitly closes, container tags). An item stays open if a container is open inside it.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Unterminated markup matches through to the end of the page, so no input is scanned twice.
_MARKUP = re.compile(
    r"""
    <!(?=--).*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <[!?/][^>]*+>?
    | (?P<text>.[^<]*+)
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
# Python rejects integer strings with thousands of digits, and eight significant digits already exceed any code point.
_OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``names`` joins its class, id and role. ``block`` is the nearest block at or above it.

    ``linked`` is true inside an anchor with an ``href``, but not inside one that is only a named link target.
    """

    tag: str
    parent: Element | None = None
    names: str = ""
    depth: int = 0
    shown: bool = True
    linked: bool = False
    block: Element | None = None


class Block(NamedTuple):
    """The text nodes between two block boundaries, each paired with its parent element."""

    owner: Element
    strings: list[tuple[str, Element]]


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (root first, parents before children) and the visible blocks, both in document order."""
    builder = _TreeBuilder()
    for match in _MARKUP.finditer(_OVERLONG_REFERENCE.sub(r"&#\1", html)):
        if match["text"]:
            builder.add_text(unescape(match["text"]))
        elif match["closing"]:
            builder.end(match["tag"].lower())
        elif match["tag"]:
            builder.start(match["tag"].lower(), match["attributes"])
    return builder.elements, builder.blocks


class _TreeBuilder:
    """Build the element tree, keeping a stack of open elements per tag so that lookups never walk up the tree."""

    def __init__(self) -> None:
        root = Element("")
        root.block = root
        self.elements, self.blocks = [root], []
        self._current, self._in_block = root, False
        self._open: dict[str, list[Element]] = defaultdict(list)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._in_block = False
            self._end_implied(tag)
        elif tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or tag in _SKIPPED_TAGS and attributes.endswith("/"):
            return
        parent = self._current
        element = Element(
            tag,
            parent,
            depth=parent.depth + 1,
            shown=parent.shown and tag not in _SKIPPED_TAGS,
        )
        element.block, element.linked = (
            element if tag in _BLOCK_TAGS else parent.block
        ), parent.linked
        if values := {
            name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
        }:
            element.names = " ".join(
                values[name] for name in ("class", "id", "role") if name in values
            )
            element.shown &= "hidden" not in values and not _HIDDEN_STYLE.search(
                values.get("style", "")
            )
            element.linked |= tag == "a" and "href" in values
        self.elements.append(element)
        self._open[tag].append(element)
        self._current = element

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._in_block = False
        if self._open[tag]:
            self._close(self._open[tag][-1])

    def add_text(self, text: str) -> None:
        if self._current.shown:
            if not self._in_block:
                self.blocks.append(Block(self._current.block, []))
                self._in_block = True
            self.blocks[-1].strings.append((text, self._current))

    def _end_implied(self, tag: str) -> None:
        if (
            self._current.block.tag == "p"
            and self._current.shown == self._current.block.shown
        ):
            self._close(self._current.block)
        item_tags, container_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        open_elements = [
            self._open[name][-1]
            for name in (*item_tags, *container_tags)
            if self._open[name]
        ]
        if (
            open_elements
            and (innermost := max(open_elements, key=lambda element: element.depth)).tag
            in item_tags
        ):
            self._close(innermost)

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._current = self._open[self._current.tag].pop().parent
