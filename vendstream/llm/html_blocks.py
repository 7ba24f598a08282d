"""The text blocks of an HTML page, with the tags that they stand in."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Elements that run on within a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rb rt "
                   "rp s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without an end tag, and those whose content is never shown.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head iframe noscript script style template title".split())
# Elements whose content is no markup up to their own end tag.
RAW = frozenset("iframe script style textarea title xmp".split())
# Elements that end an open one of the same kind: an end tag is optional.
CLOSES_ITSELF = frozenset("dd dt li option p td th tr".split())

# A comment, a tag with its attributes, or any other declaration.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*>""",
                     re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: float


class _Page:
    """Open elements and the blocks found so far."""

    def __init__(self):
        self.open: list[tuple[str, str]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.hidden = self.links = 0

    def finish_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path = tuple(name for tag, name in self.open if tag not in INLINE)
            self.blocks.append(Block(path, text, min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def drop(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[at:]

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.parts.append(" ")
            return
        if tag not in INLINE:
            self.finish_block()
        if tag in VOID:
            return
        if tag == "body":
            self.drop(0)
        if tag in CLOSES_ITSELF:
            self.end(tag, optional=True)
        names = " ".join(unescape("".join(n)) for n in _NAMES.findall(attributes)) if "=" in attributes else ""
        self.open.append((tag, f"{tag} {names}".lower()))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def end(self, tag: str, optional: bool = False) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            if name == tag:
                if tag not in INLINE:
                    self.finish_block()
                self.drop(at)
                return
            # Neither an optional nor an inline end reaches out of its container.
            if name not in INLINE and (optional or tag in INLINE):
                return

    def text(self, data: str) -> None:
        if data and not self.hidden:
            data = unescape(data) if "&" in data else data
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def blocks(html: str | None) -> list[Block]:
    """The shown blocks in page order: character references decoded, white
    space runs turned into one blank, empty blocks left out."""
    html = html or ""
    page, at = _Page(), 0
    while found := _MARKUP.search(html, at):
        page.text(html[at:found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag:
            tag = tag.lower()
            if closing:
                page.end(tag)
                continue
            page.start(tag, attributes)
            if tag in RAW:
                end = re.compile(f"</{tag}(?=[\\s/>])|\\Z", re.IGNORECASE).search(html, at)
                page.text(html[at:end.start()])
                at = end.start()
    page.text(html[at:])
    page.finish_block()
    return page.blocks
