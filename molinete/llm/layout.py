"""Split an HTML page into text blocks, each with a layout slot and a zone derived from the markup."""

from __future__ import annotations

from collections import Counter
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

from molinete.llm import markup
from molinete.llm.zones import (
    NON_TEXT_TAGS,
    Element,
    ElementTraits,
    Passage,
    Zone,
    classify_blocks,
)

# Void elements, and elements implicitly closed when certain start tags appear directly inside them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
    "a": {"a"},
}
_MAX_CACHED_TAG_LENGTH = 200
_classify_tag_cached = lru_cache(maxsize=2**14)(ElementTraits.of)


class Block(NamedTuple):
    text: str
    tag: int
    slot: int
    zone: Zone


def extract_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order.

    `tag` is a hash of the enclosing element's name, and `slot` is a hash of the block's full path
    of tags, classes and table columns.
    """
    parser = _BlockParser()
    for name, is_end_tag, attributes, text in markup.iter_tag_events(html):
        if is_end_tag:
            parser.close(name)
        elif name and name[0] != "#":
            parser.open(name, attributes)
        if text:
            parser.write(text)
    return parser.finish()


class _BlockParser:
    """Tracks open elements and splits the text into blocks at every non-inline tag."""

    def __init__(self) -> None:
        self._stack = [
            Element("", _classify_tag_cached("", ""), tag=0, slot=0, first=0)
        ]
        self._n_open: Counter[str] = Counter()
        self._n_unseen = self._n_linked = 0
        self._last_title = -1
        self._pending: list[str] = []
        self._telling: list[Element] = []
        self._passages: list[Passage] = []

    def open(self, name: str, attributes: str) -> None:
        is_inline = name in markup.INLINE_TAGS
        if not is_inline:
            self._flush()
            if self._n_open["p"] and self._ends_paragraph(name):
                self.close("p")
        while name in _CLOSED_BY.get(self._stack[-1].name, ()):
            self._pop()
        if (
            name in _VOID_TAGS
            or name in ("html", "body")
            or attributes.endswith("/")
            and name != "a"
        ):
            return
        is_cacheable = len(attributes) <= _MAX_CACHED_TAG_LENGTH
        traits = (_classify_tag_cached if is_cacheable else ElementTraits.of)(
            name, attributes
        )
        parent = self._stack[-1]
        tag, slot = parent.tag, parent.slot
        if not is_inline:
            parent.n_cells += name == "td"
            tag = crc32(name.encode())
            slot = crc32(traits.label, slot + parent.n_cells)
        self._stack.append(Element(name, traits, tag, slot, len(self._passages)))
        self._n_open[name] += 1
        self._n_unseen += traits.unseen

    def close(self, name: str) -> None:
        """Close an element and its unclosed descendants. Inline formatting tags never close a block."""
        is_formatting = name in markup.INLINE_TAGS and name != "a"
        if name not in markup.INLINE_TAGS:
            self._flush()
        while self._n_open[name] and not (
            is_formatting and self._stack[-1].name not in markup.INLINE_TAGS
        ):
            if self._pop() == name:
                break

    def write(self, text: str) -> None:
        if not self._n_unseen:
            self._pending.append(text := markup.unescape_text(text))
            if self._n_open["a"]:
                self._n_linked += len(text.strip())

    def finish(self) -> list[Block]:
        while len(self._stack) > 1:
            self._pop()
        self._flush()
        zones = classify_blocks(self._passages, self._telling)
        return [
            Block(passage.text, passage.tag, passage.slot, zone)
            for passage, zone in zip(self._passages, zones)
        ]

    def _ends_paragraph(self, name: str) -> bool:
        """Return whether this start tag implicitly closes an open paragraph.

        Void tags such as line breaks do not, nor do non-text elements such as buttons or their children.
        """
        in_non_text_element = self._n_unseen and any(
            self._n_open[tag] for tag in NON_TEXT_TAGS
        )
        return not (name in _VOID_TAGS or name in NON_TEXT_TAGS or in_non_text_element)

    def _pop(self) -> str:
        if self._stack[-1].name not in markup.INLINE_TAGS:
            self._flush()
        element = self._stack.pop()
        element.last, traits = len(self._passages), element.nature
        self._n_open[element.name] -= 1
        self._n_unseen -= traits.unseen
        contains_title = element.first <= self._last_title
        if traits.furniture or traits.header or traits.main_rank or contains_title:
            self._telling.append(element)
        return element.name

    def _flush(self) -> None:
        if self._pending:
            if text := markup.collapsed("".join(self._pending)):
                if is_title := self._n_open["h1"] > 0:
                    self._last_title = len(self._passages)
                parent = self._stack[-1]
                is_link_list = 2 * self._n_linked > len(text)
                self._passages.append(
                    Passage(text, parent.tag, parent.slot, is_title, is_link_list)
                )
            self._pending, self._n_linked = [], 0
