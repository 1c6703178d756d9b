"""Classify a page's text blocks as boilerplate, article or unmarked, using only the markup."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import IntEnum
from itertools import accumulate
from typing import NamedTuple

from molinete.llm import markup

# Tags, landmark roles and class name keywords that indicate non-article content.
NON_TEXT_TAGS = frozenset(
    "audio button canvas noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright discussion foot footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo recommended related replies reply "
    "share side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class names that describe a state or a topic, such as "has-sidebar" or "tag-cookies".
_IGNORED_CLASS_PREFIX = re.compile(
    r"(?:category|tag)-|(?:.*[-_])?(?:has|no|with|without)[-_]"
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_WORD_IN_CLASS = re.compile("(?<![a-z0-9])([a-z]+)[0-9]?(?![a-z0-9])")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_ARTICLE_CLASS = re.compile(r"(?:article|entry|post|story)[-_]*(?:body|content|text)\b")

# An element can qualify as the article container if it exceeds this share of the page's body text.
_MIN_CONTENT_SHARE = 0.25


class Zone(IntEnum):
    FURNITURE = 0
    UNMARKED = 1
    ARTICLE = 2


class ElementTraits(NamedTuple):
    """Traits derived from an element's markup. `main_rank` is how strongly it signals the article."""

    label: bytes
    unseen: bool
    furniture: bool
    header: bool
    main_rank: int

    @classmethod
    def of(cls, name: str, raw_attributes: str) -> ElementTraits:
        attributes = markup.parse_attributes(raw_attributes)
        classes = attributes.get("class", "")
        role = attributes.get("role", "").lower()
        identifiers = (
            f"{classes} {attributes.get('id', '')} {attributes.get('itemprop', '')}"
        )
        words = _CAMEL_CASE_BOUNDARY.sub("-", identifiers).lower().split()
        keywords = " ".join(
            word for word in words if not _IGNORED_CLASS_PREFIX.match(word)
        )
        hints = _BOILERPLATE_TAGS & {name} | _BOILERPLATE_ROLES & {role}
        if name != "main" and name not in markup.INLINE_TAGS:
            hints |= _BOILERPLATE_WORDS.intersection(_WORD_IN_CLASS.findall(keywords))
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        article_signals = (
            "main" in (name, role),
            _ARTICLE_CLASS.search(keywords),
            name == "article",
        )
        return cls(
            label=f"{name}.{re.sub('[-_][0-9]+', '', classes.partition(' ')[0])}/".encode(),
            unseen=name in NON_TEXT_TAGS or bool(hidden),
            furniture=bool(hints - {"header"}),
            header=hints == {"header"},
            main_rank=max(
                (rank for rank, matched in enumerate(article_signals, 1) if matched),
                default=0,
            ),
        )


@dataclass(slots=True)
class Element:
    """An HTML element containing the blocks from `first` (inclusive) to `last` (exclusive)."""

    name: str
    nature: ElementTraits
    tag: int
    slot: int
    first: int
    last: int = 0
    n_cells: int = 0


class Passage(NamedTuple):
    text: str
    tag: int
    slot: int
    is_title: bool
    is_link_list: bool


def classify_blocks(
    blocks: Sequence[Passage], elements: Sequence[Element]
) -> list[Zone]:
    """Assign each block a zone, using the elements that have markup hints or contain a title.

    If no element is marked as the article, fall back to the smallest element that contains a title
    and a substantial share of the body text.
    """
    text_lengths = _PrefixSums(len(block.text) for block in blocks)
    title_counts = _PrefixSums(block.is_title for block in blocks)

    def wraps_page(element: Element) -> bool:
        return (
            title_counts.within(element) > 0
            and 2 * text_lengths.within(element) > text_lengths.total
        )

    boilerplate_depths = _count_enclosing_elements(
        [elem for elem in elements if elem.nature.furniture and not wraps_page(elem)],
        blocks,
    )
    header_depths = _count_enclosing_elements(
        [elem for elem in elements if elem.nature.header], blocks
    )
    body_lengths = _PrefixSums(
        (
            0
            if in_boilerplate or in_header or block.is_link_list or block.is_title
            else len(block.text)
        )
        for block, in_boilerplate, in_header in zip(
            blocks, boilerplate_depths, header_depths
        )
    )
    content_titles = _PrefixSums(
        block.is_title and not in_boilerplate
        for block, in_boilerplate in zip(blocks, boilerplate_depths)
    )

    def is_substantial(element: Element) -> bool:
        return body_lengths.within(element) > _MIN_CONTENT_SHARE * body_lengths.total

    def score_element(element: Element) -> tuple[int, bool]:
        has_title = content_titles.within(element) > 0
        return (
            element.nature.main_rank * (has_title or is_substantial(element)),
            has_title,
        )

    rank, has_title = best_score = max(map(score_element, elements), default=(0, False))
    containers = [
        elem
        for elem in elements
        if score_element(elem) == best_score and (rank or has_title)
    ]
    if not rank:
        containers = sorted(
            filter(is_substantial, containers), key=text_lengths.within
        )[:1]
    container_depths = _count_enclosing_elements(containers, blocks)
    content_slots = {
        block.slot
        for block, in_container in zip(blocks, container_depths)
        if in_container or not containers
    }

    def classify_block(
        block: Passage, in_boilerplate: int, in_header: int, in_container: int
    ) -> Zone:
        if in_boilerplate or in_header and not (block.is_title and in_container):
            return Zone.FURNITURE
        if rank:
            return (
                Zone.ARTICLE
                if in_container or block.is_title and not has_title
                else Zone.FURNITURE
            )
        is_candidate = block.slot in content_slots and (
            block.is_title or not block.is_link_list
        )
        return Zone.UNMARKED if is_candidate else Zone.FURNITURE

    return list(
        map(classify_block, blocks, boilerplate_depths, header_depths, container_depths)
    )


class _PrefixSums:
    """Prefix sums of a per-block value, for computing totals over an element's blocks."""

    def __init__(self, values: Iterable[int]) -> None:
        self._before = [0, *accumulate(values)]
        self.total = self._before[-1]

    def within(self, element: Element) -> int:
        return self._before[element.last] - self._before[element.first]


def _count_enclosing_elements(
    elements: Iterable[Element], blocks: Sequence[Passage]
) -> list[int]:
    """Count how many of the given elements enclose each block."""
    depth_deltas = [0] * (len(blocks) + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.last] -= 1
    return list(accumulate(depth_deltas[:-1]))
