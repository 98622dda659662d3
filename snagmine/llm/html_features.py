"""Extract hashed word and tag features from a page. Their weights are learned separately.

Word features cover a block's length, link density and element, and the share of page text in similar containers. Tag
features cover the tag name, its class and id tokens, and the shape of its content. Class and id tokens have no
hard-coded meaning.

A page of n blocks has 2n positions: the gaps before the blocks, then the blocks. A feature applies to a range of them.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate
from operator import eq
from typing import NamedTuple
from zlib import crc32

import numpy as np

from snagmine.llm.html_tokens import (
    BLOCK_TAGS,
    HEADING_TAGS,
    SECTION_TAGS,
    TEXT_BLOCK_TAGS,
    ROOT_TAGS,
    Block,
    Element,
    Page,
)

WORD, TAG = 0, 1
# Bins are cumulative: a value emits one feature per threshold it reaches, so a larger value can only raise a score.
LENGTH_BINS = (1, 2, 4, 8, 16, 32, 64)
RATIO_BINS = (0.05, 0.2, 0.4, 0.6, 0.8, 0.999)
# Minimum word count of a prose block, and the number of blocks after a headline in which that many words are expected.
PROSE_WORDS, HEADLINE_REACH = 12, 4
NAMING_ATTRIBUTES = ("class", "id", "role")
SENTENCE_ENDS = tuple('.!?:"”。')
NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
FEATURE_CACHE_SIZE = 1 << 14


class Features(NamedTuple):
    """Hashed feature keys, each with the position range ``[first, end)`` it applies to."""

    keys: np.ndarray
    first: np.ndarray
    end: np.ndarray


def hash_feature(kind: int, *parts: object) -> int:
    """Hash a feature, encoding its kind (`WORD` or `TAG`) in the lowest bit."""
    return crc32(repr(parts).encode()) & 0x7FFFFFFE | kind


class PageFeatureExtractor:
    """Extracts page features, caching those of recurring tags and blocks across pages."""

    def __init__(self):
        memoize = lru_cache(FEATURE_CACHE_SIZE)
        self._words, self._enclosing, self._crossed = map(
            memoize, (_word_features, _enclosing_tag_features, _gap_tag_features)
        )

    def describe(self, page: Page) -> Features:
        """Extract the features of a page, which must have at least one block."""
        layout = _PageLayout(page)
        n_blocks = len(page.blocks)
        keys = []
        ranges = []

        def add_features(feature_keys: Iterable[int], first: int, end: int) -> None:
            offset = len(keys)
            keys.extend(feature_keys)
            ranges.append((first, end, len(keys) - offset))

        for index, block in enumerate(page.blocks):
            is_bridged = layout.opening < index <= layout.like_opening[-1]
            tags = {
                (element.name, tag, layout.shapes.get(element))
                for element, tag in block.tags_before
            }
            add_features(
                {key for tag in tags for key in self._crossed(*tag, is_bridged)},
                index,
                index + 1,
            )
            add_features(
                self._words(*layout.measures(index)),
                n_blocks + index,
                n_blocks + index + 1,
            )

        # Count each feature once per block, even if several enclosing tags have it.
        end_by_key = {}
        for element in page.elements:
            names = tuple(map(element.attributes.get, NAMING_ATTRIBUTES))
            element_keys = self._enclosing(
                element.name, names, layout.shapes[element], layout.pattern(element)
            )
            new_features = {
                key: element.end
                for key in element_keys
                if end_by_key.get(key, 0) <= element.first
            }
            end_by_key |= new_features
            add_features(new_features, n_blocks + element.first, n_blocks + element.end)

        first, end, sizes = np.array(ranges, np.int32).T
        return Features(
            np.array(keys, np.int32), first.repeat(sizes), end.repeat(sizes)
        )


class _PageLayout:
    """Statistics on how a page's words are distributed across its elements."""

    def __init__(self, page: Page):
        self._blocks = blocks = page.blocks
        self._words = [0, *accumulate(block.n_words for block in blocks)]
        self._plain = [
            0,
            *accumulate(block.n_words * (1 - block.link_share) for block in blocks),
        ]
        self._kinds = [*map(_block_kind, blocks)]
        self._headline = self._find_headline()
        self.opening = self._find_opening()

        self._settings = [*map(_container_key, blocks)]
        self._shares = Counter()
        for index, container in enumerate(self._settings):
            self._shares[container] += self._plain_words(index, index + 1) / (
                self._plain[-1] or 1
            )
        self.like_opening = [
            index
            for index, key in enumerate(self._settings)
            if key == self._settings[self.opening]
        ]
        self._usual_style = _most_common_style(
            blocks[index] for index in self.like_opening
        )
        self._siblings = Counter(map(_sibling_key, page.elements))
        self.shapes = {
            element: self._shape(element.first, element.end)
            for element in page.elements
        }

    def measures(self, index: int) -> tuple:
        """Return the `_word_features` arguments for the block at `index`."""
        block = self._blocks[index]
        container = self._settings[index]
        stage = (
            (index >= self._headline)
            + (index > self._headline)
            + (index > self.opening)
        )
        return (
            block.holder.block.name,
            bisect_right(LENGTH_BINS, block.n_words),
            bisect_right(RATIO_BINS, 1 - block.link_share),
            bisect_right(RATIO_BINS, self._shares[container]),
            block.text.endswith(SENTENCE_ENDS),
            (
                container == self._settings[self.opening],
                *map(eq, _style_key(block), self._usual_style),
            ),
            (
                stage,
                self._headline >= 0 and container == self._settings[self._headline],
            ),
        )

    def pattern(self, element: Element) -> tuple:
        """Return an element's first block kind, whether it has several blocks, and whether it repeats like a user comment."""
        placement = (
            "top"
            if _is_top_level(element)
            else "repeated" if self._siblings[_sibling_key(element)] > 1 else "single"
        )
        return self._kinds[element.first], element.end - element.first > 1, placement

    def _plain_words(self, first: int, end: int) -> float:
        return self._plain[min(end, len(self._blocks))] - self._plain[first]

    def _find_headline(self) -> int:
        """Return the index of the first highest-level heading, preferring those followed by text, or -1 if there is none."""

        def rank_heading(index: int) -> tuple:
            has_text_after = (
                self._plain_words(index + 1, index + 1 + HEADLINE_REACH) >= PROSE_WORDS
            )
            return not has_text_after, self._blocks[index].holder.block.name

        return min(
            (index for index, kind in enumerate(self._kinds) if kind == "heading"),
            key=rank_heading,
            default=-1,
        )

    def _find_opening(self) -> int:
        """Return the index of the first prose block in the headline's section, falling back to the longest block."""
        start, section = (
            min(self._headline + 1, len(self._blocks) - 1),
            self._blocks[self._headline].holder,
        )
        while section.parent and not (
            section.name in SECTION_TAGS and section.end > start > 0
        ):
            section = section.parent
        longest = max(
            range(start, section.end),
            key=lambda index: self._plain_words(index, index + 1),
        )
        return next(
            (
                index
                for index in range(start, section.end)
                if start and self._kinds[index] == "prose"
            ),
            longest,
        )

    def _shape(self, first: int, end: int) -> str:
        unlinked_words = self._plain_words(first, end)
        contains_opening = first <= self.opening < end
        contains_headline = first <= self._headline < end
        if not contains_opening and bisect_left(self.like_opening, first) < bisect_left(
            self.like_opening, end
        ):
            return "continued"
        if 2 * unlinked_words > self._plain[-1]:
            return "whole" if contains_opening else "most"
        if 2 * unlinked_words < self._words[end] - self._words[first]:
            return "links"
        if contains_headline:
            return "lead" if contains_opening else "title"
        return "prose" if unlinked_words >= PROSE_WORDS * (end - first) else "brief"


def _block_kind(block: Block) -> str:
    if block.link_share > 0.5:
        return "links"
    if block.holder.block.name in HEADING_TAGS:
        return "heading"
    return "prose" if block.n_words >= PROSE_WORDS else "brief"


def _container_key(block: Block) -> object:
    """Return a grouping key shared by blocks in the same container, or in containers of the same class."""
    element = block.holder.block
    is_bare_paragraph = element.name == "div" and not (
        element.attributes or _is_top_level(element)
    )
    container = (
        element.parent
        if element.name in TEXT_BLOCK_TAGS or is_bare_paragraph
        else element
    )
    return (
        container.attributes.get("class")
        or container.attributes.get("itemprop")
        or container
    )


def _style_key(block: Block) -> tuple:
    element = block.holder.block
    return element.name, element.attributes.get("class", "").partition(" ")[0]


def _most_common_style(blocks: Iterable[Block]) -> tuple:
    word_counts = Counter()
    for block in blocks:
        word_counts[_style_key(block)] += block.n_words
    return max(word_counts, key=word_counts.get)


def _is_top_level(element: Element) -> bool:
    return element.parent is None or element.parent.name in ROOT_TAGS


def _sibling_key(element: Element) -> tuple:
    return element.parent, element.name, element.attributes.get("class")


def _word_features(
    name: str,
    length: int,
    unlinked: int,
    alike: int,
    ends: bool,
    likeness: tuple,
    stage: tuple,
) -> list:
    """Return the hashed word features of a block.

    `likeness` compares the block with the opening paragraphs, and `stage` is its position relative to the headline.
    """
    has_low_link_density = 2 * unlinked >= len(RATIO_BINS)
    bins = {
        "length": length,
        "unlinked": unlinked,
        "plain length": length * has_low_link_density,
        "set alike": alike,
    }
    features = [
        (metric, bin_index)
        for metric, n_bins in bins.items()
        for bin_index in range(n_bins)
    ]
    features += [("in", name), ("stage", stage), ("in", name, stage), ("ends", ends)]
    features.append(("like", name, likeness, has_low_link_density))
    return [hash_feature(WORD, *parts) for parts in features]


def _enclosing_tag_features(
    name: str, names: tuple[str | None, ...], shape: str, pattern: tuple
) -> list[int]:
    level = (
        "text"
        if name in TEXT_BLOCK_TAGS
        else "container" if name in BLOCK_TAGS else "inline"
    )
    is_part = shape not in ("whole", "lead", "title")
    features = [
        ("tag",),
        (name, is_part),
        (name, shape),
        (name, is_part, pattern),
        (level, shape, pattern),
    ]
    for attribute, value in zip(NAMING_ATTRIBUTES, names):
        for token in (value or "").split():
            words = [part.lower() for part in NAME_PART.findall(token)]
            features.append(("named", is_part, *words))
            for word in words:
                features += [
                    ("word", word, level, is_part),
                    ("word", word, attribute, level, is_part),
                ]
                features.append(("word", word, attribute, name, shape))
    return [hash_feature(TAG, *parts) for parts in features]


def _gap_tag_features(
    name: str, tag: str, shape: str | None, is_bridged: bool
) -> list[int]:
    """Return the hashed features of a tag in the gap before a block.

    A gap is bridged if there are blocks with the opening paragraph's container key on both sides of it.
    """
    unbridged = [
        (),
        (tag, name),
        (tag, shape, name in TEXT_BLOCK_TAGS),
        (tag, name, shape),
    ]
    return [
        hash_feature(TAG, "crossed", *parts)
        for parts in ([("bridged", name)] if is_bridged else unbridged)
    ]
