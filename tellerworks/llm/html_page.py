"""Parse a web page into a sequence of text segments and the hashed subtrees that span them.

Parsing is lenient and runs in linear time: unclosed elements end with their parent, unmatched end tags are ignored,
and truncated pages are closed at the end of input. The parser is iterative, so nesting depth is unlimited.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate, chain, compress, groupby
from operator import mul
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from tellerworks.llm.html_markup import (
    ARTICLE,
    BLOCKS,
    CHROME,
    IMPLIED_END_TAGS,
    LIKELY_CHROME,
    MAIN,
    UNPAIRED_TAGS,
    classify_element,
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]) .*? (?:</\1[^>]*+>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:=\s*+"[^"]*+" | =\s*+'[^']*+' | [^>])*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Python raises on parsing integers with thousands of digits, and no valid code point is this long.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


class _TextSegment(NamedTuple):
    block: int
    text: str


@dataclass(slots=True, eq=False)
class Element:
    """A subtree spanning the text segments in [`start`, `end`). Block elements with text have a `digest`."""

    tag: str
    part: str | None
    in_article: bool
    start: int
    end: int = 0
    digest: int | None = None
    content: list[str] = field(default_factory=list)
    open_inlines: dict[str, list["Element"]] = field(default_factory=dict)


class _PageParser:
    """Single-pass parser that builds a page's text segments and elements."""

    def __init__(self, html: str):
        self.pieces: list[_TextSegment] = []
        self.elements: list[Element] = []
        self._open = [Element("", None, False, 0)]
        self._depths = Counter()
        self._block = 0
        position = 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            _, is_end_tag, tag, attributes = match.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        while self._open:
            self._close_block()

    def _add_text(self, text: str) -> None:
        if text:
            decoded = (
                unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self.pieces.append(_TextSegment(self._block, decoded))
            if not decoded.isspace():
                self._open[-1].content.append(decoded.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._block += 1
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_block()
        elif tag == "br":
            self._add_text(" ")
        if tag in UNPAIRED_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        parent = self._open[-1]
        category = classify_element(tag, attributes, parent.in_article)
        element = Element(
            tag,
            category,
            parent.in_article or category in (ARTICLE, MAIN),
            len(self.pieces),
        )
        if tag in BLOCKS:
            self._open.append(element)
            self._depths[tag] += 1
        else:
            parent.open_inlines.setdefault(tag, []).append(element)

    def _end(self, tag: str) -> None:
        if tag in BLOCKS:
            self._block += 1
            depth = self._depths[tag]
            while 0 < depth == self._depths[tag]:
                self._close_block()
        elif inlines := self._open[-1].open_inlines.get(tag):
            self._close(inlines.pop())

    def _close_block(self) -> None:
        """Close the block and hash its tag, text and child blocks. Attributes vary across pages, so are excluded."""
        block = self._open.pop()
        self._depths[block.tag] -= 1
        for element in chain(*block.open_inlines.values(), [block]):
            self._close(element)
        if block.content and self._open:
            block.digest = _digest([block.tag, *block.content])
            self._open[-1].content.append(str(block.digest))

    def _close(self, element: Element) -> None:
        element.end = len(self.pieces)
        self.elements.append(element)


class Page:
    """A parsed page with scripts, styles and HTML comments removed."""

    def __init__(self, html: str):
        parser = _PageParser(html)
        self._pieces = parser.pieces
        self._elements = parser.elements
        self._in_headline = self._covered(
            element for element in self._elements if element.tag == "h1"
        )
        self._lengths = [len(segment.text.strip()) for segment in self._pieces]
        self._chrome = list(self._marked_chrome())
        self._lengths = self._lengths_without(self._chrome)

    def subtrees(self) -> list[Element]:
        """Return all block elements that contain text, children before parents."""
        return [element for element in self._elements if element.digest is not None]

    def story_digest(self) -> int:
        """Hash the main content, so that duplicate pages match regardless of surrounding boilerplate."""
        span = slice(*self._story(self._lengths))
        return _digest(
            segment.text
            for segment in compress(self._pieces[span], self._lengths[span])
        )

    def surroundings(self, template: Collection[Element] = ()) -> list[Element]:
        """Return the outermost subtrees entirely outside the main content, which is located ignoring `template`."""
        (start, end), outermost = self._story(self._lengths_without(template)), []
        for block in reversed(self.subtrees()):
            if (block.end <= start or block.start >= end) and (
                not outermost or block.end <= outermost[-1].start
            ):
                outermost.append(block)
        return outermost

    def slots(self, template: Collection[Element]) -> list[Element]:
        """Return the `surroundings` that start with a template subtree, such as comments under a standard heading."""
        if not template:
            return []
        chars = _SegmentSums(self._lengths)
        offsets = {chars.before(block) for block in template if chars.within(block)}
        return [
            block
            for block in self.surroundings(template)
            if chars.within(block) and chars.before(block) in offsets
        ]

    def main_text(self, template: Collection[Element] = ()) -> str:
        """Extract the main text, removing `template` subtrees and elements marked up as boilerplate.

        If the page marks an article or main area, only that is kept. Otherwise link-heavy blocks are also removed.
        """
        keep_mask = [
            not is_removed for is_removed in self._covered([*template, *self._chrome])
        ]
        lengths = self._lengths_without(template)
        content_mask = self._marked_content(lengths) or self._outside_link_lists(
            lengths
        )
        segments = compress(self._pieces, map(min, keep_mask, content_mask))
        blocks = (
            "".join(segment.text for segment in block).split()
            for _, block in groupby(segments, lambda s: s.block)
        )
        return "\n\n".join(" ".join(words) for words in blocks if words)

    def _lengths_without(self, elements: Collection[Element]) -> list[int]:
        if not elements:
            return self._lengths
        return [
            0 if removed else size
            for size, removed in zip(
                self._lengths, self._covered(elements), strict=True
            )
        ]

    def _story(self, lengths: list[int]) -> tuple[int, int]:
        """Return the segment range of the main content.

        Prefer explicitly marked content. Otherwise use the smallest container with the headline and over a third of
        the remaining text, or with over half of the text if there is no headline.
        """
        if content_mask := self._marked_content(lengths):
            return content_mask.index(True), len(content_mask) - content_mask[
                ::-1
            ].index(True)
        chars = _SegmentSums(lengths)
        headline = _SegmentSums(map(mul, lengths, self._in_headline))
        threshold = headline.all + (chars.all - headline.all) / (
            3 if headline.all else 2
        )
        for block in self.subtrees():
            if (
                block.tag != "p"
                and chars.within(block) > threshold
                and headline.within(block) == headline.all
            ):
                return block.start, block.end
        return 0, len(self._pieces)

    def _marked_chrome(self) -> Iterable[Element]:
        """Yield the elements marked up as boilerplate.

        Likely boilerplate, such as a form or a `sidebar-left` wrapper, is exempt if it contains the main area, or
        a headline and most of the text.
        """
        chars = _SegmentSums(self._lengths)
        headline = _SegmentSums(self._in_headline)
        main = _SegmentSums(
            self._covered(element for element in self._elements if element.part == MAIN)
        )
        for element in self._elements:
            if element.part == LIKELY_CHROME:
                has_main_content = (
                    headline.within(element) and 2 * chars.within(element) > chars.all
                )
                if not has_main_content and not 0 < main.all == main.within(element):
                    yield element
            elif element.part == CHROME:
                yield element

    def _marked_content(self, lengths: list[int]) -> list[bool] | None:
        """Return a segment mask for the articles, falling back to the main area.

        Return None if neither contains a headline or over a third of the text.
        """
        for category in (ARTICLE, MAIN):
            mask = self._covered(
                element for element in self._elements if element.part == category
            )
            has_headline = any(compress(lengths, map(min, mask, self._in_headline)))
            if has_headline or 3 * sum(compress(lengths, mask)) > sum(lengths):
                return mask
        return None

    def _outside_link_lists(self, lengths: list[int]) -> list[bool]:
        """Return a segment mask for blocks with link density below two thirds. Headline links count as plain text."""
        in_link = self._covered(
            element for element in self._elements if element.tag == "a"
        )
        block_scores: Counter[int] = Counter()
        for segment, size, is_link, is_headline in zip(
            self._pieces, lengths, in_link, self._in_headline, strict=True
        ):
            block_scores[segment.block] += (
                -size if is_link and not is_headline else 2 * size
            )
        return [block_scores[segment.block] > 0 for segment in self._pieces]

    def _covered(self, elements: Iterable[Element]) -> list[bool]:
        deltas = [0] * (len(self._pieces) + 1)
        for element in elements:
            deltas[element.start] += 1
            deltas[element.end] -= 1
        return [depth > 0 for depth in accumulate(deltas[:-1])]


class _SegmentSums:
    """Prefix sums over one value per text segment."""

    def __init__(self, values: Iterable[int]):
        self._running = [0, *accumulate(values)]
        self.all = self._running[-1]

    def before(self, element: Element) -> int:
        return self._running[element.start]

    def within(self, element: Element) -> int:
        return self._running[element.end] - self._running[element.start]


def _digest(parts: Iterable[str]) -> int:
    return xxh3_64_intdigest("<".join(parts).encode()) - 2**63
