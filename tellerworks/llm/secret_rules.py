"""Regex rules for identifying definite secrets, candidate secrets and benign values."""

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """A secret's kind and location, as zero-based code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


class Rule(NamedTuple):
    """A regex whose last capture group is a secret if it has at least `shortest` characters."""

    pattern: re.Pattern
    shortest: int


RULES = {
    "assign": Rule(
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        8,
    ),
    "access": Rule(re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": Rule(re.compile(r"([0-9a-f]{32,})"), 32),
}

# Matches every text that any rule matches. Arrow evaluates this much faster than running the rules.
_RULE_PREFILTER = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|[0-9a-f]{32}"""
)
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}")
MIN_VALUE_LENGTH = 8
# In order: an assigned value up to the next whitespace, a single field as in `a=1&b=2`, and a quoted string.
_UNQUOTED = re.compile(
    r"""[:=](?!//)[=>]?+\s*+(?!["'`][^\s"'`]*+["'`](?!\w))["'`]?+(\S{8,})"""
)
_FIELD = re.compile(r"""[:=](?!//)[=>]?+\s*+([^\s"'`:=&;,]{8,})""")
_QUOTED = re.compile(
    r"""["'`](?=(?<=")([^\s"]{8,}+)"|(?<=')([^\s']{8,}+)'|(?<=`)([^\s`]{8,}+)`)"""
)
_TRAILING_PUNCTUATION = "\"'`.,;)]}"
# A UUID, or words and numbers with separators between them.
_BENIGN_VALUE = re.compile(
    r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|(?:(?:[A-Z]?[a-z]{3,}+(?:[A-Z][a-z]++)*+|[A-Z]++|\d*+)(?:[+/_-]|\Z))++"
)


def find_rule_matches(texts: list[str]) -> Iterator[dict[Span, int]]:
    """Yield, per text, each rule's leftmost non-overlapping matches that meet its minimum length, in rule order.

    Each dict maps a secret's span to the start of the full match. For an assignment, that is the variable name.
    """
    prefilter_mask = pc.match_substring_regex(
        pa.array(texts, pa.large_string()), _RULE_PREFILTER
    ).to_pylist()
    for text, passes_prefilter in zip(texts, prefilter_mask, strict=True):
        yield {
            Span(kind, *match.span(pattern.groups)): match.start()
            for kind, (pattern, min_length) in (
                RULES.items() if passes_prefilter else ()
            )
            for match in pattern.finditer(text)
            if len(match[pattern.groups]) >= min_length
        }


def find_rule_spans(texts: list[str]) -> Iterator[list[Span]]:
    """Return each text's secret spans from `find_rule_matches`, without the match offsets."""
    return map(list, find_rule_matches(texts))


def find_candidates(text: str, known_spans: list[Span]) -> list[tuple[int, int]]:
    """Return the spans of candidate secrets beyond `known_spans`, sorted by start. Candidates may overlap.

    A candidate is a run of 16 or more key characters that does not overlap a known span, or an assigned or quoted
    value of 8 or more non-whitespace characters that is not fully covered by known spans.
    """
    key_spans, value_spans = [
        match.span() for match in _CANDIDATE.finditer(text)
    ], list(_find_value_spans(text))
    if known_spans:
        known_mask = bytearray(len(text))
        for _, start, end in known_spans:
            known_mask[start:end] = b"\1" * (end - start)
        key_spans = [
            (start, end) for start, end in key_spans if 1 not in known_mask[start:end]
        ]
        value_spans = [
            (start, end) for start, end in value_spans if 0 in known_mask[start:end]
        ]
    return sorted({*key_spans, *value_spans})


def _find_value_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield value spans, stripping trailing punctuation from unquoted values unless that makes them too short."""
    for match in _QUOTED.finditer(text):
        yield match.span(match.lastindex)
    for match in chain(_UNQUOTED.finditer(text), _FIELD.finditer(text)):
        length = len(match[1].rstrip(_TRAILING_PUNCTUATION))
        yield match.start(1), (
            match.start(1) + length if length >= MIN_VALUE_LENGTH else match.end(1)
        )


def is_harmless(value: str) -> bool:
    """Return whether a candidate looks like a word, name, path, number or UUID."""
    return _BENIGN_VALUE.fullmatch(value) is not None
