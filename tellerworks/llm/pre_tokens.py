"""Vectorized pre-tokenization for byte-level BPE tokenizers.

A pre-token is a run of letters, digits or other symbols with its leading space, a run of whitespace, an English
contraction or a special token. Tokens never cross pre-token boundaries.
"""

import re
import sys

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tellerworks.llm.batches import code_points

# One sample character per character class; its index is the class id.
_CHAR_CLASS_SAMPLES = "!a1\t"
_WHITESPACE_CLASS = _CHAR_CLASS_SAMPLES.index("\t")
_CONTRACTION = re.compile(r"'(?:s|t|re|ve|m|ll|d)")
# Unicode has no letters, digits or whitespace beyond its first four planes. The gap skips the surrogates.
_ASSIGNED_CODE_POINT_RANGES = (range(0xD800), range(0xE000, 0x40000))


class PreTokenizer:
    """Apply a tokenizer's pre-tokenization rules to batches of texts."""

    def __init__(self, tokenizer: Tokenizer):
        splitter = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_supported = (
            isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        if (
            not is_supported
            or tokenizer.normalizer
            or any(t.lstrip or t.rstrip or t.single_word for t in added_tokens)
        ):
            raise ValueError(
                "Only byte-level BPE tokenizers that leave the text as it is can be counted."
            )
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._kinds = _classify_code_points(splitter)

    def split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts in order, and the pre-token count per text."""
        joined = "".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        special_spans = [
            (offset + match.start(), offset + match.end())
            for offset, text in zip(text_offsets[:-1], texts, strict=True)
            for match in self._special.finditer(text)
        ]
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[text_offsets] = is_boundary[np.array(special_spans, int)] = True

        is_start = self._run_starts(code_points(joined), is_boundary)
        for start, end in map(re.Match.span, _CONTRACTION.finditer(joined)):
            if is_start[start] and not is_boundary[start + 1 : end].any():
                is_start[start + 1], is_start[end] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        starts = np.flatnonzero(is_start)
        encoded = joined.encode()
        byte_offsets = np.flatnonzero(
            np.frombuffer(encoded + b" ", np.uint8) & 0xC0 != 0x80
        )
        buffers = pa.py_buffer(byte_offsets[starts]), pa.py_buffer(encoded)
        return pa.LargeStringArray.from_buffers(len(starts) - 1, *buffers), np.diff(
            np.searchsorted(starts, text_offsets)
        )

    def _run_starts(
        self, characters: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Mark the positions where the character class changes.

        The last whitespace character before a run joins that run if it is a space, and is split off otherwise.
        """
        classes = self._kinds.take(characters)
        is_start = is_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        precedes_run = (
            (classes[:-1] == _WHITESPACE_CLASS)
            & (classes[1:] != _WHITESPACE_CLASS)
            & ~is_boundary[1:-1]
        )
        is_start[:-2] |= precedes_run
        is_start[1:-1] &= ~(precedes_run & (characters[:-1] == ord(" ")))
        return is_start


def _classify_code_points(splitter: pre_tokenizers.ByteLevel) -> np.ndarray:
    """Classify every code point using the tokenizer itself, since its Unicode version may differ from Python's."""
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for block in _ASSIGNED_CODE_POINT_RANGES:
        for _, (start, end) in splitter.pre_tokenize_str("".join(map(chr, block))):
            in_class = [
                len(splitter.pre_tokenize_str(sample + chr(block[end - 1]))) == 1
                for sample in _CHAR_CLASS_SAMPLES
            ]
            classes[block.start + start : block.start + end] = in_class.index(True)
    classes[ord(" ")] = _WHITESPACE_CLASS
    return classes
