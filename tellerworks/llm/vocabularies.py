"""Load a tokenizer file for token counting, as a pre-tokenizer and a function that counts tokens per pre-token."""

import re
from collections.abc import Callable
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tellerworks.llm.pre_tokens import PreTokenizer

# SentencePiece encodes a space as this marker, and treats the marker in input text as a space.
_SPACE_MARKER = "▁"
_SPACE_PREFIXED_WORD_PATTERN = re.compile(f"[ {_SPACE_MARKER}]+[^ {_SPACE_MARKER}]*")
_WORD_PATTERN = re.compile("[^ ]+")


class Vocabulary(NamedTuple):
    """Functions for counting tokens: sum `pieces` over a text's pre-tokens. See `PreTokenizer.split` for `split`."""

    split: Callable[[list[str]], tuple[pa.Array, np.ndarray]]
    pieces: Callable[[str], int]


def read_vocabulary(tokenizer_file: str) -> Vocabulary:
    """Load a SentencePiece `.model`, or a `tokenizers` JSON file that is byte-level or drops whitespace.

    Other tokenizers are rejected because their tokens may span pre-token boundaries.
    """
    return (
        _load_sentencepiece_vocabulary(tokenizer_file)
        if tokenizer_file.endswith(".model")
        else _load_json_vocabulary(tokenizer_file)
    )


def _load_json_vocabulary(path: str) -> Vocabulary:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    count_tokens = partial(_count_tokens, tokenizer)
    if isinstance(pre_tokenizer, pre_tokenizers.ByteLevel):
        return Vocabulary(PreTokenizer(tokenizer).split, count_tokens)
    drops_spaces = pre_tokenizer is not None and [
        word for word, _ in pre_tokenizer.pre_tokenize_str(" a b  c ")
    ] == ["a", "b", "c"]
    if not drops_spaces or any(
        " " in token.content for token in tokenizer.get_added_tokens_decoder().values()
    ):
        raise ValueError(
            "A tokenizer can only be counted if it is byte-level or drops the spaces between words."
        )
    return Vocabulary(partial(_split_words, _WORD_PATTERN), count_tokens)


def _load_sentencepiece_vocabulary(path: str) -> Vocabulary:
    model = SentencePieceProcessor(model_file=path)
    spans_words = any(
        _SPACE_MARKER in model.id_to_piece(piece_id).lstrip(_SPACE_MARKER)
        for piece_id in range(len(model))
    )
    if spans_words or not model.encode("a", out_type=str)[0].startswith(_SPACE_MARKER):
        raise ValueError(
            "A SentencePiece model can only be counted if it marks every word and no piece spans two."
        )
    return Vocabulary(
        partial(_split_words, _SPACE_PREFIXED_WORD_PATTERN),
        partial(_count_tokens_without_dummy_prefix, model),
    )


def _split_words(pattern: re.Pattern, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    words = [pattern.findall(f" {text}") if text else [] for text in texts]
    return pa.array(chain.from_iterable(words), pa.large_string()), np.array(
        [*map(len, words)], np.int64
    )


def _count_tokens(tokenizer: Tokenizer, pre_token: str) -> int:
    return len(tokenizer.encode(pre_token, add_special_tokens=False))


def _count_tokens_without_dummy_prefix(
    model: SentencePieceProcessor, pre_token: str
) -> int:
    """Count the tokens in a pre-token, excluding the dummy space that SentencePiece prepends to every input."""
    return len(model.encode(f"a{pre_token}")) - len(model.encode("a"))
