"""Test token counts against the reference tokenizer's encoding."""

import os
from collections import Counter
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from tellerworks.llm.pre_tokens import PreTokenizer
from tellerworks.llm.token_counts import count_tokens
from tellerworks.llm.vocabularies import read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_colliding_columns,
)
from tests.rows import row_multiset, values

FRAGMENTS = [
    *" \n\t\r\x1c\x85 　'sStdma1٣!😀́࢏",
    "  ",
    "'re",
    "'ll",
    "ve",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def rule(tokenizer):
    return PreTokenizer(tokenizer)


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        max_size=4,
    )
)
def test_pre_tokenization_matches_reference_tokenizer(tokenizer, rule, texts):
    def reference_split(text):
        for index, segment in enumerate(text.split("<|endoftext|>")):
            yield from ["<|endoftext|>"] * bool(index)
            yield from (
                segment[start:end]
                for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(segment)
            )

    expected = [list(reference_split(text)) for text in texts]
    pre_tokens, lengths = rule.split(texts)
    assert (pre_tokens.to_pylist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("common_limit", [0, 40, 10**6])
def test_counts_are_exact_for_any_broadcast_limit(
    spark, as_if_large, tokenizer, tokenizer_file, common_limit
):
    texts = [
        *(generate_text(n, 50) for n in range(30)),
        *EDGE_CASE_TEXTS,
        "it's  <|endoftext|> 12\n\n",
        generate_text("long", 150_000),
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (1, "another text"),
        (None, "no id"),
        (None, "none either"),
    ]
    counts_df = count_tokens(
        with_colliding_columns(make_documents(spark, rows)),
        tokenizer_file,
        common_limit,
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    ]
    assert row_multiset(counts_df) == Counter(expected)


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert values(count_tokens(make_documents(spark, []), tokenizer_file)) == []


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "piece_bpe_32k.model"])
def by_words(request, tokenizer_dir):
    """Return the path, vocabulary and reference token-count function for a tokenizer that is counted per word."""
    path = os.path.join(tokenizer_dir, request.param)
    if path.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        encode = partial(Tokenizer.from_file(path).encode, add_special_tokens=False)
    return path, read_vocabulary(path), lambda text: len(encode(text or ""))


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    text=st.lists(
        st.sampled_from([*FRAGMENTS, *"   ▁Σİ", "<s>"]) | st.characters(codec="utf-8")
    ).map("".join)
)
def test_per_word_token_counts_sum_to_text_token_count(by_words, text):
    _, vocabulary, reference_count = by_words
    assert sum(
        map(vocabulary.pieces, vocabulary.split([text])[0].to_pylist())
    ) == reference_count(text)


def test_word_based_counts_match_reference_tokenizer(spark, by_words):
    path, _, reference_count = by_words
    texts = [
        *(generate_text(n, 50) for n in range(10)),
        *EDGE_CASE_TEXTS,
        "  It's ▁ <s><|endoftext|>" + " " * 40 + "12\n\n ",
    ]
    counts_df = count_tokens(make_documents(spark, texts), path, common_limit=40)
    assert sorted(values(counts_df, "doc_id", "n_tokens")) == list(
        enumerate(map(reference_count, texts))
    )


@pytest.mark.parametrize(
    "change", [{"normalizer": normalizers.Lowercase()}, {"pre_tokenizer": None}]
)
def test_rejects_tokenizer_with_unsupported_pre_tokenization(
    spark, tokenizer_file, tmp_path, change
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for component, value in change.items():
        setattr(tokenizer, component, value)
    tokenizer.save(path := str(tmp_path / "changed.json"))
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents(spark, []), path)
