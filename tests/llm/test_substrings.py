"""Test substring deduplication against a brute-force sliding-window search."""

import random

import numpy as np
import pytest

from tellerworks.llm.phrases import PhraseSearch
from tellerworks.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    with_colliding_columns,
)
from tests.rows import row_multiset, index_by_key, get_executed_plan, values


def brute_force(texts, window):
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        words, removed_indices = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = (
            [word for i, word in enumerate(words) if i not in removed_indices],
            len(words),
            len(removed_indices),
        )
    return results


def assert_matches_brute_force(spark, texts, window):
    actual = index_by_key(
        remove_repeated_passages(make_documents(spark, texts), window),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    )
    tokenized = {
        doc_id: ((text or "").encode().split(), *counts)
        for doc_id, (text, *counts) in actual.items()
    }
    assert tokenized == brute_force(texts, window)


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_detects_window_length_duplicates_at_all_offsets_but_not_shorter_ones(
    spark, as_if_large
):
    texts = [
        f"{generate_text(f'{side}{offset_a} {offset_b} {length}', offset)} {generate_text(f'{offset_a} {offset_b} {length}', length)} {side}"
        for offset_a in range(13)
        for offset_b in range(13)
        for length in (19, 20)
        for side, offset in (("a", offset_a), ("b", offset_b))
    ]
    assert_matches_brute_force(spark, texts, 20)


@pytest.mark.parametrize("window", [1, 10, 50])
def test_matches_brute_force_on_duplicate_skewed_repetitive_and_edge_case_texts(
    spark, window
):
    rng = random.Random(window)
    frequent_passage = generate_text("hot", 70)
    texts = [
        f"{generate_text(n, rng.randint(0, 40))}\t{frequent_passage}\n\n{generate_text(-n, rng.randint(0, 40))}"
        for n in range(40)
    ]
    texts += [
        " ".join(rng.choices("ab", k=400)),
        "echo " * 500,
        frequent_passage,
        frequent_passage,
        "one",
        *EDGE_CASE_TEXTS,
        generate_text("long", 60_000),
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, window)


@pytest.mark.parametrize("report_earliest", [False, True])
def test_incremental_bucket_aggregation_preserves_match_positions(
    spark, settings, report_earliest
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    documents_df = make_documents(
        spark, [f"own{doc_id} hot" for doc_id in range(30)]
    ).selectExpr("*", "array(0) AS hints")
    search = PhraseSearch(
        1,
        lambda n_positions, _: np.arange(n_positions),
        1,
        96,
        report_earliest,
        entries_per_fold=3,
    )
    starts_by_doc = {
        doc_id: set(starts) for doc_id, starts in values(search.run(documents_df))
    }
    assert starts_by_doc == dict.fromkeys(range(0 if report_earliest else 1, 30), {1})


def test_preserves_remaining_whitespace_and_reports_removed_spans(spark):
    result = remove_repeated_passages(
        make_documents(spark, ["a b c", " x\n\na  b\tc y\nz a b c", None]), window=3
    )
    assert index_by_key(result, "doc_id", "text", "removed") == {
        0: ("a b c", []),
        1: (" x\n\ny\nz ", [{"start": 1, "end": 4}, {"start": 6, "end": 9}]),
        2: (None, []),
    }


def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(spark):
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c d"), (2, "a b c d")]
    result = remove_repeated_passages(
        with_colliding_columns(make_documents(spark, rows)), window=3
    )
    assert row_multiset(result, "doc_id", "text") == {
        (None, "a b c"): 1,
        (1, "a b c"): 2,
        (2, "d"): 2,
    }
    assert_colliding_columns_preserved(result)
    assert values(remove_repeated_passages(make_documents(spark, []))) == []


def test_texts_are_shuffled_once(spark, as_if_large, tmp_path):
    make_documents(
        spark, [f"{n} {generate_text(0, 30)}" for n in range(9)]
    ).write.parquet(path := str(tmp_path / "documents"))
    plan = get_executed_plan(remove_repeated_passages(spark.read.parquet(path)))
    assert (
        sum(
            "ReusedExchange" in line and "content#" in line
            for line in plan.splitlines()
        )
        == 2
    )
    assert "hashpartitioning(cast(" not in plan
