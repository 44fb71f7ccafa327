"""Test line deduplication against a sequential reference implementation."""

import random
from itertools import pairwise

from pyspark.sql import functions as F

from tellerworks.llm.line_chunks import split_into_chunks, remove_repeated_chunks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    assert_native_plan,
    make_documents,
    generate_text,
    with_colliding_columns,
)
from tests.rows import row_multiset, index_by_key, get_executed_plan, values

NOTICE = "\n".join(generate_text(f"notice {i}", 5) for i in range(30))


def brute_force(texts):
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        lines, removed_indices, n_duplicates = (text or "").split("\n"), set(), 0
        nonblank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        for first, last in pairwise(nonblank_indices):
            if (chunk := tuple(lines[first : last + 1])) in seen:
                removed_indices.update(range(first, last + 1))
                n_duplicates += 1
            seen.add(chunk)
        kept_lines = (
            []
            if removed_indices and removed_indices >= set(nonblank_indices)
            else [line for i, line in enumerate(lines) if i not in removed_indices]
        )
        results[doc_id] = (
            text and "\n".join(kept_lines),
            len(nonblank_indices[1:]),
            n_duplicates,
        )
    return results


def test_removes_duplicate_multiline_blocks_at_any_length_and_offset(spark):
    texts, expected = [], []
    for length in range(1, 9):
        for case in range(25):
            shared_lines = [f"run {length} {case} {line}" for line in range(length)]
            first, second = (
                [f"{name} {length} {case} {line}" for line in range(4)]
                for name in ("first", "second")
            )
            original, with_duplicate = (
                lines[:offset] + shared_lines + lines[offset:]
                for lines, offset in ((first, case // 5), (second, case % 5))
            )
            texts += ["\n".join(original), "\n".join(with_duplicate)]
            expected += [
                "\n".join(original),
                "\n".join(second if length > 1 else with_duplicate),
            ]
    assert index_by_key(
        remove_repeated_chunks(make_documents(spark, texts)), "doc_id", "text"
    ) == dict(enumerate(expected))


def test_blank_lines_cause_no_missed_or_false_duplicates(spark):
    texts = [
        "\na\n\n \nb\n\n",
        "\na\n\n \nb\n\n",
        "c\n\na\n\n \nb\nd",
        "\na\n\n \ne",
        "a\nb",
    ]
    expected = [texts[0], "", "c\n\nd", *texts[3:]]
    assert index_by_key(
        remove_repeated_chunks(make_documents(spark, texts)), "doc_id", "text"
    ) == dict(enumerate(expected))


def test_keeps_only_first_occurrence_of_each_chunk(spark, as_if_large):
    rng = random.Random(0)
    lines = ["", " ", "a\r", *(generate_text(seed, 3) for seed in range(5))]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(100)]
    texts += [
        f"{generate_text(n, 4)}\n{NOTICE}\n{generate_text(-n, 4)}\n" for n in range(50)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n".join(str(rng.randrange(60)) for _ in range(30_000)),
    ]
    result = remove_repeated_chunks(make_documents(spark, texts))
    assert_native_plan(result)
    assert index_by_key(
        result, "doc_id", "text", "n_chunks", "n_removed_chunks"
    ) == brute_force(texts)


def test_prepending_lines_preserves_chunk_boundaries(spark):
    texts = ["\n".join([*map(str, range(shift)), NOTICE]) for shift in range(6)]
    chunks_per_doc = values(
        make_documents(spark, texts).select(split_into_chunks(F.col("text")))
    )
    reconstructed = [
        "\n".join([first, *(chunk.partition("\n")[2] for chunk in rest)])
        for first, *rest in chunks_per_doc
    ]
    assert sorted(reconstructed) == sorted(texts)
    assert len({tuple(chunks[-29:]) for chunks in chunks_per_doc}) == 1
    assert all("\n" in chunk for chunks in chunks_per_doc for chunk in chunks)


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *cols: (
            xxhash64(*cols) % 2 if str(cols[0]) == "chunk" else xxhash64(*cols)
        ),
    )
    texts = [NOTICE, NOTICE.upper(), NOTICE]
    result = remove_repeated_chunks(make_documents(spark, texts))
    assert index_by_key(
        result, "doc_id", "text", "n_chunks", "n_removed_chunks"
    ) == brute_force(texts)


def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(spark):
    documents_df = with_colliding_columns(
        make_documents(
            spark,
            [(None, NOTICE), (None, NOTICE), (1, NOTICE), (1, NOTICE), (1, "other")],
        )
    )
    result = remove_repeated_chunks(documents_df)
    assert row_multiset(result, "doc_id", "text") == {
        (None, NOTICE): 2,
        (1, ""): 2,
        (1, "other"): 1,
    }
    assert_colliding_columns_preserved(result)
    assert values(remove_repeated_chunks(make_documents(spark, []))) == []


def test_texts_are_shuffled_once(spark, as_if_large, tmp_path):
    make_documents(spark, [f"{n}\n{NOTICE}" for n in range(9)]).write.parquet(
        path := str(tmp_path / "documents")
    )
    plan = get_executed_plan(remove_repeated_chunks(spark.read.parquet(path)))
    assert (
        sum("Project" in line and "split(text" in line for line in plan.splitlines())
        == 1
    )
