"""Test the pipeline on a synthetic corpus with one case per stage, plus edge-case rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tellerworks.plans.frames import literal_rows
from tellerworks.plans.reuse import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    with_colliding_columns,
)
from tests.rows import row_multiset, index_by_key, values

JUNK = range(100, 140)
QUOTING = 200
COPY = 201
NEAR_COPY = 202
LEAKING = 203
BENCHMARK_ITEM = generate_text("item", 25)


def make_article(seed: int) -> str:
    return "\n".join(generate_text(f"{seed} {line}", 30) for line in range(20))


def with_metadata_columns(df):
    source = F.expr("if(doc_id % 3 = 0, NULL, string(doc_id % 3))")
    return with_colliding_columns(df).withColumns(
        {"source": source, "n_chars": F.length("text").cast("long")}
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    texts = {doc_id: make_article(doc_id) for doc_id in range(100)}
    texts |= {doc_id: " | ".join(make_article(doc_id).split()) for doc_id in JUNK}
    texts[QUOTING], texts[COPY] = (
        f"{make_article(QUOTING)}\n{make_article(1)}",
        make_article(2),
    )
    texts[NEAR_COPY], texts[LEAKING] = (
        make_article(3).replace("\n", " ") + " lo",
        f"{make_article(LEAKING)} {BENCHMARK_ITEM}",
    )
    labels = [(doc_id, int(doc_id not in JUNK)) for doc_id in range(140)]
    tables = {
        "documents": with_metadata_columns(
            make_documents(spark, [*texts.items(), (4, texts[4])])
        ),
        "labels": literal_rows(spark, labels, "doc_id long, quality int"),
        "benchmark": literal_rows(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder, monkeypatch):
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_outputs.append(materialize(df)) or stage_outputs[-1],
    )
    mix_df = corpus_pipeline.run(spark, folder)
    input_df = spark.read.parquet(f"{folder}/documents.parquet")

    remaining_ids = set(values(input_df, "doc_id"))
    for stage_df, removed_ids in zip(
        stage_outputs, (JUNK, [COPY], [NEAR_COPY], [LEAKING]), strict=False
    ):
        remaining_ids -= set(removed_ids)
        assert (
            stage_df.dtypes == input_df.dtypes
            and set(values(stage_df, "doc_id")) == remaining_ids
        )
    text, n_chars = index_by_key(stage_outputs[2], "doc_id", "text", "n_chars")[QUOTING]
    assert text.startswith(make_article(QUOTING)) and n_chars == len(text) < 1.5 * len(
        make_article(QUOTING)
    )

    assert_colliding_columns_preserved(mix_df)
    assert (
        set(values(mix_df, "doc_id")) <= remaining_ids
        and max(row_multiset(mix_df, "doc_id", "copy").values()) == 1
    )
    word_counts = index_by_key(
        mix_df.groupBy("source").agg(F.sum("n_words").alias("words")), "source", "words"
    )
    words_per_weight = sum(word_counts.values()) / 8
    assert word_counts == pytest.approx(
        {"1": 5 * words_per_weight, "2": 2 * words_per_weight, None: words_per_weight},
        abs=64,
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, stage):
    edge_case_df = with_metadata_columns(
        make_documents(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                (None, None),
                (None, make_article(0)),
                (None, make_article(0)),
            ],
        )
    )
    assert_colliding_columns_preserved(stage(spark, edge_case_df, folder))
    assert stage(spark, materialize(edge_case_df.where("false")), folder).isEmpty()
