"""Test the quality classifier, word vectors and temperature scaling."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tellerworks.llm.learning import fit_temperature, sigmoid
from tellerworks.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tellerworks.llm.word_vectors import DIMENSIONS, learn_word_vectors
from tellerworks.plans.frames import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    with_colliding_columns,
)
from tests.rows import index_by_key, values


def make_sample_text(seed: int) -> str:
    """Generate a sample text, corrupted in one of three ways if the seed is a multiple of four."""
    words = generate_text(seed, 30 + seed % 90).split()
    if seed % 4:
        return " ".join(words)
    return (
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:3] * 20)),
    )[seed % 3]


def make_labels(spark, rows):
    return literal_rows(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents(spark, [make_sample_text(doc_id) for doc_id in range(600)])


@pytest.fixture(scope="module")
def known(spark):
    return make_labels(spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)])


@pytest.fixture(scope="module")
def model(corpus, known):
    return fit_quality_model(corpus, known, max_examples=300)


def test_classifies_unlabelled_documents_accurately(corpus, model):
    scores = index_by_key(
        score_quality(corpus.where("doc_id >= 400"), model), "doc_id", "score"
    )
    assert (
        np.mean(
            [(score >= 0.5) == (doc_id % 4 > 0) for doc_id, score in scores.items()]
        )
        >= 0.98
    )


def test_model_is_unaffected_by_partitioning_and_invalid_or_duplicate_labels(
    spark, corpus, known, model
):
    ignored_labels_df = make_labels(
        spark, [(None, 1), (450, None), (451, 0), (451, 1), (9_999, 0), (1, 1)]
    )
    refitted_model = fit_quality_model(
        with_colliding_columns(corpus.repartition(7)),
        known.union(ignored_labels_df),
        max_examples=300,
    )
    texts = pa.array([make_sample_text(seed) for seed in range(1_000, 1_020)])
    assert (
        refitted_model.probabilities(texts).tolist()
        == model.probabilities(texts).tolist()
    )


def test_pooling_does_not_truncate_long_text(model):
    prefix = generate_text("opening", 20_000)
    suffix = " | ".join(generate_text("rest", 60_000).split())
    pooled = model.vectors.pool(pa.array([prefix, suffix, f"{prefix} {suffix}"]))[
        :, :DIMENSIONS
    ]
    assert pooled[2] == pytest.approx(
        np.average(pooled[:2], axis=0, weights=(20_000, 119_999)), abs=1e-4
    )


def test_scores_edge_case_rows_and_preserves_extra_columns(spark, model):
    documents_df = with_colliding_columns(
        make_documents(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, make_sample_text(1))]
        )
    )
    scores = index_by_key(score_quality(documents_df, model), "doc_id", "score")
    assert all(0 <= score <= 1 for score in scores.values()) and scores[
        0
    ] == pytest.approx(scores[1])
    filtered_df = filter_by_quality(
        documents_df.withColumn("score", F.lit("own")), model
    )
    assert filtered_df.columns == [*documents_df.columns, "score"] and set(
        values(filtered_df, "score")
    ) == {"own"}
    assert_colliding_columns_preserved(filtered_df)


def test_predicts_smoothed_prior_when_a_class_is_missing(spark):
    empty_model = fit_quality_model(make_documents(spark, []), make_labels(spark, []))
    positive_only_model = fit_quality_model(
        make_documents(spark, ["a", None]), make_labels(spark, [(0, 1), (1, 1)])
    )
    assert [
        fitted_model.probabilities(pa.array(["b"]))[0]
        for fitted_model in (empty_model, positive_only_model)
    ] == pytest.approx([0.5, 0.75])
    assert values(score_quality(make_documents(spark, []), empty_model)) == []


def test_words_in_same_context_have_similar_vectors(spark):
    texts = [f"the {pet} sleeps" for pet in ("cat", "dog")] + [
        "pay tax now",
        generate_text(0, 500),
    ]
    pooled = learn_word_vectors(make_documents(spark, texts)).pool(
        pa.array(["cat", "dog", "tax"])
    )
    cat, dog, tax = pooled[:, :DIMENSIONS]
    assert cat @ dog > max(cat @ tax, 0.25)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * true_logits, rng.random(20_000) < sigmoid(true_logits)
    ) == pytest.approx(3, rel=0.1)
