"""Test apportionment against sequential Sainte-Lague allocation, and source mixing against its targets."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tellerworks.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from tellerworks.llm.mixing import MixConfig, mix_documents, plan_mix, weights_by_name
from tellerworks.plans.frames import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    assert_native_plan,
    generate_text,
    with_colliding_columns,
)
from tests.rows import row_multiset, index_by_key, values

WEIGHTS = {"hot": 1, "rare": 5, "middling": 2, None: 2}


def allocate_seats_sequentially(votes, seats):
    allocations = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        allocations[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * allocations[party] + 1),
            )
        ] += 1
    return allocations


def test_sainte_lague_matches_sequential_allocation(spark):
    rng = random.Random(0)
    cases = [
        ([53_000, 24_000, 23_000], 7),
        ([0, 0], 3),
        ([5, 5, 5], 4),
        ([1_000] + [9] * 30, 60),
    ]
    cases += [
        ([rng.choice([0, 1, 7, rng.randint(1, 999)]) for _ in range(n % 9 + 1)], n)
        for n in range(150)
    ]
    rows = [
        (case_id, *party, seats)
        for case_id, (votes, seats) in enumerate(cases)
        for party in enumerate(votes)
    ]
    parties_df = literal_rows(
        spark, rows, "house int, party int, votes long, seats long"
    )
    result = allocate_sainte_lague(
        parties_df, "party", F.col("votes"), F.col("seats"), "won", within=["house"]
    )
    allocations = values(result.orderBy("house", "party"), "won")
    assert allocations[:3] == [3, 2, 2] and allocations == [
        seats for case in cases for seats in allocate_seats_sequentially(*case)
    ]


def test_redistributes_excess_until_all_shares_are_within_caps(spark):
    rows = [
        ("a", 5, 10),
        ("b", 2, 30),
        ("c", 2, 100),
        ("d", 1, 100),
        ("e", 0, 50),
        ("f", 4, 0),
    ]
    parties_df = literal_rows(spark, rows, "party string, weight int, cap int")
    shares = index_by_key(
        allocate_capped_shares(
            parties_df, F.lit(100), F.col("weight"), F.col("cap"), "share"
        ),
        "party",
        "share",
    )
    assert shares == pytest.approx({"a": 10, "b": 30, "c": 40, "d": 20, "e": 0, "f": 0})


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(1)
    sources = (
        ["hot"] * 2_000
        + ["rare"] * 30
        + ["middling"] * 700
        + [None] * 600
        + ["unwanted"] * 50
    )
    rows = [
        (doc_id, source, rng.choice([0, 5, 80, 300, 2_000]))
        for doc_id, source in enumerate(sources)
    ]
    return literal_rows(spark, rows, "doc_id long, source string, tokens long")


def test_sources_meet_targets_within_upsampling_limit(sized, as_if_large):
    plan_df = plan_mix(sized, F.col("tokens"), weights_by_name(WEIGHTS))
    assert_native_plan(plan_df)
    rows = plan_df.collect()
    sizes, targets = (
        {row.source: row[name] for row in rows} for name in ("source_size", "target")
    )
    tokens_per_weight = (sum(sizes.values()) - 3 * sizes["rare"]) / 5
    expected = {
        "rare": 3 * sizes["rare"],
        "hot": tokens_per_weight,
        "middling": 2 * tokens_per_weight,
        None: 2 * tokens_per_weight,
        "unwanted": 0,
    }
    assert targets == pytest.approx(expected)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target)
            <= MixConfig().block_size
        )
    for row in rows:
        assert (
            row.copies * row.size + (row.part_end or 0) - (row.part_start or 0)
            == row.taken
            <= 3 * row.size
        )
    assert sum(row.part_start is not None for row in rows) < len(rows) / 50


def test_sampling_depends_on_seed_but_not_partitioning(sized):
    def sample(df, seed):
        return row_multiset(
            plan_mix(
                df, F.col("tokens"), weights_by_name(WEIGHTS), MixConfig(seed=seed)
            ),
            "doc_id",
            "taken",
        )

    assert sample(sized.repartition(7), 0) == sample(sized, 0) != sample(sized, 1)


def test_sampling_is_order_independent_when_id_and_size_tie(spark):
    def sample(rows):
        corpus_df = literal_rows(
            spark, rows, "doc_id long, source string, text string"
        ).coalesce(1)
        return row_multiset(
            mix_documents(corpus_df, F.lit(1), MixConfig(budget=0.3, block_size=10)),
            "text",
        )

    rows = [(None, "hot", generate_text(seed, 10)) for seed in range(40)]
    sampled = sample(rows)
    assert sampled.total() == 12 and sampled == sample(rows[::-1])


def test_mix_contains_full_copies_and_substrings_of_edge_case_rows(spark):
    rows = [
        (doc_id, "hot" if doc_id % 5 else None, generate_text(doc_id, 40))
        for doc_id in range(50)
    ]
    rows += [
        rows[0],
        (None, "hot", generate_text("no id", 30)),
        *((60, "hot", text) for text in EDGE_CASE_TEXTS),
        (70, "rare", ""),
    ]
    corpus_df = with_colliding_columns(
        literal_rows(spark, rows, "doc_id long, source string, text string")
    )
    mix_df = mix_documents(corpus_df, weights_by_name(WEIGHTS), MixConfig(block_size=1))
    assert_colliding_columns_preserved(mix_df)
    word_counts = Counter()
    for doc_id, source, text, n_words in values(
        mix_df, "doc_id", "source", "text", "n_words"
    ):
        assert 0 < n_words == len(text.encode().split())
        assert any(text in (row[2] or "") for row in rows if row[0] == doc_id)
        word_counts[source] += n_words
    assert set(values(mix_df, "doc_id", "source", "key")) <= {
        (*row[:2], "own key") for row in rows
    }
    total_words = sum(len((row[2] or "").encode().split()) for row in rows)
    assert word_counts == {None: 3 * 440, "hot": total_words - 3 * 440}
    assert values(mix_documents(corpus_df.where("false"), F.lit(1))) == []
