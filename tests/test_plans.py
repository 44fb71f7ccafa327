"""Tests for skew-resistant joins and ordering against naive equivalents, and for the main queries' physical plans."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tellerworks.errors import LedgerError
from tellerworks.plans.frames import literal_rows
from tellerworks.plans.joins import busy_keys, lookup_join, bloom_filter
from tellerworks.plans.ordering import number_rows, rank_descending, running_totals
from tellerworks.plans.reuse import run_concurrently
from tellerworks.plans.sizes import coalesce_to_large_partitions
from tellerworks.queries import credit, dashboard, fraud, market, reports
from tellerworks.session import get_checkpoint_dir
from tests.rows import row_multiset, index_by_key, get_executed_plan, values


@pytest.fixture
def lopsided(spark):
    """Return 150,000 skewed rows: a third with key 7, a third with a null key, and the rest evenly distributed."""
    return spark.range(150_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 1000 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, lopsided, how):
    lookup_df = spark.range(500).selectExpr("int(id) AS key", "id * 2 AS fact")
    salted_df = lookup_join(lopsided, lookup_df, "key", how, spread_by="id")
    assert row_multiset(salted_df) == row_multiset(lopsided.join(lookup_df, "key", how))


def test_salting_distributes_hot_and_null_keys_across_partitions(
    spark, as_if_large, lopsided
):
    joined_df = lookup_join(
        lopsided,
        spark.range(500).selectExpr("id AS key", "id AS fact"),
        "key",
        "left",
        spread_by="id",
    )
    partition_counts_df = joined_df.groupBy(
        "key", "fact", F.spark_partition_id()
    ).count()
    assert max(values(partition_counts_df, "count")) <= 30_000


def test_lookup_table_is_broadcast_only_within_threshold(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "1000")
    df = spark.range(5000)
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(df, spark.range(100), "id", spread_by="id")
    )
    assert "Broadcast" not in get_executed_plan(
        lookup_join(df, spark.range(4000), "id", spread_by="id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_input_avoids_shuffling_large_lookup_table(spark, settings, how):
    settings("spark.sql.autoBroadcastJoinThreshold", "1000")
    small_df = spark.range(-5, 5).selectExpr("nullif(id div 2, 1) AS id")
    lookup_df = spark.range(4000)
    joined_df = lookup_join(small_df, lookup_df, "id", how, spread_by="id")
    assert "hashpartitioning" not in get_executed_plan(joined_df)
    assert row_multiset(joined_df) == row_multiset(small_df.join(lookup_df, "id", how))


def test_hot_key_threshold_is_relative_to_partition_size(spark, settings):
    df = spark.range(1_000_000).selectExpr("if(id % 2 = 0, -1, id % 100) AS key")
    assert list(busy_keys(df, F.col("key"), more_rows_than=100)) == [-1]
    settings("spark.sql.shuffle.partitions", "100")
    assert len(busy_keys(df, F.col("key"), more_rows_than=100)) == 51


def test_bloom_filter_keeps_all_matches_without_shuffling_input(spark, as_if_large):
    df = spark.range(200_000).selectExpr("id", "xxhash64(id) AS fingerprint")
    filtered_df = bloom_filter(df, df.where("id % 10 = 0"), "fingerprint")
    assert get_executed_plan(filtered_df).count(
        "Exchange hashpartitioning"
    ) == 1 and "SortMergeJoin" not in get_executed_plan(filtered_df)
    retained_ids = set(values(filtered_df, "id"))
    assert retained_ids >= set(range(0, 200_000, 10)) and len(retained_ids) < 20_100


def test_coalesced_partition_count_scales_with_input_size(spark):
    partition_counts = [
        coalesce_to_large_partitions(
            spark.range(0, num_rows, 1, 5_000)
        ).rdd.getNumPartitions()
        for num_rows in (10**4, 2**37)
    ]
    assert partition_counts == [spark.sparkContext.defaultParallelism, 1_025]


@pytest.mark.parametrize("size", [0, 1, 500])
def test_row_numbers_are_contiguous_across_partitions(spark, as_if_large, size):
    keys = random.Random(size).sample(range(-(10**15), 10**15), size)
    numbered = number_rows(
        literal_rows(spark, [(key,) for key in keys], "key bigint"),
        ["key"],
        "n",
        start=41,
    )
    assert numbered.total == size
    assert index_by_key(numbered.rows, "n", "key") == dict(
        enumerate(sorted(keys), start=41)
    )


def test_ties_share_rank_across_partitions(spark, as_if_large):
    rng = random.Random(2)
    scores = [rng.choice([None, 5, rng.randrange(12)]) for _ in range(600)]
    ranked_df = rank_descending(
        literal_rows(spark, enumerate(scores), "id int, score int"),
        [F.col("score")],
        "id",
        "rank",
    )
    non_null_scores = [score for score in scores if score is not None]
    expected = [
        1 + sum(score is None or other > score for other in non_null_scores)
        for score in scores
    ]
    assert index_by_key(ranked_df, "id", "rank") == dict(enumerate(expected))


def test_running_totals_handle_groups_spanning_partitions(spark, as_if_large):
    rng = random.Random(4)
    rows = [
        (position, rng.choice([None, 3, 3, rng.randrange(20)]), rng.randint(-9, 9))
        for position in range(600)
    ]
    df = literal_rows(spark, rows, "place int, owner int, amount int")
    actual = index_by_key(
        running_totals(df, "owner", ["place"], {"sum": F.col("amount")}),
        "place",
        "sum",
        "sum_total",
    )
    for group_key in {row[1] for row in rows}:
        positions, _, amounts = zip(
            *(row for row in rows if row[1] == group_key), strict=True
        )
        assert [actual[position] for position in positions] == [
            (running_total, sum(amounts)) for running_total in accumulate(amounts)
        ]


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_checkpoint_dir_is_required_on_cluster(spark, settings, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(LedgerError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)


@pytest.mark.parametrize(
    "query",
    [
        credit.credit_score_backfill,
        dashboard.portfolio_kpis,
        market.trade_positions,
        reports.savings_projection,
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, awkward_bank, query):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InPandas",
        get_executed_plan(query(spark, awkward_bank)),
    )


def test_credit_scoring_scan_uses_predicate_pushdown_and_column_pruning(
    spark, settings, awkward_bank
):
    settings("spark.sql.maxMetadataStringLength", "1000")
    [scan] = [
        line
        for line in get_executed_plan(
            credit.credit_scores(spark, awkward_bank)
        ).splitlines()
        if "ledger_tr" in line
    ]
    assert "EqualTo(status,COMPLETED)" in scan
    assert re.findall(r"(\w+):", scan.partition("struct<")[2]) == [
        "account_id",
        "txn_date",
        "amount",
        "txn_type",
        "status",
    ]


def test_time_based_fraud_rules_share_one_shuffle_and_window(spark, awkward_bank):
    plan = get_executed_plan(fraud.fraud_summary(spark, awkward_bank))
    assert len(re.findall(r"Exchange hashpartitioning\(account_id#\w+, \d", plan)) == 1
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert sorted("merchant_country" in window for window in windows) == [False, True]
