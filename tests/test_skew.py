"""Operator tests on a skewed ledger: one account holds a third of the rows, most with the same timestamp."""

import pytest
from pyspark.sql import functions as F

from tellerworks.jobs import publish
from tellerworks.jobs.flags import store_flags
from tellerworks.models.anomalies import spending_anomalies
from tellerworks.operators import audit, fraud, timelines
from tellerworks.schema import TRANSACTIONS
from tellerworks.sources.tables import Tables
from tests.rows import AS_OF, make_dataframe, values

ROW_COUNT = 240_000


@pytest.fixture(scope="module")
def transactions(spark, tmp_path_factory):
    df = spark.range(ROW_COUNT).selectExpr(
        "id AS transaction_id",
        "if(id % 3 = 0, 0, id % 5000) AS account_id",
        "TIMESTAMP_NTZ '2026-01-01' + make_dt_interval(0, 0, int(if(id % 3 = 0 AND id > 900, 0, id * 7919 % 500000)))"
        " AS txn_date",
        "if(id % 101 = 0, 900, 10) AS amount",
        "if(id % 7 = 0, 'CREDIT', 'DEBIT') AS txn_type",
        "if(id % 2 = 0, 'FR', 'US') AS merchant_country",
        "if(id % 11 = 0, 'FAILED', 'COMPLETED') AS status",
    )
    path = str(tmp_path_factory.mktemp("skewed") / "transactions")
    df.to(make_dataframe(spark, TRANSACTIONS, []).schema).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def accounts(spark):
    return spark.range(5000).selectExpr(
        "id AS account_id", "id div 2 AS customer_id", "100.00 AS balance"
    )


def fingerprint(df) -> list:
    return values(df.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))))


def test_isolating_skewed_account_produces_same_flags(
    as_if_large, transactions, accounts, monkeypatch
):
    assert len(timelines.History(transactions).timelines) == 2
    split_fingerprint = fingerprint(fraud.apply_rules(transactions, accounts))
    monkeypatch.setattr(timelines, "BUSY_ACCOUNT_ROWS", ROW_COUNT)
    assert split_fingerprint == fingerprint(fraud.apply_rules(transactions, accounts))


def test_skewed_account_statement_spans_multiple_partitions(
    as_if_large, transactions, accounts
):
    statements_df = audit.account_statements(transactions, accounts).withColumn(
        "task", F.spark_partition_id()
    )
    partition_stats_df = (
        statements_df.where("account_id = 0")
        .groupBy("task")
        .agg(F.count("*"), F.sum("line_number"))
    )
    counts, sums = zip(*(row[1:] for row in values(partition_stats_df)), strict=True)
    assert len(counts) > 1
    assert sum(sums) == sum(counts) * (sum(counts) + 1) // 2


def test_large_duplicate_groups_each_keep_one_original(as_if_large, transactions):
    distinct_count = transactions.drop("transaction_id").distinct().count()
    assert audit.duplicate_postings(transactions).count() == ROW_COUNT - distinct_count


@pytest.fixture
def watched(spark, transactions, awkward_bank):
    """Return a ledger containing the skewed transactions and a function that reports their scan count."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = transactions.mapInArrow(count_rows, transactions.schema)
    return (
        Tables.in_folder(spark, awkward_bank).replacing(TRANSACTIONS, instrumented_df),
        lambda: rows_read.value / ROW_COUNT,
    )


def test_fraud_rules_scan_ledger_at_most_five_times(as_if_large, watched, store):
    ledger, get_scan_count = watched
    store_flags(store, ledger, AS_OF)
    assert 0 < get_scan_count() <= 5


def test_anomaly_detection_scans_ledger_at_most_five_times(
    spark, as_if_large, watched, accounts
):
    ledger, get_scan_count = watched
    ranked_df = spending_anomalies(
        ledger.transactions, accounts, spark.range(10).toDF("transaction_id")
    )
    assert ranked_df.count() == ROW_COUNT - 10
    assert 0 < get_scan_count() <= 5


def test_dashboard_scans_ledger_at_most_seven_times(
    spark, as_if_large, watched, tmp_path, monkeypatch
):
    ledger, get_scan_count = watched
    monkeypatch.setattr(publish, "open_ledger", lambda *_: ledger)
    publish.run_dashboard(spark, "ledger", str(tmp_path), AS_OF)
    assert 0 < get_scan_count() <= 7
