"""Tests that larger inputs increase the task count rather than the task size, without changing results."""

from datetime import date

import pytest

from tellerworks.jobs import flags
from tellerworks.operators import fraud
from tellerworks.operators.balances import balance_history
from tellerworks.operators.constraints import fill_defaults
from tellerworks.plans import grouping, joins, sizes
from tellerworks.schema import FRAUD_FLAGS
from tellerworks.sources.tables import Tables
from tests.rows import AS_OF, row_multiset, values


@pytest.fixture
def ledger(spark, awkward_bank, monkeypatch) -> Tables:
    """Return a ledger that requires two tasks per core, with a few keys treated as skewed."""
    tables = Tables.in_folder(spark, awkward_bank)
    bytes_per_task = sizes.input_bytes(tables.transactions) // (
        2 * spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(sizes, "TASK_INPUT_BYTES", bytes_per_task)
    monkeypatch.setattr(
        grouping,
        "busy_keys",
        lambda df, key, _: dict.fromkeys(values(df, key)[::50], 10**9),
    )
    return tables


def assert_enough_partitions(df) -> None:
    assert (
        df.rdd.getNumPartitions() > 2 * df.sparkSession.sparkContext.defaultParallelism
    )


def test_timelines_are_sorted_in_bounded_tasks(ledger, monkeypatch):
    rules = [fraud.LargeDebit(), fraud.RapidBurst(), fraud.DormantWakeup()]
    hits_df = fraud.find_hits(ledger.transactions, rules)
    assert_enough_partitions(hits_df)
    monkeypatch.undo()
    assert row_multiset(hits_df) == row_multiset(
        fraud.find_hits(ledger.transactions, rules)
    )


def assert_bursts_span_multiple_files(store) -> None:
    burst_flags_df = store.read(flags.FLAGS, [fraud.RapidBurst.flag_type])
    assert len(burst_flags_df.inputFiles()) > 1 and set(
        values(burst_flags_df, "flag_type")
    ) == {fraud.RapidBurst.flag_type}


def test_flags_for_one_rule_are_written_by_multiple_tasks(ledger, store):
    stored_df = flags.store_flags(store, ledger, AS_OF)
    hits_df = fraud.apply_rules(ledger.transactions, ledger.accounts)
    assert_bursts_span_multiple_files(store)
    assert row_multiset(stored_df, *hits_df.columns) == row_multiset(hits_df) and set(
        row_multiset(stored_df, "flag_id").values()
    ) == {1}


def test_reviewed_and_merged_flags_are_written_by_multiple_tasks(ledger, store):
    flags.store_flags(store, ledger, AS_OF, [fraud.RapidBurst()])
    flags.record_verdicts(store, ledger.fraud_reviews)
    assert_bursts_span_multiple_files(store)
    flags.merge_flags(store, ledger, AS_OF)
    assert_bursts_span_multiple_files(store)


def test_replaced_flags_are_written_by_multiple_tasks(ledger, store):
    flags.store_flags(store, ledger, AS_OF, [fraud.AccountDrain()])
    flags.replace_rule_flags(store, ledger, AS_OF, fraud.RapidBurst())
    assert_bursts_span_multiple_files(store)


@pytest.mark.parametrize("rows_per_salt", [joins.ROWS_PER_SALT, 10])
def test_stored_flags_are_validated_in_bounded_tasks(
    spark, store, settings, monkeypatch, rows_per_salt
):
    ids_df = spark.range(4000).selectExpr(
        "id AS transaction_id", "id AS account_id", "id AS customer_id"
    )
    parent_tables = Tables(lambda table: ids_df.select(table.key))
    flags_df = spark.range(4001).selectExpr(
        "id AS flag_id",
        "if(id % 2 = 0, id, NULL) AS transaction_id",
        "if(id = 7, -1, id % 3) AS account_id",
        "if(id = 9, -2, id % 3) AS customer_id",
        "'MANUAL' AS flag_type",
        "'LOW' AS severity",
    )
    with store.commit():
        store.append(flags.FLAGS, fill_defaults(flags_df, FRAUD_FLAGS, AS_OF))
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    bytes_per_task = sizes.input_bytes(ids_df) // (
        8 * spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(sizes, "TASK_INPUT_BYTES", bytes_per_task)

    violations_df = flags.check_flags(store, parent_tables)
    assert_enough_partitions(violations_df)
    assert sorted(values(violations_df)) == [
        (7, "account_id", "REFERENCE", "-1"),
        (9, "customer_id", "REFERENCE", "-2"),
        (4000, "transaction_id", "REFERENCE", "4000"),
    ]
