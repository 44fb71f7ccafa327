"""Test that large-ledger code paths return the same rows with fewer shuffles. All test data is synthetic."""

import random
import re
from datetime import datetime, timedelta

import pytest

from tellerworks.jobs.market import backfill_notes
from tellerworks.operators import admission, fraud
from tellerworks.operators.market.prices import Market
from tellerworks.plans import sizes
from tellerworks.plans.joins import with_exists_flag
from tellerworks.schema import INBOX, LEDGER_TABLES, TRANSACTIONS
from tests.feeds import make_quote_response, make_trading_tables
from tests.rows import (
    AS_OF,
    row_multiset,
    bank,
    populate_store,
    get_executed_plan,
    make_dataframe,
)

OTHER_RULES = (
    fraud.LargeDebit(1.000000001, with_credits=True),
    fraud.RapidBurst(timedelta(days=1), others=3),
    fraud.NewCountry("FR"),
    fraud.AccountDrain(0.5),
    fraud.DormantWakeup(timedelta(minutes=10)),
)


@pytest.fixture(scope="module")
def edgy_bank(spark):
    """Build a ledger with ties, nulls, extreme amounts, and timestamps on both sides of the rule thresholds."""
    choose = random.Random(0).choice
    base_times = [
        datetime(1969, 12, 31, 23, 55),
        *(datetime(2026, 1, 1) + timedelta(days) for days in (0, 60, 120.5)),
    ]
    txn_dates = [
        base + timedelta(minutes=m, microseconds=us)
        for base in base_times
        for m in (0, 10)
        for us in (0, 1)
    ]
    choices = {
        "account_id": range(1, 90),
        "txn_date": [None, *txn_dates],
        "amount": [
            None,
            0,
            "0.01",
            "0.03",
            "-0.02",
            -50,
            10,
            15,
            16,
            30,
            "9999999999.99",
        ],
        "txn_type": ["DEBIT", "DEBIT", "DEBIT", "CREDIT", "CREDIT", "FEE", None],
        "status": ["COMPLETED"] * 6 + ["FAILED", None],
        "merchant_country": ["US", "us", "FR", "", None],
    }
    rows = [
        {column: choose(options) for column, options in choices.items()}
        for _ in range(1200)
    ]
    return bank(spark, rows, accounts=[{}] * 85)


@pytest.mark.parametrize("rules", [fraud.RULES, OTHER_RULES, [fraud.DormantWakeup()]])
def test_single_pass_hits_match_window_function_hits(
    edgy_bank, either_path, monkeypatch, rules
):
    expected = row_multiset(
        fraud.apply_rules(edgy_bank.transactions, edgy_bank.accounts, rules)
    )
    assert {hit[3] for hit in expected} == {rule.flag_type for rule in rules}
    monkeypatch.setattr(fraud, "outgrows_cores", lambda _: True)
    assert (
        row_multiset(
            fraud.apply_rules(edgy_bank.transactions, edgy_bank.accounts, rules)
        )
        == expected
    )


def test_all_rules_share_one_shuffle_of_a_large_ledger(spark, monkeypatch):
    ledger = bank(
        spark,
        [{}, {}, {}, {"account_id": 2, "txn_date": None, "status": None}],
        accounts=[{}, {}],
    )
    monkeypatch.setattr(
        sizes, "tasks_needed", lambda _: 2 * spark.sparkContext.defaultParallelism
    )
    hits_df = fraud.apply_rules(ledger.transactions, ledger.accounts)
    assert get_executed_plan(hits_df).count("Exchange hashpartitioning") == 1
    assert row_multiset(hits_df, "flag_type") == {fraud.RapidBurst.flag_type: 3}


def test_payload_parser_codegen_stays_within_jit_method_size_limit(
    spark, settings, monkeypatch, capsys
):
    def explain_codegen(df, _, names):
        df.explain("codegen")
        return dict.fromkeys([None, *names], df)

    settings("spark.sql.codegen.hugeMethodLimit", "65535")
    settings("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(admission, "materialize_by", explain_codegen)
    inbox_df = make_dataframe(
        spark, INBOX, [{"target_table": "customers", "payload": "{}"}]
    )
    admission.read_inbox(inbox_df.distinct(), LEDGER_TABLES, AS_OF)
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_backfills_notes_in_large_partition_without_repartitioning(
    spark, store, monkeypatch
):
    rows = [
        {"txn_date": day, "merchant_name": name}
        for day in ("2026-01-02", None)
        for name in ("ABC Inc", "Shop")
    ]
    tables = make_trading_tables(
        spark, [make_quote_response("ABC", "1250", "1.5")], [], rows
    )
    populate_store(store, tables)
    prices = Market(tables.market_responses, tables.instruments).compute().prices
    monkeypatch.setattr(sizes, "TASK_INPUT_BYTES", 1000)
    monkeypatch.setattr(
        store, "append", lambda *_: pytest.fail("The rows were shuffled by month.")
    )

    assert [backfill_notes(store, prices, AS_OF).total for _ in range(2)] == [2, 0]
    assert store.parts(TRANSACTIONS.name) == {"2026-01": 1, "none": 1}
    for month, first_id in (("2026-01", 1), ("none", 3)):
        notes = row_multiset(
            store.read(TRANSACTIONS.name, [month]), "transaction_id", "market_notes"
        )
        assert notes == {
            (first_id, "ABC live: $1250.00 (↑1.50% today)"): 1,
            (first_id + 1, None): 1,
        }


@pytest.mark.parametrize("usually", [True, False])
def test_foreign_key_check_shuffles_only_keys(spark, settings, usually):
    settings("spark.sql.autoBroadcastJoinThreshold", "20k")
    child_df = spark.range(6000).selectExpr(
        "id", "nullif(id % 40 - 10, 0) AS parent", "string(id) AS payload"
    )
    parent_df = spark.range(6000).toDF("parent")
    result_df = with_exists_flag(
        child_df, parent_df, "parent", "found", spread_by="id", usually=usually
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(result_df)
    assert row_multiset(result_df) == row_multiset(
        child_df.selectExpr("*", "(parent > 0) IS TRUE")
    )
