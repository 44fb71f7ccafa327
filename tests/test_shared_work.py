"""Tests that jobs avoid redundant computation without changing their results. All test data is synthetic."""

import re
from pathlib import Path

import pytest

from tellerworks.jobs import ledger, market, publish, refresh, risk
from tellerworks.operators import fraud
from tellerworks.operators.market import notes
from tellerworks.operators.market.prices import Market
from tellerworks.plans import sizes
from tellerworks.queries import fraud as fraud_queries
from tellerworks.queries.context import create_analysis
from tellerworks.schema import LOAN_PAYMENTS, TRANSACTIONS
from tellerworks.sources.store import Store
from tests.awkward import write_input_folder
from tests.feeds import (
    INSTRUMENTS,
    make_inbox_transaction,
    make_quote_response,
    make_trading_tables,
)
from tests.rows import AS_OF, row_multiset, populate_store, make_dataframe, count_scans


@pytest.fixture(scope="module")
def odd_bank(tmp_path_factory) -> str:
    """Write an input folder with null keys and strings, an unknown account and duplicate IDs."""
    rows_with_nulls = [
        {column: None}
        for column in (
            "account_id",
            "txn_date",
            "amount",
            "txn_type",
            "status",
            "merchant_country",
        )
    ]
    recent_txn = {"account_id": 2, "txn_date": "2026-06-01"}
    input_tables = {
        "customers": [{}, {"full_name": None}, {"customer_id": 2}, {}],
        "accounts": [{}, {"customer_id": 2}, {"customer_id": None}],
        "ledger_transactions": [
            *rows_with_nulls,
            {"account_id": 3},
            {"account_id": 99},
            {**recent_txn, "txn_type": "CREDIT", "merchant_name": "ABC Inc"},
            *[{**recent_txn, "transaction_id": 40, "merchant_country": "FR"}] * 2,
        ],
        "ledger_inbox": [make_inbox_transaction(1, merchant_country="DE")],
        "instruments": INSTRUMENTS,
        "market_responses": [make_quote_response("ABC", "2")],
        "trades": [{"symbol": "ABC"}],
    }
    return write_input_folder(tmp_path_factory.mktemp("odd"), input_tables)


def spy_on_store_replace(patch) -> dict:
    """Patch `Store.replace` and return a dict that captures the latest DataFrame passed for each table."""
    captured_dfs, original_replace = {}, Store.replace

    def replace_spy(store, name, df, *args, **kwargs):
        captured_dfs[name] = df
        return original_replace(store, name, df, *args, **kwargs)

    patch.setattr(Store, "replace", replace_spy)
    return captured_dfs


@pytest.fixture(scope="module")
def refreshed(spark, odd_bank, tmp_path_factory):
    """Run a refresh on the large-ledger code path and return the store and each replaced table's DataFrame."""
    store_root = str(tmp_path_factory.mktemp("refreshed"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fraud, "outgrows_cores", lambda _: True)
        captured_dfs = spy_on_store_replace(patch)
        refresh.run_refresh(spark, odd_bank, store_root, AS_OF)
    return Store(spark, store_root), captured_dfs


@pytest.mark.parametrize("name", ["customer_cash_flow", "segment_counts"])
def test_refresh_datasets_reuse_monthly_account_aggregates(refreshed, name):
    store, captured_dfs = refreshed
    assert row_multiset(store.read(name)) == row_multiset(
        publish.DASHBOARD[name].build(risk.load_stored_analysis(store, AS_OF))
    )
    assert count_scans(captured_dfs[name], TRANSACTIONS.name) == 0


def test_previous_decisions_scan_ledger_once_for_scores_and_once_for_flags(
    spark, odd_bank, refreshed
):
    store, captured_dfs = refreshed
    assert row_multiset(store.read(refresh.PREVIOUS_DECISIONS)) == row_multiset(
        create_analysis(spark, odd_bank).decisions
    )
    assert count_scans(captured_dfs[refresh.PREVIOUS_DECISIONS], TRANSACTIONS.name) == 2


def test_stale_decisions_reuse_scores_from_rescore(spark, odd_bank, monkeypatch):
    previous_decisions = set()

    def rescore_spy(*args):
        decisions = risk.open_analysis(*args).decisions
        previous_decisions.update(
            row_multiset(decisions, "customer_id", "fraud_flags", "loan_decision")
        )
        return risk.run_rescore(*args)

    monkeypatch.setattr(fraud_queries, "run_rescore", rescore_spy)
    result = fraud_queries.risk_rescore(spark, odd_bank)
    assert (
        set(row_multiset(result, "customer_id", "stale_flags", "stale_decision"))
        == previous_decisions
    )
    assert not result.where("stale_flags != fraud_flags").isEmpty()
    assert (
        count_scans(result, TRANSACTIONS.name),
        count_scans(result, LOAN_PAYMENTS.name),
    ) == (1, 0)


def test_risk_scoring_reads_only_recent_store_partitions(
    spark, odd_bank, tmp_path, monkeypatch
):
    captured_dfs = spy_on_store_replace(monkeypatch)
    assert row_multiset(
        risk.run_risk(spark, odd_bank, str(tmp_path), AS_OF)
    ) == row_multiset(create_analysis(spark, odd_bank).decisions)
    assert set(
        re.findall(r"part=([\d-]+)", " ".join(captured_dfs[risk.SCORES].inputFiles()))
    ) == {"2026-06"}


@pytest.mark.parametrize(
    ("quotes", "noted"),
    [
        ([], 0),
        ([make_quote_response("ABC", "2")], 6),
        ([make_quote_response("ABC", "2", "9")], 7),
    ],
)
def test_backfill_reuses_note_text_across_monthly_partitions(
    spark, store, monkeypatch, quotes, noted
):
    rows = [
        {"transaction_id": 1, "amount": 900, "txn_date": day, "merchant_name": name}
        for day in ("2026-01-02", "2026-06-30", None)
        for name in ("ABC Inc", "ABC Inc", None)
    ]
    tables = make_trading_tables(spark, quotes, [], rows)
    populate_store(store, tables, [TRANSACTIONS])
    prices = Market(tables.market_responses, tables.instruments).compute().prices
    input_files = set()
    original_append = store.append_to_part

    def append_spy(name, month_df, partition):
        input_files.update(month_df.inputFiles())
        original_append(name, month_df, partition)

    monkeypatch.setattr(sizes, "TASK_INPUT_BYTES", 1000)
    monkeypatch.setattr(store, "append_to_part", append_spy)
    assert market.backfill_notes(store, prices, AS_OF).total == noted
    expected = notes.apply_notes(
        notes.propose_notes(tables.transactions, prices, AS_OF)
    )
    assert row_multiset(store.tables().transactions) == row_multiset(expected)
    assert bool(input_files) == bool(noted) and input_files.isdisjoint(
        prices.inputFiles()
    )


@pytest.mark.parametrize(
    ("files", "expected"),
    [
        ([[1, 2], [3, 3]], 3),
        ([[9, None], [3, 4]], 9),
        ([[5], [None]], 5),
        ([[5], []], 5),
        ([[0], [-2]], 0),
        ([[-7], [-2]], -2),
        ([[], []], 0),
    ],
)
def test_get_last_id_finds_max_across_files_of_large_table(
    spark, store, monkeypatch, files, expected
):
    monkeypatch.setattr(sizes, "TASK_INPUT_BYTES", 1)
    for ids in files:
        with store.commit():
            df = make_dataframe(
                spark, TRANSACTIONS, [{"transaction_id": row_id} for row_id in ids]
            )
            store.append(TRANSACTIONS.name, df.coalesce(1))
    assert ledger.get_last_id(store, TRANSACTIONS) == expected


def test_get_last_id_skips_files_with_lower_ids(spark, store, monkeypatch):
    monkeypatch.setattr(sizes, "TASK_INPUT_BYTES", 1)
    for start_id in (0, 1000):
        with store.commit():
            store.append(
                TRANSACTIONS.name,
                spark.range(start_id, start_id + 1000, numPartitions=1).toDF(
                    TRANSACTIONS.key
                ),
            )
    # Deliberately corrupt the file but leave its Parquet footer intact, so only reading its rows would fail.
    older_file = Path(
        min(store.read(TRANSACTIONS.name).inputFiles()).removeprefix("file://")
    )
    older_file.write_bytes(bytes(100) + older_file.read_bytes()[100:])
    older_file.with_name(f".{older_file.name}.crc").unlink()
    assert ledger.get_last_id(store, TRANSACTIONS) == 1999
