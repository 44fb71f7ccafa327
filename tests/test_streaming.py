"""Tests for streaming and batch parity under late data, redeliveries, restarts and micro-batch replays."""

import random
from pathlib import Path

import pytest

from tellerworks.errors import LedgerError
from tellerworks.jobs import compaction, load, market
from tellerworks.operators import fraud
from tellerworks.operators.cash_flow import COMPLETED, account_months
from tellerworks.schema import INBOX, MARKET_RESPONSES, TRADES, TRANSACTIONS
from tellerworks.sources.store import Store
from tellerworks.streaming import alerts, ingest
from tellerworks.streaming.runner import read_landing_stream
from tests.awkward import generate_edge_case_transactions
from tests.feeds import (
    history,
    make_inbox_transaction,
    make_quote_response,
    make_spot_response,
    make_trading_tables,
)
from tests.rows import (
    AS_OF,
    row_multiset,
    bank,
    index_by_key,
    populate_store,
    make_dataframe,
    make_records,
    count_scans,
    values,
)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that lands rows and runs a stream until caught up, with no in-memory state from earlier runs.

    It first deletes the latest commit from Spark's checkpoint to simulate a crash, so the previous batch is replayed.
    """
    landing_dir = str(tmp_path / "landing")

    def run(table, rows, start_query) -> Store:
        commit_files = sorted(
            Path(store.root.removeprefix("file:")).glob("_progress/*/commits/[0-9]")
        )
        if commit_files:
            commit_files[-1].unlink()
            commit_files[-1].with_name(f".{commit_files[-1].name}.crc").unlink(
                missing_ok=True
            )
        make_dataframe(spark, table, rows).coalesce(1).write.mode("append").parquet(
            landing_dir
        )
        start_query(
            read_landing_stream(spark, landing_dir, table), Store(spark, store.root)
        ).awaitTermination()
        return Store(spark, store.root)

    return run


@pytest.fixture
def in_two_batches(spark, deliver):
    """Provide a function that streams edge-case transactions in random order and returns the store and full ledger."""
    rows = make_records(
        TRANSACTIONS, generate_edge_case_transactions(random.Random(12), 700)
    )
    ledger = bank(spark, rows, accounts=[{"customer_id": i % 7} for i in range(80)])

    def run(start_query):
        for batch in (rows[:400], rows[400:]):
            final_store = deliver(
                TRANSACTIONS,
                batch,
                lambda stream, store: start_query(stream, ledger.accounts, store),
            )
        return final_store, ledger

    return run


def test_velocity_alerts_match_batch_rule(in_two_batches):
    store, ledger = in_two_batches(alerts.start_velocity_alerts)
    expected = fraud.apply_rules(
        ledger.transactions, ledger.accounts, [fraud.RapidBurst()]
    )
    assert row_multiset(
        alerts.read_velocity_alerts(store), "transaction_id", "customer_id"
    ) == row_multiset(expected, "transaction_id", "customer_id")


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_velocity_alerts_handle_nulls_duplicate_ids_and_empty_batches(
    spark, deliver, settings, either_path, broadcast_limit
):
    def make_row(transaction_id, account_id, txn_date, **overrides):
        return {
            "transaction_id": transaction_id,
            "account_id": account_id,
            "txn_date": txn_date,
            **overrides,
        }

    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    before = "2026-01-31 23:50"
    midnight = "2026-02-01 00:00"
    after = "2026-02-01 00:10"
    initial_rows = [
        make_row(1, 1, before),
        make_row(2, 1, midnight),
        *[make_row(3, 2, before)] * 3,
        *[make_row(4, 3, before)] * 3,
        make_row(5, None, before),
    ]
    late_rows = [
        make_row(6, 1, after),
        make_row(7, 1, midnight, status=None),
        make_row(3, 2, before),
        *[make_row(4, 4, before)] * 3,
    ]
    orphan_rows = [make_row(8, None, before), make_row(9, 99, before)] * 3
    accounts = bank(spark, accounts=[{}] * 4).accounts
    for batch in (initial_rows, [], [make_row(10, 1, None)], late_rows + orphan_rows):
        store = deliver(
            TRANSACTIONS,
            batch,
            lambda stream, fresh_store: alerts.start_velocity_alerts(
                stream, accounts, fresh_store
            ),
        )
    alert_counts = row_multiset(
        alerts.read_velocity_alerts(store), "transaction_id", "account_id"
    )
    assert alert_counts == {(2, 1): 1, (7, 1): 1, (3, 2): 3, (4, 3): 3, (4, 4): 3}


def test_burst_rule_processes_batch_without_self_join(in_two_batches, monkeypatch):
    scan_counts, original_append = [], Store.append

    def append_spy(store, name, df, *partition_args):
        if name == alerts.VELOCITY_ALERTS:
            scan_counts.append(count_scans(df, alerts.VELOCITY_HISTORY))
        return original_append(store, name, df, *partition_args)

    monkeypatch.setattr(Store, "append", append_spy)
    in_two_batches(alerts.start_velocity_alerts)
    assert scan_counts == [1, 1]


def test_history_alerts_are_corrected_and_withdrawn_by_late_rows(in_two_batches):
    store, ledger = in_two_batches(alerts.start_history_alerts)
    expected = fraud.apply_rules(
        ledger.transactions,
        ledger.accounts,
        [fraud.NewCountry(), fraud.DormantWakeup()],
    )
    assert row_multiset(alerts.standing_history_alerts(store)) == row_multiset(
        expected.drop("flag_month")
    )
    assert set(values(store.read(alerts.ALERT_EVENTS), "event")) == {
        "RAISED",
        "CORRECTED",
        "WITHDRAWN",
    }


def test_accounts_share_state_buckets_without_mixing_alerts(in_two_batches):
    queries = []

    def start_query(*args):
        queries.append(alerts.start_history_alerts(*args, buckets=3))
        return queries[-1]

    store, ledger = in_two_batches(start_query)
    expected = fraud.apply_rules(
        ledger.transactions,
        ledger.accounts,
        [fraud.NewCountry(), fraud.DormantWakeup()],
    )
    assert row_multiset(alerts.standing_history_alerts(store)) == row_multiset(
        expected.drop("flag_month")
    )
    assert queries[-1].lastProgress.stateOperators[0].numRowsTotal == 3


def test_monthly_totals_count_every_row_once(in_two_batches):
    store, ledger = in_two_batches(alerts.start_account_drain)
    totals = alerts.monthly_totals(store)
    expected = account_months(ledger.transactions.where(COMPLETED)).join(
        ledger.accounts, "account_id", "left_semi"
    )
    assert row_multiset(
        totals, "account_id", "month", "credits", "debits", "txn_count"
    ) == row_multiset(expected)
    drain_flags_df = fraud.apply_rules(
        ledger.transactions, ledger.accounts, [fraud.AccountDrain()]
    )
    assert row_multiset(
        totals.where("is_drain"), "account_id", "month"
    ) == row_multiset(drain_flags_df, "account_id", "flag_month")


@pytest.mark.parametrize(
    ("start", "table", "result"),
    [
        (
            alerts.start_history_alerts,
            alerts.ALERT_EVENTS,
            alerts.standing_history_alerts,
        ),
        (alerts.start_account_drain, alerts.MONTH_VERSIONS, alerts.monthly_totals),
    ],
)
def test_batch_cost_stays_bounded_as_history_grows(
    spark, store, tmp_path, settings, monkeypatch, start, table, result
):
    settings("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(compaction, "FOLDERS_PER_MERGE", 4)
    landing_dir = str(tmp_path / "landing")
    rows = [{"account_id": i + 1, "merchant_country": "FR"} for i in range(30)]
    make_dataframe(spark, TRANSACTIONS, rows).coalesce(1).write.option(
        "maxRecordsPerFile", 3
    ).parquet(landing_dir)
    row_counts = []
    folder_counts = []
    original_append = store.append

    def append_spy(*args):
        row_counts.append(original_append(*args).count())
        folder_counts.append(len(store.folders(table)))

    monkeypatch.setattr(store, "append", append_spy)
    monkeypatch.setattr(
        store, "read", lambda *_: pytest.fail("A batch read a stored table.")
    )
    accounts = bank(spark, accounts=[{}] * 30).accounts
    start(
        read_landing_stream(spark, landing_dir, TRANSACTIONS, files_per_batch=1),
        accounts,
        store,
    ).awaitTermination()
    assert row_counts == [3] * 10 and max(folder_counts) == 4
    assert sorted(values(result(Store(spark, store.root)), "account_id")) == list(
        range(1, 31)
    )


def test_missing_checkpoint_fails_instead_of_skipping_batches(spark, store, deliver):
    with store.commit():
        store.set_mark("last batch of ledger_load", 3)
    with pytest.raises(LedgerError, match="is gone"):
        deliver(
            INBOX,
            [make_inbox_transaction(1)],
            lambda stream, fresh_store: ingest.start_ledger_load(
                stream, fresh_store, lambda: AS_OF
            ),
        )


def test_redelivered_record_is_loaded_once(spark, store, deliver):
    populate_store(store, bank(spark, accounts=[{}]))
    customer = {"record_id": 9, "target_table": "customers", "payload": "{}"}
    for batch in (
        [make_inbox_transaction(5), make_inbox_transaction(6, amount=None), customer],
        [
            make_inbox_transaction(5),
            make_inbox_transaction(6, amount=None),
            make_inbox_transaction(1),
        ],
    ):
        store = deliver(
            INBOX,
            batch,
            lambda stream, fresh_store: ingest.start_ledger_load(
                stream, fresh_store, lambda: AS_OF
            ),
        )
    assert index_by_key(store.read(load.OUTCOMES), "record_id", "new_id") == {
        5: 1,
        6: None,
        1: 2,
    }
    assert (
        store.tables().transactions.count(),
        store.read(load.QUARANTINE).count(),
    ) == (2, 1)


def test_trades_are_posted_once_at_available_prices(spark, store, deliver, tmp_path):
    tables = make_trading_tables(spark, [], transactions=[{"merchant_name": "DEF Inc"}])
    populate_store(store, tables)
    tables.instruments.write.parquet(str(tmp_path / "instruments.parquet"))
    orders = [{"symbol": "ABC"}, {"symbol": "ABC", "trade_time": None}]
    new_responses = [
        {**make_quote_response("ABC", "3"), "response_id": 2},
        {**make_quote_response("DEF", "4"), "response_id": 3},
    ]
    for responses, batch in (
        ([make_quote_response("ABC", "2")], orders[:1]),
        (new_responses, orders),
    ):
        make_dataframe(spark, MARKET_RESPONSES, responses).write.mode("append").parquet(
            str(tmp_path / "market_responses.parquet")
        )
        store = deliver(
            TRADES,
            batch,
            lambda stream, fresh_store: ingest.start_market_ingest(
                stream, str(tmp_path), fresh_store, lambda: AS_OF
            ),
        )
    assert index_by_key(
        market.get_posted_trades(store), "trade_id", "transaction_id", "amount"
    ) == {1: (2, 2), 2: (3, 3)}
    assert (
        index_by_key(store.tables().transactions, "transaction_id", "market_notes")[1]
        == "DEF live: $4.00 (↓0.00% today)"
    )
    assert store.tables().run_log.count() == 6


def test_running_stream_combines_new_and_previous_responses(spark, store, tmp_path):
    tables = make_trading_tables(spark, [], transactions=[{"merchant_name": "DEF Inc"}])
    populate_store(store, tables)
    market_dir = tmp_path / "market data"
    landing_dir = tmp_path / "trades"
    tables.instruments.write.parquet(str(market_dir / "instruments.parquet"))

    def write_batch(responses, orders):
        make_dataframe(spark, MARKET_RESPONSES, responses).write.mode("append").parquet(
            str(market_dir / "market_responses.parquet")
        )
        make_dataframe(spark, TRADES, orders).coalesce(1).write.mode("append").parquet(
            str(landing_dir)
        )

    write_batch(
        [
            make_quote_response("ABC", "2"),
            make_spot_response("9"),
            history(("01T00:00:00", "5"), ("10T00:00:00", "6")),
        ],
        [{"symbol": "ABC"}],
    )
    stream = read_landing_stream(spark, str(landing_dir), TRADES)
    query = ingest.start_market_ingest(
        stream, str(market_dir), store, lambda: AS_OF, every="0 seconds"
    )
    try:
        query.processAllAvailable()
        new_responses = [
            {**make_quote_response("DEF", "4"), "response_id": 4},
            {**history(("10T00:00:00", "7")), "response_id": 5},
        ]
        orders = [{"symbol": symbol} for symbol in ("ABC", "ABC", "DEF", "XYZ")]
        write_batch(
            new_responses, [*orders, {"symbol": "XYZ", "trade_time": "2026-06-02"}]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert index_by_key(market.get_posted_trades(store), "trade_id", "amount") == {
        1: 2,
        2: 2,
        3: 4,
        4: 7,
        5: 5,
    }
    assert store.tables().transactions.where("market_notes IS NULL").isEmpty()


def test_stale_or_malformed_response_does_not_overwrite_price(spark, deliver):
    instruments = make_trading_tables(spark, []).instruments
    latest_quote = make_quote_response("ABC", "5")
    late_responses = [
        latest_quote,
        {**make_quote_response("ABC", "4"), "fetched_at": "2026-06-01"},
        make_quote_response("ABC", "n/a"),
        make_quote_response("DEF", "7"),
    ]
    for batch in ([latest_quote], late_responses):
        store = deliver(
            MARKET_RESPONSES,
            batch,
            lambda stream, fresh_store: ingest.start_latest_prices(
                stream, instruments, fresh_store
            ),
        )
    assert index_by_key(
        store.read(ingest.LATEST_PRICES), "symbol", "price", "response_id"
    ) == {"ABC": (5, 1), "DEF": (7, 4)}
    assert values(store.read(market.REJECTED_RESPONSES), "response_id") == [3]
