"""Tests for trade pricing, market note enrichment and the market job. All symbols and responses are synthetic."""

import json
import re
from decimal import Decimal

import pytest

from tellerworks.errors import LedgerError, MissingTableError
from tellerworks.jobs import market as job
from tellerworks.jobs.ledger import attach_tables
from tellerworks.operators.market import feeds, trades
from tellerworks.operators.market.prices import Market
from tellerworks.queries.market import log_run
from tellerworks.schema import (
    CRYPTO,
    LEDGER_TABLES,
    MARKET_RESPONSES,
    MARKET_TABLES,
    TRANSACTIONS,
)
from tellerworks.sources.store import Store
from tests.feeds import (
    history,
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
    values,
)


def run(store, tables, **kwargs):
    return job.ingest_market(store, tables, AS_OF, **kwargs)


def test_invalid_quotes_are_rejected_with_reasons(spark):
    malformed_responses = [
        {**make_quote_response("ABC", "1"), "payload": payload}
        for payload in ('{"Global Quote": {}}', '{"Note": "busy"}', '{"G')
    ]
    parsed = feeds.stock_quotes(
        make_dataframe(
            spark,
            MARKET_RESPONSES,
            [
                *malformed_responses,
                make_quote_response("ABC", "1", "n/a"),
                make_quote_response("ABC", "-0"),
            ],
        )
    )
    assert values(parsed.usable, "response_id", "price") == [(5, 0)]
    assert index_by_key(parsed.rejects, "response_id", "reason") == {
        1: "price is missing or malformed",
        2: "the payload holds no Global Quote",
        3: "the payload is not a JSON object",
        4: "change_pct is missing or malformed",
    }


@pytest.mark.parametrize("quote_mark", [r"\"", r"\u0022"])
def test_stringified_json_items_are_dropped_without_renumbering(spark, quote_mark):
    point = {
        "time": "2026-06-01T00:00:00Z",
        "price": "1",
        "note": 'a "quote" and a backslash\\',
    }
    bar = dict.fromkeys(feeds.BAR_FIELDS.values(), "1")
    documents = {
        "history": {"data": {"prices": [json.dumps(point), [point], point]}},
        "intraday": {
            "Time Series (60min)": {"2026-06-01": json.dumps(bar), "2026-06-02": bar}
        },
    }
    rows = [
        {
            "feed": feed,
            "symbol": "XYZ",
            "payload": re.sub(
                r'(?<!\\)\\"', lambda _: quote_mark, json.dumps(document)
            ),
        }
        for feed, document in documents.items()
    ]
    responses_df = make_dataframe(spark, MARKET_RESPONSES, rows)
    assert values(feeds.crypto_history(responses_df).usable, "point_number") == [3]
    assert values(feeds.intraday_bars(responses_df).usable, "bar_number") == [2]


def test_crypto_trades_use_price_as_of_trade_time(spark):
    initial_history = history(
        ("10T09:30:00", "20"), ("10T09:10:00", "10"), ("12T00:00:00", "n/a")
    )
    revised_history = history(("10T09:30:00", "21"), ("10T09:30:00", "22"))
    trade_times = [
        "2026-06-10 09:09:59",
        "2026-06-10 09:10",
        "2026-06-10 09:29:59.999999",
        "2026-06-20",
        None,
    ]
    orders = [
        {"symbol": "XYZ", "trade_time": trade_time, "fill_price": 1}
        for trade_time in trade_times
    ]
    tables = make_trading_tables(
        spark, [make_spot_response("1250"), initial_history, revised_history], orders
    )
    priced_df = trades.price_trades(
        tables.trades,
        Market(tables.market_responses, tables.instruments),
        tables.accounts,
    )
    postings = values(
        trades.postings(priced_df).orderBy("trade_id"), "amount", "description"
    )
    assert [amount for amount, _ in postings] == [1250, 10, 10, 21, 1250]
    assert postings[0][1] == "BUY 1.0 XYZ @ $1,250.00"


def test_position_value_is_rounded_only_once(spark):
    tables = make_trading_tables(
        spark,
        [make_quote_response("ABC", "0.009999")],
        [{"symbol": "ABC", "quantity": "0.5", "side": "SELL"}],
    )
    market = Market(tables.market_responses, tables.instruments)
    positions_df = trades.positions(
        trades.price_trades(tables.trades, market, tables.accounts), market.prices
    )
    assert values(positions_df, "net_quantity", "market_value") == [
        (Decimal("-0.5"), 0)
    ]


def test_backfill_applies_note_precedence_and_skips_unaffected_partitions(spark, store):
    same_day_txn = {"txn_date": "2026-06-30 23:00", "amount": "500.01"}
    rows = [
        {**same_day_txn, "merchant_name": name}
        for name in ("ABC Inc", "XYZ Inc", "abc inc")
    ]
    rows += [
        {**same_day_txn, "amount": 500},
        {**same_day_txn, "merchant_name": "ABC Inc", "market_notes": ""},
        {"txn_date": "2026-01-01"},
    ]
    tables = make_trading_tables(
        spark,
        [
            make_quote_response("ABC", "1250", "1.5"),
            make_quote_response("DEF", "1", "-1.51"),
            make_spot_response("1250"),
        ],
        [],
        rows,
    )
    populate_store(store, tables)
    [january_partition] = [
        path
        for path in store.folders("ledger_transactions")
        if path.endswith("2026-01")
    ]

    prices_df = Market(tables.market_responses, tables.instruments).compute().prices
    assert [job.backfill_notes(store, prices_df, AS_OF).total for _ in range(2)] == [
        3,
        0,
    ]
    assert values(
        store.tables().transactions.orderBy("transaction_id"), "market_notes"
    ) == [
        "ABC live: $1250.00 (↑1.50% today)",
        "XYZ live spot: $1,250.00 USD",
        "High market volatility day — DEF moved >1.5%",
        None,
        "",
        None,
    ]
    assert january_partition in store.folders("ledger_transactions")


def test_reruns_post_only_unposted_trades(spark, store):
    orders = [{"symbol": symbol} for symbol in ("ABC", "DEF", "XYZ")]
    tables = make_trading_tables(
        spark,
        [make_quote_response("ABC", "2"), make_spot_response("3")],
        orders,
        [{"merchant_name": "ABC Inc"}],
    )
    populate_store(store, tables)

    assert values(
        run(store, tables, asset_classes=[CRYPTO]), "origin", "source_id"
    ) == [("TRADE", 3)]
    assert set(values(run(store, tables), "origin", "source_id")) == {
        ("TRADE", 1),
        ("LEDGER", 1),
    }
    rows_before_rerun = row_multiset(store.tables().transactions)
    assert run(store, tables).isEmpty()

    assert row_multiset(store.tables().transactions) == rows_before_rerun
    assert index_by_key(
        job.get_posted_trades(store), "transaction_id", "category_name"
    ) == {2: "Crypto", 3: "Investments"}
    assert values(store.read(job.SKIPPED_TRADES), "trade_id", "reason") == [
        (2, "the instrument has no price")
    ]
    assert values(
        store.tables().run_log.orderBy("log_id"),
        "data_source",
        "records_added",
        "records_enriched",
    ) == [
        *[("Crypto", 1, 0), ("Enrichment", 0, 1)],
        *[("Stocks", 1, 0), ("Crypto", 0, 0), ("Enrichment", 0, 2)],
        *[("Stocks", 0, 0), ("Crypto", 0, 0), ("Enrichment", 0, 0)],
    ]


def test_nothing_is_posted_or_enriched_without_prices(spark, store):
    tables = make_trading_tables(
        spark, [], [{"symbol": "ABC"}], [{"merchant_name": "ABC Inc"}]
    )
    populate_store(store, tables)
    assert run(store, tables).isEmpty()
    assert index_by_key(store.tables().run_log, "log_id", "data_source") == {
        1: "Stocks",
        2: "Crypto",
    }


def test_job_requires_ledger_with_eligible_account(spark, store):
    tables = bank(
        spark,
        customers=[{}],
        accounts=[{"is_active": None}, {"account_type": "LOAN"}, {"customer_id": 9}],
    )
    with pytest.raises(MissingTableError):
        run(store, tables)
    populate_store(store, tables)
    with pytest.raises(LedgerError, match="eligible"):
        run(store, tables)


def test_trade_is_removed_from_skipped_trades_once_posted(spark, store):
    orders = [{"symbol": "ABC"}, {"symbol": "DEF"}]
    populate_store(store, unpriced_tables := make_trading_tables(spark, [], orders))
    run(store, unpriced_tables)
    run(store, make_trading_tables(spark, [make_quote_response("ABC", "2")], orders))
    assert [
        values(store.read(name), "trade_id")
        for name in (job.POSTED_TRADES, job.SKIPPED_TRADES)
    ] == [[1], [2]]


def test_backfill_rewrites_only_files_with_rows_to_update(spark, store, tmp_path):
    source_dir = tmp_path / "50% of a+b"
    for transaction_id, merchant in enumerate(["Shop", "ABC Inc", "DEF Inc"]):
        df = make_dataframe(
            spark,
            TRANSACTIONS,
            [{"transaction_id": transaction_id, "merchant_name": merchant}],
        )
        df.coalesce(1).write.mode("append").parquet(
            str(source_dir / "ledger_transactions.parquet")
        )
    attach_tables(store, str(source_dir), [TRANSACTIONS])
    for symbols, unchanged_count in ((["ABC"], 2), (["ABC", "DEF"], 1)):
        tables = make_trading_tables(
            spark, [make_quote_response(symbol, "2") for symbol in symbols]
        )
        prices_df = Market(tables.market_responses, tables.instruments).compute().prices
        assert job.backfill_notes(store, prices_df, AS_OF).total == 1
        assert store.parts(TRANSACTIONS.name) == {
            None: unchanged_count,
            "2026-01": 3 - unchanged_count,
        }
    has_notes_df = (
        Store(spark, store.root)
        .tables()
        .transactions.selectExpr("transaction_id", "market_notes IS NOT NULL")
    )
    assert sorted(values(has_notes_df)) == [(0, False), (1, True), (2, True)]


def test_log_ids_start_at_one_when_run_log_is_missing(spark, tmp_path):
    tables = make_trading_tables(
        spark, [make_quote_response("ABC", "2")], [{"symbol": "ABC"}]
    )
    for table in (*LEDGER_TABLES, *MARKET_TABLES):
        tables[table].write.parquet(str(tmp_path / f"{table.name}.parquet"))
    assert index_by_key(log_run(spark, str(tmp_path)), "log_id", "records_added") == {
        1: 1,
        2: 0,
        3: 0,
    }
