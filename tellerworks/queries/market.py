"""Market data, trade and enrichment queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tellerworks.jobs import market as job
from tellerworks.jobs.ledger import attach_ledger
from tellerworks.operators.market import feeds, lots, notes, prices, trades
from tellerworks.plans.reuse import materialize
from tellerworks.queries.context import AS_OF, create_store
from tellerworks.schema import (
    ACCOUNTS,
    CATEGORIES,
    CRYPTO,
    CUSTOMERS,
    RUN_LOG,
    STOCK,
    TRANSACTIONS,
)
from tellerworks.sources.store import Store
from tellerworks.sources.tables import Tables


def create_market_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store with the tables that the market job reads or writes. The run log need not exist yet."""
    store = create_store(spark, data_dir)
    attach_ledger(store, data_dir, (CUSTOMERS, ACCOUNTS, CATEGORIES, TRANSACTIONS))
    return store


def _parse_valid_responses(
    spark: SparkSession, data_dir: str, parse: Callable[[DataFrame], feeds.Parsed]
) -> DataFrame:
    parsed = parse(Tables.in_folder(spark, data_dir).market_responses).computed()
    job.quarantine_rows(
        create_store(spark, data_dir),
        job.REJECTED_RESPONSES,
        parsed.rejects,
        "response_id",
    )
    return parsed.usable


def stock_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stock quotes and quarantine invalid responses."""
    return _parse_valid_responses(spark, data_dir, feeds.stock_quotes)


def intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse hourly price bars and quarantine invalid responses and bars."""
    return _parse_valid_responses(spark, data_dir, feeds.intraday_bars)


def crypto_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse crypto spot prices and quarantine invalid responses."""
    return _parse_valid_responses(spark, data_dir, feeds.crypto_spot)


def crypto_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse daily crypto prices and quarantine invalid responses and data points."""
    return _parse_valid_responses(spark, data_dir, feeds.crypto_history)


def company_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse company overviews, filling missing fields with defaults."""
    return feeds.company_overview(
        Tables.in_folder(spark, data_dir).market_responses
    ).usable


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reliability and freshness metrics for each feed and symbol."""
    return feeds.feed_health(Tables.in_folder(spark, data_dir).market_responses)


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each stock and cryptocurrency on the watchlist."""
    tables = Tables.in_folder(spark, data_dir)
    return prices.market_snapshot(
        prices.Market(tables.market_responses, tables.instruments).prices
    ).drop("response_id")


def eligible_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts eligible for trade postings."""
    ledger = Tables.in_folder(spark, data_dir)
    return trades.eligible_accounts(ledger.accounts, ledger.customers)


def _build_postings(spark: SparkSession, data_dir: str, asset_class: str) -> DataFrame:
    tables = Tables.in_folder(spark, data_dir)
    store = create_store(spark, data_dir, (CUSTOMERS, ACCOUNTS, CATEGORIES))
    market = prices.Market(tables.market_responses, tables.instruments, [asset_class])
    with store.commit():
        postings_df, skipped_df = job.prepare_postings(store, tables.trades, market)
        job.quarantine_rows(store, job.SKIPPED_TRADES, skipped_df, "trade_id")
    return postings_df.drop("asset_class", "category_id")


def post_stock_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ledger postings for executed stock trades."""
    return _build_postings(spark, data_dir, STOCK)


def post_crypto_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ledger postings for executed crypto trades, priced as of the trade time."""
    return _build_postings(spark, data_dir, CRYPTO)


def _get_market_data(tables: Tables) -> prices.Market:
    market = prices.Market(tables.market_responses, tables.instruments)
    market.prices = materialize(market.prices)
    return market


def _price_trades(tables: Tables, market: prices.Market) -> DataFrame:
    return trades.price_trades(
        tables.trades,
        market,
        trades.eligible_accounts(tables.accounts, tables.customers),
    )


def trade_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's stock and crypto positions, valued at the latest prices."""
    tables = Tables.in_folder(spark, data_dir)
    market = _get_market_data(tables)
    return trades.positions(_price_trades(tables, market), market.prices)


def realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each account's sales to its purchases in FIFO order and return realized gains and open lots."""
    tables = Tables.in_folder(spark, data_dir)
    return lots.realized_gains(_price_trades(tables, _get_market_data(tables)))


def _enrich_transactions(
    spark: SparkSession, data_dir: str, note_type: str
) -> DataFrame:
    market = _get_market_data(Tables.in_folder(spark, data_dir))
    return job.backfill_notes(
        create_store(spark, data_dir, [TRANSACTIONS]),
        market.prices,
        AS_OF,
        (note_type,),
    ).rows


def enrich_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a live stock price note to transactions whose merchant is a listed company, and return them."""
    return _enrich_transactions(spark, data_dir, STOCK).select(
        "transaction_id", "symbol", "market_notes"
    )


def enrich_crypto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a spot price note to transactions whose merchant is a crypto exchange, and return them."""
    return _enrich_transactions(spark, data_dir, CRYPTO).select(
        "transaction_id", "symbol", "market_notes"
    )


def enrich_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a note listing volatile stocks to large debits on the as-of date, and return those debits."""
    return _enrich_transactions(spark, data_dir, notes.VOLATILITY).select(
        "transaction_id", "amount", "market_notes"
    )


def market_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the market job and return the inserted or updated ledger rows."""
    changed_df = job.run_market(
        spark, data_dir, create_market_store(spark, data_dir).root, AS_OF
    )
    return changed_df.select(
        "origin",
        "source_id",
        "account_id",
        "txn_date",
        "amount",
        "txn_type",
        "merchant_name",
        "market_notes",
    )


def log_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the market job and return the run log."""
    root = create_market_store(spark, data_dir).root
    job.run_market(spark, data_dir, root, AS_OF)
    return Store(spark, root).read(RUN_LOG.name)


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent run log entries."""
    return job.get_recent_runs(Tables.in_folder(spark, data_dir).run_log)
