"""Streaming versions of the ledger load and the market job, and a table of the latest prices."""

from collections.abc import Callable
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerworks.jobs.load import load_inbox
from tellerworks.jobs.market import REJECTED_RESPONSES, post_trades, quarantine_rows
from tellerworks.operators.market import notes
from tellerworks.operators.market.prices import TICK_COLUMNS, Market, latest_prices
from tellerworks.plans.reuse import run_concurrently
from tellerworks.schema import LOAN_PAYMENTS, TRANSACTIONS
from tellerworks.sources.store import Store
from tellerworks.sources.tables import Tables
from tellerworks.streaming import runner

LATEST_PRICES = "latest_prices"

Clock = Callable[[], datetime]


def start_ledger_load(
    inbox: DataFrame, store: Store, clock: Clock, every: str | None = None
) -> StreamingQuery:
    """Validate and append incoming transactions and loan payments. `clock` supplies each batch's as-of time.

    Records for the other tables are left to the batch load, where record order resolves unique constraint conflicts.
    """
    targets = (TRANSACTIONS, LOAN_PAYMENTS)
    return runner.start(
        inbox,
        store,
        "ledger_load",
        lambda batch: load_inbox(store, batch, clock(), targets),
        every,
    )


class _TradePoster:
    """Posts batches of trades, caching the parsed market responses between batches."""

    def __init__(self, store: Store, market_folder: str, clock: Clock):
        self._store = store
        self._market_folder = market_folder
        self._clock = clock
        self._market: Market | None = None
        self._files_read: set[str] = set()
        self._noted_for: tuple | None = None

    def __call__(self, trades: DataFrame) -> None:
        as_of = self._clock()
        market = self._current_market()
        # Stored rows only need notes backfilled after a newly priced instrument, a volatile stock or a date change.
        priced_symbols, any_volatile = market.prices.agg(
            notes.symbol_list(F.lit(True)), F.bool_or(notes.is_volatile())
        ).first()
        backfill_key = priced_symbols, any_volatile, as_of.date()
        post_trades(
            self._store,
            trades,
            market,
            as_of,
            note_stored_rows=backfill_key != self._noted_for,
        )
        self._noted_for = backfill_key

    def _current_market(self) -> Market:
        spark = self._store.spark
        feed = Tables.in_folder(spark, self._market_folder)
        current_files = set(feed.market_responses.inputFiles())
        new_files = current_files - self._files_read
        if new_files or self._market is None:
            responses = feed.market_responses
            if self._files_read:
                responses = spark.read.schema(responses.schema).parquet(
                    *map(unquote, new_files)
                )
            self._market = Market(responses, feed.instruments).compute(self._market)
            quarantine_rows(
                self._store, REJECTED_RESPONSES, self._market.rejects(), "response_id"
            )
        self._files_read = current_files
        return self._market


def start_market_ingest(
    trades: DataFrame,
    market_folder: str,
    store: Store,
    clock: Clock,
    every: str | None = None,
) -> StreamingQuery:
    """Post incoming trades at the prices currently available in `market_folder`, logging each batch.

    Each response file is parsed once, and stored transactions are scanned for missing notes only when a
    backfill may be needed, so the cost of most batches does not depend on the size of the ledger.
    """
    return runner.start(
        trades, store, "market_ingest", _TradePoster(store, market_folder, clock), every
    )


def start_latest_prices(
    responses: DataFrame, instruments: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per priced instrument in `latest_prices`, and quarantine invalid responses.

    Each batch is merged with the stored prices, so a late-arriving response never overwrites a newer price.
    """

    def upsert_prices(batch: DataFrame) -> None:
        market = Market(batch, instruments)
        ticks = market.ticks
        if LATEST_PRICES in store:
            ticks = store.read(LATEST_PRICES).select(TICK_COLUMNS).union(ticks)
        run_concurrently(
            store.spark,
            lambda: store.replace(LATEST_PRICES, latest_prices(ticks, instruments)),
            lambda: quarantine_rows(
                store,
                REJECTED_RESPONSES,
                market.rejects(with_history=False),
                "response_id",
            ),
        )

    return runner.start(responses, store, LATEST_PRICES, upsert_prices, every)
