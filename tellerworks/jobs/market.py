"""Market job: post trades to the ledger, add market notes and log each stage.

Each run is published in a single commit. Posted trades are journalled by trade id to prevent duplicate
postings. A skipped trade is retried when it next appears in the input, and leaves the skipped table once posted.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerworks.errors import LedgerError
from tellerworks.functions.labels import first_match
from tellerworks.jobs.journals import POSTED_TRADES, SKIPPED_TRADES
from tellerworks.jobs.ledger import (
    reserve_ids,
    ensure_categories,
    append_rows_with_ids,
    ledger_month,
    cache_last_ids,
    assign_new_ids,
)
from tellerworks.operators.constraints import fill_defaults
from tellerworks.operators.market import notes
from tellerworks.operators.market import trades as trading
from tellerworks.operators.market.prices import Market
from tellerworks.plans.frames import literal_rows
from tellerworks.plans.joins import filter_by_id_range, lookup_join, filter_unprocessed
from tellerworks.plans.ordering import top_rows
from tellerworks.plans.reuse import checkpoint, run_concurrently
from tellerworks.plans.sizes import tasks_needed
from tellerworks.schema import (
    ASSET_CLASSES,
    CATEGORIES,
    CRYPTO,
    MARKET_TABLES,
    RUN_LOG,
    STOCK,
    TRANSACTIONS,
)
from tellerworks.sources.files import FILE_URI, source_file_path
from tellerworks.sources.store import Store
from tellerworks.sources.tables import Tables

REJECTED_RESPONSES = "rejected_responses"

# Stage names used in the run log.
POSTING_STAGES = {STOCK: "Stocks", CRYPTO: "Crypto"}
ENRICHMENT_STAGE = "Enrichment"

# Limit concurrency: each write holds its own plan, broadcasts and threads, and a ledger may span hundreds of months.
_MAX_CONCURRENT_MONTHS = 6


class StageLogEntry(NamedTuple):
    """The run log entry for one stage."""

    data_source: str
    records_added: int
    records_enriched: int
    notes: str


class EnrichmentResult(NamedTuple):
    """Existing transactions enriched with a market note and its `symbol`, plus their row count."""

    rows: DataFrame
    total: int


def quarantine_rows(store: Store, name: str, df: DataFrame, key: str) -> None:
    """Append rejected rows to the table `name`, skipping those whose `key` already exists."""
    with store.commit():
        store.append(
            name, filter_unprocessed(df, store.read(name), key) if name in store else df
        )


def _remove_posted_from_skipped(store: Store, posted_df: DataFrame) -> None:
    """Delete posted trades from the skipped trades table, rewriting only the affected files."""
    skipped_df = filter_by_id_range(
        store.read(SKIPPED_TRADES).withColumn("file", source_file_path()),
        posted_df,
        "trade_id",
    )
    if files := [
        file
        for (file,) in skipped_df.join(posted_df, "trade_id", "left_semi")
        .select("file")
        .distinct()
        .collect()
    ]:
        store.append(
            SKIPPED_TRADES,
            store.read_paths(SKIPPED_TRADES, files).join(
                posted_df, "trade_id", "left_anti"
            ),
        )
        store.unlist(SKIPPED_TRADES, files)


def _rewrite_paths(
    store: Store, paths: Collection[str], transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite the given transaction folders or files with `transform`, which must not modify dates.

    Large month partitions are written without a shuffle. Small ones and unpartitioned rows are shuffled in one job.
    """
    name = TRANSACTIONS.name
    paths_by_month = {
        month: month_paths
        for month, month_paths in store.paths_by_part(name, paths).items()
        if month is not None
    }
    large_partitions = {
        month: month_paths
        for month, month_paths in paths_by_month.items()
        if tasks_needed(store.read_paths(name, month_paths)) > 1
    }
    remaining_paths = set(paths).difference(*large_partitions.values())

    def write_batch(month: str | None) -> None:
        if month is not None:
            store.append_to_part(
                name, transform(store.read_paths(name, large_partitions[month])), month
            )
        elif remaining_paths:
            store.append(
                name, transform(store.read_paths(name, remaining_paths)), ledger_month()
            )

    run_concurrently(
        store.spark,
        *(partial(write_batch, month) for month in [None, *large_partitions]),
        at_once=_MAX_CONCURRENT_MONTHS,
    )
    store.unlist(name, paths)


def backfill_notes(
    store: Store,
    prices: DataFrame,
    as_of: datetime,
    kinds: tuple[str, ...] = notes.NOTE_KINDS,
) -> EnrichmentResult:
    """Backfill market notes on eligible stored transactions, rewriting only the affected files.

    Volatility notes apply only to the `as_of` date, so if no other kind is requested, only that month is scanned.
    """
    name = TRANSACTIONS.name
    needs_note = F.col("note.kind").isin(*kinds)
    propose_notes = partial(
        notes.propose_notes,
        prices=prices,
        as_of=as_of,
        wording=notes.build_note_texts(prices),
    )
    with store.commit():
        store.add_column(name, "market_notes", "string")
        candidates_df, counts_by_file = (
            store.read(
                name, [f"{as_of:%Y-%m}"] if kinds == (notes.VOLATILITY,) else None
            ),
            {},
        )
        if not candidates_df.isLocal():
            eligible_df = propose_notes(
                candidates_df.withColumn("file", F.col(FILE_URI))
            ).where(needs_note)
            counts_by_file = dict(
                eligible_df.groupBy("file")
                .count()
                .select(source_file_path("file"), "count")
                .collect()
            )
        paths = store.replaceable_paths(name, counts_by_file)
        proposed_df = propose_notes(store.read_paths(name, paths))
        if paths:
            _rewrite_paths(
                store, paths, lambda df: notes.apply_notes(propose_notes(df), kinds)
            )
    enriched_df = notes.apply_notes(
        proposed_df.where(needs_note).withColumn("symbol", F.col("note.symbol")), kinds
    )
    return EnrichmentResult(enriched_df, sum(counts_by_file.values()))


def prepare_postings(
    store: Store, trades_df: DataFrame, market: Market
) -> tuple[DataFrame, DataFrame]:
    """Split unposted trades into postings (with `category_id`) and skipped trades.

    Creates any missing categories that the postings require.
    """
    ledger = store.tables()
    posted_df = store.read(POSTED_TRADES) if POSTED_TRADES in store else None
    eligible_accounts_df = trading.eligible_accounts(ledger.accounts, ledger.customers)
    with store.commit():
        priced_df, category_ids = run_concurrently(
            store.spark,
            lambda: checkpoint(
                trading.price_trades(trades_df, market, eligible_accounts_df, posted_df)
            ),
            lambda: ensure_categories(
                store, trading.trade_categories(market.asset_classes)
            ),
        )
    category_id = first_match(
        *((F.col("category_name") == name, id_) for name, id_ in category_ids.items())
    )
    return trading.postings(priced_df).withColumn(
        "category_id", category_id.cast("long")
    ), trading.skipped_trades(priced_df)


def _append_postings(
    store: Store, trades_df: DataFrame, market: Market, as_of: datetime
) -> DataFrame:
    """Append, journal and return the postings for `trades_df`. Notes are applied first to avoid a second write."""
    ledger = store.tables()
    has_skipped_table = SKIPPED_TRADES in store
    postings_df, skipped_df = prepare_postings(store, trades_df, market)
    filled_df = fill_defaults(postings_df, TRANSACTIONS, as_of)
    enriched_df = notes.apply_notes(
        notes.propose_notes(filled_df, market.prices, as_of, row_id="trade_id")
    )
    (posted_df, posted_count), _ = run_concurrently(
        store.spark,
        lambda: assign_new_ids(store, TRANSACTIONS, enriched_df, "trade_id"),
        lambda: quarantine_rows(store, SKIPPED_TRADES, skipped_df, "trade_id"),
    )
    if (
        not posted_count
        and trading.eligible_accounts(ledger.accounts, ledger.customers).isEmpty()
    ):
        raise LedgerError("No account is eligible for trades.")
    if posted_count and has_skipped_table:
        _remove_posted_from_skipped(store, posted_df.select("trade_id"))
    run_concurrently(
        store.spark,
        lambda: append_rows_with_ids(store, TRANSACTIONS, posted_df),
        lambda: store.append(
            POSTED_TRADES, posted_df.select("trade_id", "transaction_id")
        ),
    )
    return posted_df


def log_stages(store: Store, stages: Sequence[StageLogEntry], as_of: datetime) -> None:
    """Append the stages to the run log, creating it if it does not exist."""
    with store.commit():
        log_ids = reserve_ids(store, RUN_LOG, len(stages))
        log_rows = [
            (log_id, as_of, *stage)
            for log_id, stage in zip(log_ids, stages, strict=True)
        ]
        store.append(
            RUN_LOG.name, literal_rows(store.spark, log_rows, RUN_LOG.ddl).coalesce(1)
        )


def get_recent_runs(run_log_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the latest `k` run log entries. Sorts by id because timestamps can tie or be out of order."""
    return top_rows(run_log_df.drop("notes"), [F.desc("log_id")], k)


def _build_stage_entries(
    market: Market, posted_df: DataFrame, backfilled_count: int
) -> list[StageLogEntry]:
    asset_class = F.col("asset_class")
    counts = posted_df.agg(
        F.count("market_notes").alias("noted"),
        *(F.count_if(asset_class == name).alias(name) for name in ASSET_CLASSES),
    ).first()
    symbols = market.prices.agg(
        notes.symbol_list(notes.is_volatile()).alias("volatile"),
        *(notes.symbol_list(asset_class == name).alias(name) for name in ASSET_CLASSES),
    ).first()
    stages = [
        StageLogEntry(
            POSTING_STAGES[name], counts[name], 0, f"Priced: {symbols[name] or 'none'}"
        )
        for name in market.asset_classes
    ]
    if any(symbols[name] is not None for name in ASSET_CLASSES):
        enriched_count = backfilled_count + counts.noted
        stages.append(
            StageLogEntry(
                ENRICHMENT_STAGE,
                0,
                enriched_count,
                f"Volatile: {symbols.volatile or 'none'}",
            )
        )
    return stages


def post_trades(
    store: Store,
    trades_df: DataFrame,
    market: Market,
    as_of: datetime,
    note_stored_rows: bool = True,
) -> DataFrame:
    """Post trades with their notes, optionally backfill notes, and log the run. Returns inserted and updated rows.

    The first two columns are `origin` (TRADE or LEDGER) and `source_id` (the trade or transaction id).
    """
    with store.commit():
        posted_df, backfill_result = run_concurrently(
            store.spark,
            lambda: _append_postings(store, trades_df, market, as_of),
            lambda: (
                backfill_notes(store, market.prices, as_of)
                if note_stored_rows
                else None
            ),
        )
        log_stages(
            store,
            _build_stage_entries(
                market, posted_df, backfill_result.total if backfill_result else 0
            ),
            as_of,
        )
    inserted_df = posted_df.selectExpr(
        "'TRADE' AS origin", "trade_id AS source_id", *TRANSACTIONS.columns
    )
    if not backfill_result:
        return inserted_df
    return inserted_df.union(
        backfill_result.rows.selectExpr(
            "'LEDGER'", "transaction_id", *TRANSACTIONS.columns
        )
    )


def get_posted_trades(store: Store) -> DataFrame:
    """Return the transactions created from trades, with their `trade_id` and `category_name`."""
    ledger = store.tables()
    journal_df = store.read(POSTED_TRADES)
    posted_df = filter_by_id_range(
        ledger.transactions, journal_df, "transaction_id"
    ).join(journal_df, "transaction_id")
    return lookup_join(
        posted_df,
        ledger.categories.drop("category_type"),
        "category_id",
        spread_by="transaction_id",
    )


def ingest_market(
    store: Store,
    feed: Tables,
    as_of: datetime,
    asset_classes: Collection[str] = ASSET_CLASSES,
) -> DataFrame:
    """Ingest the market responses and trades in `feed`. See `post_trades` for the return value."""
    with store.commit():
        market, _ = run_concurrently(
            store.spark,
            lambda: Market(
                feed.market_responses, feed.instruments, asset_classes
            ).compute(),
            lambda: cache_last_ids(store, (TRANSACTIONS, CATEGORIES, RUN_LOG)),
        )
        changes_df, _ = run_concurrently(
            store.spark,
            lambda: post_trades(store, feed.trades, market, as_of),
            lambda: quarantine_rows(
                store, REJECTED_RESPONSES, market.rejects(), "response_id"
            ),
        )
    return changes_df


def run_market(
    spark: SparkSession,
    market_folder: str,
    ledger_folder: str,
    as_of: datetime,
    asset_classes: Collection[str] = ASSET_CLASSES,
) -> DataFrame:
    """Apply the responses and trades in `market_folder` to the store at `ledger_folder`."""
    feed = Tables.checked(spark, market_folder, MARKET_TABLES)
    return ingest_market(Store(spark, ledger_folder), feed, as_of, asset_classes)
