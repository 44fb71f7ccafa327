"""Enrich transactions with market notes. An existing note is never overwritten, even if it is empty."""

from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerworks.functions.labels import format_message
from tellerworks.functions.money import format_dollars
from tellerworks.plans.joins import lookup_join
from tellerworks.plans.reuse import materialize
from tellerworks.schema import CRYPTO, STOCK

# The kinds of note, in order of precedence.
VOLATILITY = "VOLATILITY"
NOTE_KINDS = (STOCK, CRYPTO, VOLATILITY)

VOLATILE_MOVE_PCT = 1.5
LARGE_DEBIT = 500


class NoteTexts(NamedTuple):
    """Note texts for a set of prices: one note per merchant and a nullable volatility warning."""

    by_merchant: DataFrame
    warning: Column


def is_volatile(threshold_pct: float = VOLATILE_MOVE_PCT) -> Column:
    """Return whether a row of `latest_prices` is a stock whose absolute percent change exceeds `threshold_pct`."""
    return F.abs("change_pct") > F.lit(Decimal(str(threshold_pct)))


def symbol_list(condition: Column) -> Column:
    """Aggregate symbols matching `condition` into a comma-separated string in watchlist order, or null if none do."""
    sorted_symbols = F.sort_array(
        F.collect_list(F.when(condition, F.struct("list_order", "symbol")))
    )
    return F.when(
        F.size(sorted_symbols) > 0, F.array_join(sorted_symbols["symbol"], ", ")
    )


def _merchant_notes(prices: DataFrame) -> DataFrame:
    """Build one note per merchant. If instruments share a merchant, prefer stocks, then the lowest `list_order`."""
    symbol, price = F.col("symbol"), F.col("price")
    is_stock = F.col("asset_class") == STOCK
    stock_note = format_message(
        "{symbol} live: {price} ({arrow}{move}% today)",
        symbol=symbol,
        price=format_dollars(price),
        arrow=F.expr("if(change_pct > 0, '↑', '↓')"),
        move=F.round(F.abs("change_pct"), 2),
    )
    coin_note = format_message(
        "{symbol} live spot: {price} USD",
        symbol=symbol,
        price=format_dollars(price, commas=True),
    )
    text = F.when(is_stock, stock_note).otherwise(coin_note)
    note = F.struct(F.col("asset_class").alias("kind"), symbol, text.alias("text"))
    return prices.groupBy("merchant_name").agg(
        F.min_by(note, F.struct(~is_stock, "list_order", symbol)).alias("_note")
    )


def _volatility_warning(prices: DataFrame, threshold_pct: float) -> DataFrame:
    """Return a single row with a warning that lists the volatile stocks, or with null if there are none."""
    template = "High market volatility day — {symbols} moved >{move}%"
    return prices.select(
        format_message(
            template,
            symbols=symbol_list(is_volatile(threshold_pct)),
            move=threshold_pct,
        )
    )


def build_note_texts(
    prices: DataFrame, threshold_pct: float = VOLATILE_MOVE_PCT
) -> NoteTexts:
    """Materialize the note texts so that downstream query plans do not each rescan the prices."""
    [warning] = _volatility_warning(prices, threshold_pct).first()
    return NoteTexts(
        materialize(_merchant_notes(prices)), F.lit(warning).cast("string")
    )


def propose_notes(
    transactions: DataFrame,
    prices: DataFrame,
    as_of: datetime,
    threshold_pct: float = VOLATILE_MOVE_PCT,
    large_debit_threshold: int = LARGE_DEBIT,
    row_id: str = "transaction_id",
    wording: NoteTexts | None = None,
) -> DataFrame:
    """Add a `note` struct (`kind`, `symbol`, `text`) for each eligible transaction that has no existing note.

    A transaction whose merchant matches a priced stock or coin gets a price note. Otherwise, a large debit on the
    `as_of` date gets the volatility warning, if any. `wording` accepts precomputed `build_note_texts` output for
    the same `prices` and `threshold_pct`.
    """
    by_merchant, warning = wording or NoteTexts(
        _merchant_notes(prices), _volatility_warning(prices, threshold_pct).scalar()
    )
    is_large_debit_today = F.expr(
        f"txn_type = 'DEBIT' AND amount > {large_debit_threshold} AND date(txn_date) = DATE '{as_of.date()}'"
    )
    volatility_note = F.expr(
        f"if(_warning IS NULL, NULL, struct('{VOLATILITY}' AS kind, string(NULL) AS symbol, _warning AS text))"
    )
    note = F.when(F.isnull("market_notes"), F.coalesce("_note", volatility_note))
    return (
        lookup_join(
            transactions, by_merchant, "merchant_name", "left", spread_by=row_id
        )
        .withColumn("_warning", F.when(is_large_debit_today, warning))
        .select(*transactions.columns, note.alias("note"))
    )


def apply_notes(proposed: DataFrame, kinds: tuple[str, ...] = NOTE_KINDS) -> DataFrame:
    """Fill null `market_notes` with the proposed notes of the given kinds, then drop the `note` column."""
    text = F.when(F.col("note.kind").isin(*kinds), F.col("note.text"))
    return proposed.withColumn("market_notes", F.coalesce("market_notes", text)).drop(
        "note"
    )
