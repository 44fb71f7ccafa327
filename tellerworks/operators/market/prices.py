"""Price lookups: the latest price per instrument and point-in-time crypto prices."""

from collections.abc import Collection
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerworks.functions.dates import time_bucket
from tellerworks.operators.market import feeds
from tellerworks.plans.frames import union_all
from tellerworks.plans.joins import lookup_join
from tellerworks.plans.reuse import map_concurrently, materialize
from tellerworks.schema import ASSET_CLASSES, CRYPTO, STOCK

_INSTRUMENT_KEY = ["symbol", "asset_class"]
# Column order sets precedence: latest fetch time first, with ties broken by the highest response ID.
_TICK_VALUE_COLUMNS = [
    "fetched_at",
    "response_id",
    "price",
    "price_change",
    "change_pct",
]
TICK_COLUMNS = [*_INSTRUMENT_KEY, *_TICK_VALUE_COLUMNS]

_LIVE_FEEDS = {STOCK: feeds.stock_quotes, CRYPTO: feeds.crypto_spot}
_HISTORY = "history"

# Price history has one-second resolution, so a bucket of this width holds at most 3,600 points.
_HISTORY_BUCKET_WIDTH = timedelta(hours=1)


class Market:
    """Market data parsed from raw `responses` for the `instruments` in the selected asset classes.

    Everything is lazy until `compute` is called.
    """

    def __init__(
        self,
        responses: DataFrame,
        instruments: DataFrame,
        asset_classes: Collection[str] = ASSET_CLASSES,
    ):
        if not asset_classes or not set(asset_classes) <= set(ASSET_CLASSES):
            raise ValueError(
                f"Choose one or both of {ASSET_CLASSES}, not {asset_classes}."
            )
        self.instruments = instruments
        self.asset_classes = [name for name in ASSET_CLASSES if name in asset_classes]
        self._feeds = {
            name: _LIVE_FEEDS[name](responses) for name in self.asset_classes
        }
        self._feeds[_HISTORY] = feeds.crypto_history(
            responses.where(F.lit(CRYPTO in asset_classes))
        )

    def compute(self, previous: "Market | None" = None) -> "Market":
        """Parse the responses and materialize the prices once for reuse by downstream steps.

        If `previous` is given, merge the new data with its prices and history.
        """
        spark = self.instruments.sparkSession
        self._feeds = dict(
            zip(
                self._feeds,
                map_concurrently(spark, feeds.Parsed.computed, self._feeds.values()),
                strict=True,
            )
        )
        if previous is not None:
            self.prices = latest_prices(
                self.ticks.union(previous.prices.select(TICK_COLUMNS)), self.instruments
            )
            self.history = _latest_revisions(self.history.union(previous.history))
        self.prices, self.history = map_concurrently(
            spark, materialize, (self.prices, self.history)
        )
        return self

    @property
    def ticks(self) -> DataFrame:
        """All valid stock quotes and crypto spot prices, in a common schema."""
        null_change = F.lit(None).cast(feeds.PRICE_TYPE)
        missing_columns = {
            STOCK: {},
            CRYPTO: {
                "symbol": F.col("coin"),
                "price_change": null_change,
                "change_pct": null_change,
            },
        }
        return union_all(
            self._feeds[name]
            .deliveries.withColumns(
                {"asset_class": F.lit(name), **missing_columns[name]}
            )
            .select(TICK_COLUMNS)
            for name in self.asset_classes
        )

    @cached_property
    def prices(self) -> DataFrame:
        """The latest price per instrument; see `latest_prices`."""
        return latest_prices(self.ticks, self.instruments)

    @cached_property
    def history(self) -> DataFrame:
        """Crypto price history, deduplicated to the latest revision per coin and timestamp."""
        return _latest_revisions(self._feeds[_HISTORY].deliveries)

    def rejects(self, with_history: bool = True) -> DataFrame:
        """Return the rejected responses and price points from the selected feeds, with reasons."""
        return union_all(
            feed.rejects
            for name, feed in self._feeds.items()
            if with_history or name != _HISTORY
        )


def _latest_revisions(points: DataFrame) -> DataFrame:
    revision = F.expr(
        "struct(fetched_at, response_id, -point_number AS earliness, point_number, price)"
    )
    latest = points.groupBy("coin", "price_time").agg(F.max(revision).alias("latest"))
    return latest.select("coin", "price_time", "latest.*").drop("earliness")


def latest_prices(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the latest tick for each listed instrument that has one, with its merchant name and list order."""
    latest_ticks = ticks.groupBy(_INSTRUMENT_KEY).agg(
        F.max(F.struct(*_TICK_VALUE_COLUMNS)).alias("tick")
    )
    return latest_ticks.select(*_INSTRUMENT_KEY, "tick.*").join(
        instruments, _INSTRUMENT_KEY
    )


def market_snapshot(prices: DataFrame) -> DataFrame:
    """Format `latest_prices` for display. Flat or falling stocks get a down arrow; coins have a null direction."""
    return prices.selectExpr(
        *_INSTRUMENT_KEY,
        "fetched_at",
        "price",
        "CASE WHEN price_change > 0 THEN '▲' WHEN price_change <= 0 THEN '▼' END AS direction",
        "abs(price_change) AS abs_change",
        "change_pct",
        "response_id",
    )


def _hourly_price_buckets(history: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Build one price bucket for each coin and hour in `history` or `lookup_keys`.

    `_points` holds the hour's price points, and `_carried` is the latest point forward-filled from earlier hours.
    """
    bucketed_points = history.select(
        F.col("coin").alias("symbol"),
        time_bucket(F.col("price_time"), _HISTORY_BUCKET_WIDTH).alias("_hour"),
        F.struct("price_time", "price").alias("point"),
    )
    preceding_window = (
        Window.partitionBy("symbol")
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_all(
            [bucketed_points, lookup_keys.select("symbol", "_hour").dropna().distinct()]
        )
        .groupBy("symbol", "_hour")
        .agg(F.collect_list("point").alias("_points"))
        .withColumn("_carried", F.max(F.array_max("_points")).over(preceding_window))
        .where("_carried IS NOT NULL OR size(_points) > 0")
    )


def with_historic_price(trades: DataFrame, history: DataFrame) -> DataFrame:
    """Add `historic_price`: the symbol's latest price in `history` at or before `trade_time`.

    This as-of join is implemented as an equi-join on coin and hour. Trades are never sorted, and the lookup
    table grows with the time range covered, not with the number of trades or responses.
    """
    bucketed_trades = trades.withColumn(
        "_hour", time_bucket(F.col("trade_time"), _HISTORY_BUCKET_WIDTH)
    )
    price_buckets = _hourly_price_buckets(history, bucketed_trades)
    as_of_price = F.expr(
        "coalesce(array_max(filter(_points, point -> point.price_time <= trade_time)), _carried).price"
    )
    joined = lookup_join(
        bucketed_trades,
        price_buckets,
        ["symbol", "_hour"],
        "left",
        spread_by="trade_id",
        measure=True,
    )
    return joined.select(*trades.columns, as_of_price.alias("historic_price"))
