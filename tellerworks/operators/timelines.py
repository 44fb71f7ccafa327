"""Skew-aware computation of per-transaction features from account history.

A typical account's history fits in one task, so its features come from window functions over a single shuffle.
The few skewed accounts are detected by sampling, materialized once, and never shuffled by account: their
features are reduced map-side into small lookup tables and joined back to their rows. Both strategies return
the same results, so sampling only affects the execution plan.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerworks.functions.dates import (
    interval,
    interval_sql,
    interval_since_year_one,
    time_bucket,
)
from tellerworks.functions.labels import isin_integers
from tellerworks.operators.cash_flow import COMPLETED, account_months
from tellerworks.plans.frames import with_column_evaluated_once
from tellerworks.plans.joins import busy_keys, lookup_join
from tellerworks.plans.reuse import materialize
from tellerworks.plans.sizes import repartition_by_size

BUSY_ACCOUNT_ROWS = 50_000

_TICK = timedelta(microseconds=1)


class Timeline(ABC):
    """Transactions for a set of accounts. Each feature method adds a feature to `rows` and returns its column.

    Only dated, completed transactions count as activity. Features are reused by later calls where possible,
    so request the shortest inactivity gap and the highest neighbour count first.
    """

    def __init__(self, transactions: DataFrame):
        is_activity = F.expr(f"({COMPLETED} AND txn_date IS NOT NULL) IS TRUE")
        # Arithmetic is far cheaper on an interval than on a TIMESTAMP_NTZ.
        self._plain = transactions.withColumns(
            {
                "is_activity": is_activity,
                "_clock": interval_since_year_one(F.col("txn_date")),
            }
        )
        self.rows = self._plain
        self._known_totals: dict[str, list[Column]] = {}
        self._known_gaps: dict[timedelta, Column] = {}
        self._known_neighbours: dict[timedelta, tuple[int, Column]] = {}

    def where(self, condition: Column | str = "true") -> Self:
        """Return a new timeline filtered by `condition`, keeping existing features as regular columns."""
        return type(self)(self.rows.where(condition))

    def totals(self, *aggregates: Column, per: Sequence[str] = ()) -> list[Column]:
        """Return `aggregates` over each row's group of account and `per` columns, where those keys are not null."""
        cache_key = repr((aggregates, per))
        if cache_key not in self._known_totals:
            self._known_totals[cache_key] = self._totals(
                aggregates, ["account_id", *per]
            )
        return self._known_totals[cache_key]

    def silence(self, threshold: timedelta) -> Column:
        """Return each activity row's gap since the account's last strictly earlier activity, if it exceeds `threshold`."""
        if all(threshold < cached_threshold for cached_threshold in self._known_gaps):
            self._known_gaps[threshold] = self._gap(threshold)
        gap = self._known_gaps[min(self._known_gaps)]
        return F.when(F.col("is_activity") & (gap > interval(threshold)), gap)

    def has_nearby(self, others: int, reach: timedelta) -> Column:
        """Check whether a dated row has at least `others` other activity rows within `reach` before or after it."""
        if (
            reach not in self._known_neighbours
            or self._known_neighbours[reach][0] < others
        ):
            self._known_neighbours[reach] = others, self._activity_near(
                others + 1, reach
            )
        return F.isnotnull("_clock") & (
            self._known_neighbours[reach][1] - F.expr("int(is_activity)") >= others
        )

    def _fresh_name(self) -> str:
        return f"_fact_{len(self.rows.columns)}"

    @abstractmethod
    def _totals(self, aggregates: Sequence[Column], key: list[str]) -> list[Column]:
        """Compute `aggregates` over the rows that share each row's `key`."""

    @abstractmethod
    def _gap(self, threshold: timedelta) -> Column:
        """Compute the time since the last strictly earlier activity. May be null if it does not exceed `threshold`."""

    @abstractmethod
    def _activity_near(self, min_count: int, reach: timedelta) -> Column:
        """Count the activity rows within `reach`, including the current row. Counting may stop at `min_count`."""


class _UnskewedTimeline(Timeline):
    def __init__(self, transactions: DataFrame):
        super().__init__(transactions)
        self._facts: dict[str, Column] = {}

    def _add(self, feature: Column) -> Column:
        # Add all features in one projection so Spark evaluates them in a single pass over the sorted rows.
        self._facts[name := self._fresh_name()] = feature
        self.rows = self._plain.withColumns(self._facts)
        return F.col(name)

    @staticmethod
    def _until(aggregate: str, offset: timedelta) -> Column:
        bound = f"{interval_sql(abs(offset))} {'PRECEDING' if offset < timedelta() else 'FOLLOWING'}"
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {bound}"
        return F.expr(
            f"{aggregate} OVER (PARTITION BY account_id ORDER BY _clock {frame})"
        )

    def _totals(self, aggregates: Sequence[Column], key: list[str]) -> list[Column]:
        window = Window.partitionBy(key).orderBy("_clock")
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return [self._add(aggregate.over(unbounded_window)) for aggregate in aggregates]

    def _gap(self, threshold: timedelta) -> Column:
        return F.col("_clock") - self._add(
            self._until("max(if(is_activity, _clock, NULL))", -_TICK)
        )

    def _activity_near(self, min_count: int, reach: timedelta) -> Column:
        # Subtracting two running counts takes linear time even in a dense burst, unlike a sliding window frame.
        count = "sum(int(is_activity))"
        return self._add(
            self._until(count, reach) - F.zeroifnull(self._until(count, -reach - _TICK))
        )


class _SkewedTimeline(Timeline):
    def __init__(self, transactions: DataFrame):
        super().__init__(transactions)
        self._activity = self.rows.where("is_activity")

    def _look_up(
        self, features: DataFrame, key: list[str], **derived_cols: Column
    ) -> None:
        # Sample join keys from the base rows, since sampling `rows` would recompute all earlier joins.
        rows = self.rows.withColumns(derived_cols)
        base = self._plain.withColumns(derived_cols)
        self.rows = lookup_join(
            rows,
            features,
            key,
            "left",
            spread_by="transaction_id",
            drawn_from=base,
            measure=True,
        )

    def _totals(self, aggregates: Sequence[Column], key: list[str]) -> list[Column]:
        name = self._fresh_name()
        totals = F.struct(
            *(
                aggregate.alias(f"total_{index}")
                for index, aggregate in enumerate(aggregates)
            )
        )
        self._look_up(self._plain.groupBy(key).agg(totals.alias(name)), key)
        return [F.col(f"{name}.total_{index}") for index in range(len(aggregates))]

    def _gap(self, threshold: timedelta) -> Column:
        # A gap over `threshold` cannot fit in a bucket that wide, so only each bucket's first and last timestamps matter.
        name = self._fresh_name()
        gap = F.col("first_seen") - F.lag("last_seen").over(
            Window.partitionBy("account_id").orderBy("cell")
        )
        bucket_bounds = self._activity.groupBy(
            "account_id", time_bucket(F.col("txn_date"), threshold).alias("cell")
        ).agg(
            F.min("txn_date").alias("first_seen"), F.max("txn_date").alias("last_seen")
        )
        gaps = bucket_bounds.select(
            "account_id", F.col("first_seen").alias("txn_date"), gap.alias(name)
        )
        self._look_up(
            gaps.where(F.col(name) > interval(threshold)), ["account_id", "txn_date"]
        )
        return F.col(name)

    def _activity_near(self, min_count: int, reach: timedelta) -> Column:
        name = self._fresh_name()
        event_time = F.col("_clock")
        bucket = time_bucket(F.col("txn_date"), reach)
        self._look_up(
            self._witnesses(min_count, reach), ["account_id", "_cell"], _cell=bucket
        )
        nearby_times = F.filter(
            "_witnesses",
            lambda candidate: F.abs(candidate - event_time) <= interval(reach),
        )
        self.rows = with_column_evaluated_once(
            self.rows, name, F.array_size(nearby_times)
        ).drop("_cell", "_witnesses")
        return F.zeroifnull(name)

    def _witnesses(self, min_count: int, reach: timedelta) -> DataFrame:
        """Collect, per time bucket of width `reach`, the candidate times needed to check for `min_count` nearby rows.

        A row is within `reach` of its entire bucket, and only the closest rows of the adjacent buckets matter. The
        first rows of the current and next buckets and the last rows of the previous one are therefore sufficient.
        Spark applies a window's top-N limit map-side, so even a very dense bucket is never shuffled in full.
        """
        bucketed = self._activity.withColumn(
            "_cell", time_bucket(F.col("txn_date"), reach)
        ).withColumn("from_start", F.explode(F.lit([True, False])))
        sort_key = F.expr("if(from_start, _clock, -_clock)")
        window = Window.partitionBy("account_id", "_cell", "from_start").orderBy(
            sort_key
        )
        target_buckets = F.expr(
            "if(from_start, array(_cell - 1, _cell), array(_cell + 1))"
        )
        return (
            bucketed.withColumn("place", F.row_number().over(window))
            .where(F.col("place") <= min_count)
            .withColumn("_cell", F.explode(target_buckets))
            .groupBy("account_id", "_cell")
            .agg(F.collect_list("_clock").alias("_witnesses"))
        )


class History:
    """Transactions and the lazily computed intermediate results shared by queries over them.

    `drawn_from` is an optional superset of the rows that is cheaper to sample. Assign a precomputed
    `account_months` result to `months` to avoid recomputing it.
    """

    def __init__(self, transactions: DataFrame, drawn_from: DataFrame | None = None):
        self.transactions = transactions
        self._drawn_from = transactions if drawn_from is None else drawn_from

    @cached_property
    def busy_accounts(self) -> dict[int, int]:
        """Estimated row counts of the skewed accounts, which have too many rows for one task."""
        return busy_keys(self._drawn_from, F.col("account_id"), BUSY_ACCOUNT_ROWS)

    @cached_property
    def timelines(self) -> list[Timeline]:
        """The timeline for unskewed accounts, followed by one for skewed accounts if there are any."""
        unskewed, skewed = self.split()
        return [self._ordinary(unskewed), *(skewed.timelines if skewed else [])]

    def split(self) -> tuple[DataFrame, "History | None"]:
        """Split into the rows of unskewed accounts and a materialized history of the skewed accounts, if any."""
        if not self.busy_accounts:
            return self.transactions, None
        is_skewed = isin_integers(
            "account_id",
            [account for account in self.busy_accounts if account is not None],
        )
        skewed = History(materialize(self.transactions.where(is_skewed)))
        skewed.timelines = [_SkewedTimeline(skewed.transactions)]
        return self.transactions.where(~is_skewed), skewed

    def _ordinary(self, rows: DataFrame) -> Timeline:
        # A superset's size cannot be used to estimate the partition count for a subset.
        is_full_dataset = self._drawn_from is self.transactions
        return _UnskewedTimeline(
            repartition_by_size(rows, "account_id") if is_full_dataset else rows
        )

    @cached_property
    def months(self) -> DataFrame:
        """Completed cash flows aggregated by account and month."""
        return account_months(self.transactions.where(COMPLETED))
