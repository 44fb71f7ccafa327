"""Sketch-based approximations for aggregates that would need a sort or a very large shuffle to compute exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.operators.cash_flow import (
    COMPLETED,
    COMPLETED_DEBIT,
    aggregate_by_month,
    account_owners,
)
from tellerworks.plans.sizes import coalesce_to_large_partitions

# 2^16 registers give a standard error of about 0.4%.
_HLL_PRECISION = 16


def debit_quantiles(
    transactions: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate completed debit percentiles per category. Each is an actual amount within `rank_error` of its rank."""
    amounts = F.percentile_approx(
        "amount", [pct / 100 for pct in percentiles], math.ceil(1 / rank_error)
    )
    return (
        coalesce_to_large_partitions(transactions.where(COMPLETED_DEBIT))
        .groupBy("category_id")
        .agg(
            F.count("*").alias("debits"),
            F.map_from_arrays(F.lit(list(percentiles)), amounts).alias("quantiles"),
        )
        .select(
            "category_id", "debits", F.explode("quantiles").alias("percent", "amount")
        )
        .select("category_id", "percent", "debits", "amount")
    )


def active_customers(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate distinct customers with a completed transaction by month and channel, with totals under `ALL`.

    Transactions are pre-aggregated per account before the join to account owners. Totals merge the per-group
    HyperLogLog sketches instead of rescanning the rows.
    """
    dated_txns = transactions.where(f"{COMPLETED} AND txn_date IS NOT NULL").fillna(
        {"channel": "UNKNOWN"}
    )
    sketches = (
        aggregate_by_month(
            dated_txns, ["account_id", "channel"], F.count("*").alias("txn_count")
        )
        .join(account_owners(accounts), "account_id")
        .groupBy("month", "channel")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.hll_sketch_agg("customer_id", _HLL_PRECISION).alias("customers"),
        )
    )
    return (
        sketches.cube("month", "channel")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "active_customers"
            ),
        )
        .fillna("ALL")
    )


def top_merchants(
    transactions: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every merchant with at least `min_share` of all completed debits, and none below `min_share - error`.

    A single pass builds a fixed-size frequent-items sketch per task. Its count error, as a share of all debits,
    is at most 3.5 / `max_items_tracked`; the sketch is sized to keep that below half of `error`.
    """
    max_items_tracked = math.ceil(8 / error)
    top_k = math.ceil(1 / (min_share - error))
    return (
        coalesce_to_large_partitions(
            transactions.where(f"{COMPLETED_DEBIT} AND merchant_name IS NOT NULL")
        )
        .selectExpr(
            f"approx_top_k(merchant_name, {top_k}, {max_items_tracked}) AS leaders",
            "count(*) AS total_debits",
        )
        .select(
            F.inline("leaders").alias("merchant_name", "estimated_debits"),
            "total_debits",
        )
        .where(
            F.col("estimated_debits") >= F.col("total_debits") * (min_share - error / 2)
        )
    )
