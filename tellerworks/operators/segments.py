"""Customer segments by recency, assets and savings rate, each with a recommended action."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.functions.dates import timestamp_ntz_lit, whole_days
from tellerworks.functions.labels import first_match
from tellerworks.functions.money import percent, ratio
from tellerworks.operators.cash_flow import (
    COMPLETED,
    COMPLETED_CREDIT,
    account_months,
    flow_rollup_totals,
    with_customer_names,
)
from tellerworks.operators.reports import balance_sheets

CHURN_DAYS = 90

# Marketing rules as (condition, segment, action). The first match wins; `rate` is null without income.
SEGMENT_RULES = (
    (f"days_since_last_txn > {CHURN_DAYS}", "CHURNED", "Send re-engagement offer"),
    (
        "total_assets > 50000 AND rate > 50",
        "HIGH VALUE",
        "Offer premium investment products",
    ),
    ("rate > 60", "GROWING", "Offer high-yield savings account"),
    ("rate < 20", "AT RISK", "Send budgeting tips + financial advisor"),
    ("rate IS NULL AND total_assets < 1000", "AT RISK", "Standard engagement"),
    ("true", "STABLE", "Standard engagement"),
)


def activity_months(transactions: DataFrame) -> DataFrame:
    """Return `account_months` with a `has_income` flag and `last_txn`, the latest completed transaction time."""
    has_income = F.expr(f"bool_or({COMPLETED_CREDIT}) AS has_income")
    return account_months(
        transactions,
        has_income,
        F.expr(f"max(if({COMPLETED}, txn_date, NULL)) AS last_txn"),
    )


def _activity(accounts: DataFrame, monthly_activity: DataFrame) -> DataFrame:
    """Roll up monthly account activity by customer and month, then into lifetime metrics per account holder."""
    return (
        accounts.join(monthly_activity.where("txn_count > 0"), "account_id", "left")
        .groupBy("customer_id", "month")
        .agg(
            *flow_rollup_totals(),
            F.bool_or("has_income").alias("has_income"),
            F.max("last_txn").alias("last_txn"),
            F.expr(
                "sum(greatest(balance, 0) * coalesce(txn_count, 1)) AS assets_per_txn"
            ),
        )
        .groupBy("customer_id")
        .agg(
            *flow_rollup_totals(),
            F.count_if("has_income").alias("income_months"),
            F.max("last_txn").alias("last_txn"),
            F.sum("assets_per_txn").alias("assets_per_txn"),
        )
    )


def customer_segments(
    customers: DataFrame,
    accounts: DataFrame,
    monthly_activity: DataFrame,
    as_of: datetime,
    fan_out: bool = False,
) -> DataFrame:
    """Segment every customer who has an account, using the output of `activity_months`.

    `fan_out` reproduces the inflated totals shown on the existing dashboard: each balance counts once per
    completed transaction of its account, and both assets and transactions count once per month with income.
    These totals are computed arithmetically, without duplicating rows.
    """
    activity = _activity(accounts, monthly_activity)
    if fan_out:
        fan_out_factor = F.expr("greatest(income_months, 1)")
        assets = F.col("assets_per_txn") * fan_out_factor
        txn_count = F.col("txn_count") * fan_out_factor
    else:
        activity = activity.join(balance_sheets(accounts), "customer_id")
        assets = F.col("total_assets")
        txn_count = F.col("txn_count")

    income = F.col("income")
    metrics = activity.select(
        "customer_id",
        assets.cast("decimal(28,2)").alias("total_assets"),
        F.zeroifnull(ratio(income, F.col("income_months"), 2)).alias(
            "avg_monthly_income"
        ),
        whole_days(timestamp_ntz_lit(as_of) - F.col("last_txn")).alias(
            "days_since_last_txn"
        ),
        txn_count.alias("total_txns"),
        percent(income - F.col("expenses"), income, 1).alias("rate"),
    )
    segment_cols = {
        "savings_rate_pct": F.zeroifnull("rate"),
        "segment": first_match(
            *((F.expr(condition), segment) for condition, segment, _ in SEGMENT_RULES)
        ),
        "recommended_action": first_match(
            *((F.expr(condition), action) for condition, _, action in SEGMENT_RULES)
        ),
    }
    return with_customer_names(
        metrics.withColumns(segment_cols).drop("rate"), customers
    )
