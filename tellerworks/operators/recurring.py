"""Detect subscriptions and other recurring payments from the intervals between payment dates."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerworks.functions.dates import timestamp_ntz_lit
from tellerworks.functions.labels import first_match
from tellerworks.operators.cash_flow import COMPLETED, COMPLETED_DEBIT
from tellerworks.plans.grouping import reduce_in_bounded_tasks

# Inclusive (min, max) days between consecutive payments for each cadence.
CADENCES = {
    "WEEKLY": (6, 8),
    "FORTNIGHTLY": (12, 16),
    "MONTHLY": (27, 34),
    "QUARTERLY": (85, 97),
    "YEARLY": (358, 372),
}
MIN_PAYMENTS = 3
MIN_REGULAR_SHARE = 0.75


def payment_days(
    transactions: DataFrame, charges: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the maximum payment `amount` per account, `merchant` and `day`, up to `as_of`.

    Merchant names are trimmed and lowercased. Duplicate deliveries or postings do not affect the result.
    """
    debits = transactions.where(COMPLETED_DEBIT).select(
        "account_id", "merchant_name", "txn_date", "amount"
    )
    completed_charges = (
        charges.where(COMPLETED)
        .withColumnRenamed("charged_at", "txn_date")
        .select(debits.columns)
    )
    payments = (
        debits.union(completed_charges)
        .withColumn("merchant", F.lower(F.trim("merchant_name")))
        .where("amount > 0 AND account_id IS NOT NULL AND merchant != ''")
        .where(F.col("txn_date") <= timestamp_ntz_lit(as_of))
        .select("account_id", "merchant", F.to_date("txn_date").alias("day"), "amount")
    )
    return reduce_in_bounded_tasks(
        payments, ["account_id", "merchant"], _max_amount_per_day
    )


def _max_amount_per_day(payments: DataFrame) -> DataFrame:
    return payments.groupBy("account_id", "merchant", "day").agg(
        F.max("amount").alias("amount")
    )


def recurring_payments(
    daily_payments: DataFrame,
    as_of: datetime,
    min_regular_share: float = MIN_REGULAR_SHARE,
) -> DataFrame:
    """Find the account-merchant series in `payment_days` where at least `min_regular_share` of gaps match one cadence.

    Includes the latest amount change and its date. A series is stopped once it is inactive for more than twice
    its cadence's maximum gap. Each series has at most one row per day, so it always fits in a single task.
    """
    window = Window.partitionBy("account_id", "merchant").orderBy("day")
    with_gaps = daily_payments.withColumns(
        {
            "gap": F.datediff("day", F.lag("day").over(window)),
            "before": F.lag("amount").over(window),
        }
    )
    change_date = F.when(F.col("amount") != F.col("before"), F.col("day"))
    series = with_gaps.groupBy("account_id", "merchant").agg(
        first_match(
            *(
                (
                    F.count_if(F.col("gap").between(*gap_range))
                    >= F.count("gap") * min_regular_share,
                    cadence,
                )
                for cadence, gap_range in CADENCES.items()
            )
        ).alias("cadence"),
        F.count("*").alias("payments"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.max_by("amount", "day").alias("last_amount"),
        F.max_by("before", change_date).alias("previous_amount"),
        F.max(change_date).alias("changed_on"),
    )
    max_idle_days = first_match(
        *(
            (F.col("cadence") == cadence, 2 * max_gap)
            for cadence, (_, max_gap) in CADENCES.items()
        )
    )
    recurring = series.where(
        F.isnotnull("cadence") & (F.col("payments") >= MIN_PAYMENTS)
    )
    return recurring.withColumn(
        "is_stopped", F.datediff(F.lit(as_of.date()), "last_date") > max_idle_days
    )
