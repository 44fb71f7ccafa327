"""Historical balances, reconstructed backwards from the current stored balances."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerworks.functions.dates import format_month
from tellerworks.functions.money import TOTAL_TYPE, percent, ratio, total
from tellerworks.operators.cash_flow import COMPLETED
from tellerworks.plans.frames import union_all
from tellerworks.plans.grouping import reduce_in_bounded_tasks
from tellerworks.plans.joins import lookup_join
from tellerworks.sources.tables import Tables


def balance_history(ledger: Tables, start_date: date, end_date: date) -> DataFrame:
    """Compute each account's monthly closing, lowest and average daily balance, days negative and card utilization.

    Only days from `start_date` to `end_date` on which the account was open are included. A day's balance is the
    stored balance minus later completed postings; if the stored balance is null, so are all metrics. Postings are
    pre-aggregated by day, so the number of days bounds the row count even for heavily skewed accounts.
    """
    balance = F.col("balance")
    monthly = (
        _balance_intervals(ledger, start_date, end_date)
        .groupBy("account_id", format_month("day").alias("month"))
        .agg(
            F.max_by(balance, "day").alias("closing_balance"),
            F.min(balance).alias("lowest_balance"),
            ratio(F.sum(balance * F.col("days")), F.sum("days"), 2).alias(
                "average_balance"
            ),
            F.sum((balance < 0).cast("int") * F.col("days"))
            .cast("int")
            .alias("days_negative"),
        )
    )
    cards = ledger.accounts.where("account_type = 'CREDIT'").select(
        "account_id", "customer_id"
    )
    customer_limits = ledger.customers.select("customer_id", "credit_limit")
    limits = lookup_join(cards, customer_limits, "customer_id", spread_by="account_id")
    utilization = percent(F.abs("closing_balance"), F.col("credit_limit"), 2).cast(
        "decimal(24,2)"
    )
    return monthly.join(limits, "account_id", "left").select(
        *monthly.columns, utilization.alias("utilization_pct")
    )


def _sum_daily_movements(movements: DataFrame) -> DataFrame:
    return movements.groupBy("account_id", "day").agg(total("moved").alias("moved"))


def _balance_intervals(ledger: Tables, start_date: date, end_date: date) -> DataFrame:
    """Split each account's open period at postings and month starts into intervals (start `day`, length `days`)."""
    day = F.to_date("txn_date")
    end_exclusive = F.lit(end_date + timedelta(days=1))
    postings = ledger.transactions.where(COMPLETED).where(day > start_date)
    movements = postings.select(
        "account_id",
        F.least(day, end_exclusive).alias("day"),
        F.expr("if(txn_type = 'CREDIT', amount, -amount) AS moved"),
    )
    open_from = F.greatest("opened_date", F.lit(start_date)).alias("open")
    accounts = ledger.accounts.select("account_id", "balance", open_from)
    month_starts = F.sequence(
        F.lit(start_date.replace(day=1)), F.lit(end_date), F.expr("INTERVAL 1 MONTH")
    )
    boundaries = accounts.select(
        "account_id",
        F.explode(F.array_append(month_starts, F.col("open"))).alias("day"),
    )
    daily_totals = reduce_in_bounded_tasks(
        union_all([movements, boundaries]), ["account_id"], _sum_daily_movements
    )

    desc_window = Window.partitionBy("account_id").orderBy(F.desc("day"))
    later_total = F.zeroifnull(
        F.sum("moved").over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    interval_days = F.datediff(
        F.least(F.lag("day").over(desc_window), end_exclusive), "day"
    )
    return (
        daily_totals.join(accounts, "account_id")
        .withColumns(
            {
                "balance": (F.col("balance") - later_total).cast(TOTAL_TYPE),
                "days": interval_days,
            }
        )
        .where(F.col("day").between(F.col("open"), end_date))
    )
