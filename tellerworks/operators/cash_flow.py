"""Monthly cash flow: the base aggregate for most reports.

A CREDIT is income and a DEBIT an expense, regardless of category. Only completed transactions count toward
totals. Transactions are aggregated per account before any join, so map-side aggregation reduces a skewed
account to one row per month. Rows with a null date are grouped under a null month, which sorts first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerworks.functions.dates import truncate_to_month, format_month
from tellerworks.functions.money import TOTAL_TYPE, percent, total

COMPLETED = "status = 'COMPLETED'"
COMPLETED_DEBIT = f"{COMPLETED} AND txn_type = 'DEBIT'"
COMPLETED_CREDIT = f"{COMPLETED} AND txn_type = 'CREDIT'"


def flow_totals() -> list[Column]:
    """Return the `income`, `expenses` and `txn_count` aggregate expressions over transactions."""
    return [
        total("amount", F.expr(COMPLETED_CREDIT)).alias("income"),
        total("amount", F.expr(COMPLETED_DEBIT)).alias("expenses"),
        F.count_if(F.expr(COMPLETED)).alias("txn_count"),
    ]


def flow_rollup_totals() -> list[Column]:
    """Return aggregate expressions that roll up the results of `flow_totals`."""
    return [
        total("income").alias("income"),
        total("expenses").alias("expenses"),
        F.zeroifnull(F.sum("txn_count")).alias("txn_count"),
    ]


def aggregate_by_month(
    transactions: DataFrame, keys: list[str], *measures: Column
) -> DataFrame:
    """Aggregate by `keys` and transaction `month`, formatted as `YYYY-MM`."""
    grouped = transactions.groupBy(
        *keys, truncate_to_month("txn_date").alias("month")
    ).agg(*measures)
    return grouped.withColumn("month", format_month("month"))


def account_months(transactions: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate cash flow and any extra `measures` for each account and month with a transaction."""
    return aggregate_by_month(transactions, ["account_id"], *flow_totals(), *measures)


def account_owners(accounts: DataFrame) -> DataFrame:
    """Return the mapping from account to customer."""
    return accounts.select("account_id", "customer_id")


def with_customer_names(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Join names onto per-customer aggregates, with id and name first. Rows for unknown customers are dropped."""
    return customers.select("customer_id", "full_name").join(df, "customer_id")


def filter_by_cohort(df: DataFrame, cohort: DataFrame | None) -> DataFrame:
    """Keep rows whose `customer_id` is in `cohort`, or all rows if `cohort` is None."""
    return (
        df
        if cohort is None
        else df.join(cohort.select("customer_id"), "customer_id", "left_semi")
    )


def customer_months(monthly: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up the cash flow from `account_months` by customer and month."""
    return (
        monthly.join(account_owners(accounts), "account_id")
        .groupBy("customer_id", "month")
        .agg(*flow_rollup_totals())
    )


def portfolio_cash_flow(transactions: DataFrame) -> DataFrame:
    """Return bank-wide income and expenses by month, including unknown accounts."""
    return aggregate_by_month(transactions.where(COMPLETED), [], *flow_totals()).drop(
        "txn_count"
    )


def monthly_trends(monthly: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute net savings, month-over-month change and savings rate for each row of `customer_months`.

    The change is relative to the customer's previous available month; gaps are not filled. The rate is 0
    unless income is positive.
    """
    income = F.col("income")
    net = (income - F.col("expenses")).cast(TOTAL_TYPE)
    change = net - F.lag(net).over(Window.partitionBy("customer_id").orderBy("month"))
    trends = monthly.select(
        "customer_id",
        "month",
        "income",
        "expenses",
        net.alias("net_savings"),
        "txn_count",
        change.cast(TOTAL_TYPE).alias("savings_mom_change"),
        F.when(income > 0, percent(net, income, 1))
        .otherwise(0)
        .alias("savings_rate_pct"),
    )
    return with_customer_names(trends, customers)


def customer_cash_flow(
    monthly: DataFrame, customers: DataFrame, cohort: DataFrame | None = None
) -> DataFrame:
    """Return income and expense chart series from `customer_months`, for months with a completed transaction."""
    return with_customer_names(
        monthly.where("txn_count > 0").drop("txn_count"),
        filter_by_cohort(customers, cohort),
    )


def overspend_months(monthly: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the `customer_months` rows where expenses exceed income, largest overspend first."""
    overspent = monthly.where("expenses > income").selectExpr(
        "customer_id",
        "month",
        "income",
        "expenses",
        f"CAST(expenses - income AS {TOTAL_TYPE}) AS overspend_amount",
    )
    return with_customer_names(overspent, customers).orderBy(
        F.desc("overspend_amount"), "customer_id", "month"
    )
