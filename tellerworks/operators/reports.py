"""Standard analyst reports. Customers are grouped by id, so those with the same name are not merged."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerworks.functions.money import (
    TOTAL_TYPE,
    format_dollars,
    percent,
    ratio_sort_key,
    total,
)
from tellerworks.operators.cash_flow import (
    COMPLETED_DEBIT,
    aggregate_by_month,
    account_owners,
    flow_rollup_totals,
    with_customer_names,
)
from tellerworks.plans.ordering import rank_descending

PROBLEM_PAYMENT = "status IN ('OVERDUE', 'PARTIAL') OR days_late > 0"


def expense_ratio(monthly_flows: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank customers by their exact expense-to-income ratio, using the output of `customer_months`.

    Customers without income have a null ratio and tie for the last rank.
    """
    lifetime_totals = (
        monthly_flows.groupBy("customer_id")
        .agg(*flow_rollup_totals())
        .where("txn_count > 0")
    )
    expenses = F.col("total_expenses")
    income = F.col("total_income")
    ratios = lifetime_totals.selectExpr(
        "customer_id", "expenses AS total_expenses", "income AS total_income"
    ).withColumn("expense_ratio_pct", percent(expenses, income, 2))
    rank_col = "rank_highest_spender"
    ranked = rank_descending(
        with_customer_names(ratios, customers),
        ratio_sort_key(expenses, income),
        "customer_id",
        rank_col,
    )
    return ranked.orderBy(rank_col, "customer_id")


def balance_sheets(accounts: DataFrame) -> DataFrame:
    """Compute each account holder's assets, liabilities and net worth across all accounts and currencies."""
    balance = F.col("balance")
    return accounts.groupBy("customer_id").agg(
        total(balance, balance > 0).alias("total_assets"),
        total(-balance, balance < 0).alias("total_liabilities"),
        total(balance).alias("net_worth"),
    )


def net_worth(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rank customers by net worth, with amounts formatted as dollar strings."""
    balances = with_customer_names(balance_sheets(accounts), customers)
    ranked = rank_descending(
        balances, [F.col("net_worth")], "customer_id", "wealth_rank"
    )
    formatted = {
        name: format_dollars(F.col(name), commas=True)
        for name in ("total_assets", "total_liabilities", "net_worth")
    }
    return ranked.orderBy("wealth_rank", "customer_id").withColumns(formatted)


def loan_delinquency(
    customers: DataFrame,
    accounts: DataFrame,
    loan_payments: DataFrame,
    names: Collection[str] | None = None,
) -> DataFrame:
    """Compute each borrower's share of late or missed instalments and unpaid total, optionally filtered to `names`.

    Pending instalments count as unpaid, and overpayments reduce the total.
    """
    per_account = loan_payments.groupBy("account_id").agg(
        F.count("*").alias("payments"),
        F.count_if(F.expr(PROBLEM_PAYMENT)).alias("problems"),
        F.max("days_late").alias("days_late"),
        F.expr("sum(amount_due - amount_paid) AS unpaid"),
    )
    payment_count = F.sum("payments")
    problem_count = F.sum("problems")
    borrowers = (
        per_account.join(account_owners(accounts), "account_id")
        .groupBy("customer_id")
        .agg(
            payment_count.alias("total_loan_payments"),
            problem_count.alias("problematic_payments"),
            percent(problem_count, payment_count, 1)
            .cast("decimal(4,1)")
            .alias("pct_problematic"),
            F.max("days_late").alias("worst_late_days"),
            F.sum("unpaid").cast(TOTAL_TYPE).alias("total_unpaid"),
        )
    )
    selected_customers = (
        customers
        if names is None
        else customers.where(F.col("full_name").isin(list(names)))
    )
    return with_customer_names(borrowers, selected_customers).orderBy("customer_id")


def expense_categories(categories: DataFrame) -> DataFrame:
    """Return the expense categories used in spending reports."""
    return categories.where("category_type = 'EXPENSE'")


def category_growth(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Report monthly spending per expense category and growth over its previous month with data, formatted as strings."""
    monthly = aggregate_by_month(
        transactions.where(COMPLETED_DEBIT),
        ["category_id"],
        total("amount").alias("total"),
    )
    spent = F.col("total")
    previous = F.col("previous")
    growth = F.concat(percent(spent - previous, previous, 1).cast("string"), F.lit("%"))
    return (
        monthly.join(expense_categories(categories), "category_id")
        .withColumn(
            "previous",
            F.lag(spent).over(Window.partitionBy("category_id").orderBy("month")),
        )
        .select(
            "category_name",
            "month",
            format_dollars(spent, commas=True).alias("spent"),
            format_dollars(F.zeroifnull(previous), commas=True).alias("prev_month"),
            F.coalesce(growth, F.lit("N/A (first month)")).alias("mom_growth"),
        )
        .orderBy("category_name", "month")
    )
