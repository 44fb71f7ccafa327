"""Report, projection, segment and audit queries."""

from pyspark.sql import DataFrame, SparkSession

from tellerworks.jobs.balances import run_balance_history
from tellerworks.jobs.load import load_inbox
from tellerworks.jobs.publish import run_reports
from tellerworks.jobs.trends import refresh_trends
from tellerworks.operators import audit, cash_flow, estimates, recurring, reports
from tellerworks.queries.context import AS_OF, create_analysis, create_store
from tellerworks.schema import ACCOUNTS, CATEGORIES, CUSTOMERS, TRANSACTIONS
from tellerworks.session import new_scratch_path
from tellerworks.sources.tables import Tables


def expense_ratio(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all customers by expense-to-income ratio."""
    analysis = create_analysis(spark, input_dir)
    return reports.expense_ratio(analysis.customer_months, analysis.ledger.customers)


def overspend_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every month in which a customer's spending exceeded their income."""
    analysis = create_analysis(spark, input_dir)
    return cash_flow.overspend_months(
        analysis.customer_months, analysis.ledger.customers
    )


def net_worth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all customers by net worth."""
    ledger = Tables.in_folder(spark, input_dir)
    return reports.net_worth(ledger.customers, ledger.accounts)


def loan_delinquency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each borrower's late or missed instalments and unpaid total."""
    return create_analysis(spark, input_dir).delinquency


def category_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the month-on-month change in spending for each expense category."""
    ledger = Tables.in_folder(spark, input_dir)
    return reports.category_growth(ledger.transactions, ledger.categories)


def report_pack(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the five analyst reports and return their row counts and control totals."""
    return run_reports(spark, input_dir, new_scratch_path(spark, "reports"), AS_OF)


def monthly_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each customer's income, spending and savings by month."""
    return create_analysis(spark, input_dir).trends


def monthly_trends_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the inbox transactions, upsert the stored trends and return each row with its upsert outcome."""
    store = create_store(
        spark, input_dir, (CUSTOMERS, ACCOUNTS, CATEGORIES, TRANSACTIONS)
    )
    refresh_trends(store)
    load_inbox(
        store, Tables.in_folder(spark, input_dir).inbox, AS_OF, only=[TRANSACTIONS]
    )
    return refresh_trends(store)


def savings_projection(spark: SparkSession, input_dir: str) -> DataFrame:
    """Project twelve months of compound interest for every funded savings account."""
    return create_analysis(spark, input_dir).projection


def customer_segments_true_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return customer segments and recommended actions based on actual asset totals."""
    return create_analysis(spark, input_dir).segments


def customer_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return customer segments based on the overstated totals shown on the existing dashboard."""
    return create_analysis(spark, input_dir).dashboard_segments


def portfolio_cash_flow(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return bank-wide income and expenses by month."""
    return cash_flow.portfolio_cash_flow(
        Tables.in_folder(spark, input_dir).transactions
    )


def double_entry_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether the postings for each reference form a balanced pair."""
    return audit.reconcile_references(Tables.in_folder(spark, input_dir).transactions)


def duplicate_postings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate transactions that were reposted under a new id."""
    return audit.duplicate_postings(Tables.in_folder(spark, input_dir).transactions)


def account_statements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's statement lines with a running balance."""
    ledger = Tables.in_folder(spark, input_dir)
    return audit.account_statements(ledger.transactions, ledger.accounts)


def balance_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write and return each account's monthly closing, minimum and average balance for the last twelve months."""
    return run_balance_history(
        spark, input_dir, new_scratch_path(spark, "balances"), AS_OF
    )


def recurring_payments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect each account's subscriptions and standing payments, flagging those that stopped or changed amount."""
    tables = Tables.in_folder(spark, input_dir)
    payment_days_df = recurring.payment_days(
        tables.transactions, tables.merchant_charges, AS_OF
    )
    return recurring.recurring_payments(payment_days_df, AS_OF)


def approx_debit_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of debits per category."""
    return estimates.debit_quantiles(Tables.in_folder(spark, input_dir).transactions)


def approx_active_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the approximate distinct count of active customers by month and channel."""
    ledger = Tables.in_folder(spark, input_dir)
    return estimates.active_customers(ledger.transactions, ledger.accounts)


def approx_top_merchants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the merchants that account for at least 0.5% of all debits."""
    return estimates.top_merchants(Tables.in_folder(spark, input_dir).transactions)
