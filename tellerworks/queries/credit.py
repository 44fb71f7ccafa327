"""Credit scoring queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tellerworks.functions.dates import first_of_month
from tellerworks.operators import credit, lending
from tellerworks.queries.context import AS_OF, create_analysis
from tellerworks.sources.tables import Tables


def payment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account holder's loan payment history and payment score."""
    ledger = Tables.in_folder(spark, folder)
    return credit.payment_history(ledger.accounts, ledger.loan_payments)


def credit_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's credit card utilization and utilization score."""
    ledger = Tables.in_folder(spark, folder)
    return credit.credit_utilization(ledger.accounts, ledger.customers)


def account_age(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return each account holder's length of credit history and age score."""
    return credit.account_age(Tables.in_folder(spark, folder).accounts, as_of)


def credit_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account holder's account types and credit mix score."""
    return credit.credit_mix(Tables.in_folder(spark, folder).accounts)


def recent_activity(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each account holder's spending, income and activity score over the last 90 days."""
    ledger = Tables.in_folder(spark, folder)
    return credit.recent_activity(ledger.accounts, ledger.transactions, as_of)


def credit_scores(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each customer's five factor scores, credit score (300 to 850) and grade."""
    return create_analysis(spark, folder, as_of).scores


def credit_score_backfill(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill each customer's score for twelve month ends, through the month of `as_of`."""
    return credit.credit_score_history(
        Tables.in_folder(spark, folder), _score_dates(as_of)
    )


def credit_score_backtest(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure how well past month-end scores predicted late or missed instalments in the following 90 days."""
    matured_dates = [
        day
        for day in _score_dates(as_of)
        if (as_of.date() - day).days >= lending.OUTCOME_DAYS
    ]
    return lending.backtest_scores(Tables.in_folder(spark, folder), matured_dates)


def _score_dates(as_of: datetime) -> list[date]:
    return [first_of_month(as_of, month_offset) for month_offset in range(-10, 2)]


def grade_migration(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return month-over-month customer transitions between credit grades."""
    return lending.grade_migration(credit_score_backfill(spark, folder, as_of))


def arrears_aging(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return accounts in arrears with their overdue amount and days past due."""
    return lending.arrears_aging(Tables.in_folder(spark, folder).loan_payments, as_of)
