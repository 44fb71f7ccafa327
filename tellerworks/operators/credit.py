"""Five-factor credit scoring.

Each factor maps per-customer measures to a score using threshold bands. The factor functions return one
factor with its supporting measures; `credit_scores` computes all measures in a single pass over the accounts.
Instalments and transactions are aggregated per account before they are joined. Inactive customers and
accounts are included.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerworks.functions.dates import date_list_sql, timestamp_ntz_lit
from tellerworks.functions.labels import (
    map_by_thresholds,
    first_match,
    concat_distinct_labels,
)
from tellerworks.functions.money import TOTAL_TYPE, percent, percent_at_most, ratio
from tellerworks.operators.cash_flow import COMPLETED, flow_totals, flow_rollup_totals
from tellerworks.plans.sizes import repartition_across_cores
from tellerworks.schema import ACCOUNT_TYPES
from tellerworks.sources.tables import Tables


class Factor(NamedTuple):
    """A factor's column, chart label, percentage weight, and default score for customers without accounts."""

    column: str
    label: str
    weight: int
    default: int


# Scorecard configuration.
FACTORS = (
    Factor("payment_score", "Payment history", 35, 80),
    Factor("utilization_score", "Utilization", 30, 80),
    Factor("age_score", "Account age", 15, 50),
    Factor("mix_score", "Credit mix", 10, 60),
    Factor("activity_score", "Activity", 10, 60),
)
STATUS_PENALTIES = (("OVERDUE", 25), ("PARTIAL", 10))
DAYS_LATE_PENALTY_BANDS = ((60, 30), (30, 15), (1, 5))
UTILIZATION_SCORE_BANDS = ((10, 100), (30, 85), (50, 65), (70, 45))
ACCOUNT_AGE_SCORE_BANDS = ((7, 100), (5, 85), (3, 70), (1, 50))
CREDIT_MIX_SCORE_BANDS = ((4, 100), (3, 80), (2, 60))
SPENDING_SCORE_BANDS = ((60, 100), (80, 85), (100, 65))
ACTIVITY_DAYS = 90
LOWEST_SCORE = 300
FAIR_SCORE = 580
GOOD_SCORE = 670
EXCELLENT_SCORE = 750
HIGHEST_SCORE = 850
GRADES = ((EXCELLENT_SCORE, "EXCELLENT"), (GOOD_SCORE, "GOOD"), (FAIR_SCORE, "FAIR"))

_SECONDS_PER_YEAR = int(timedelta(days=365.25).total_seconds())
_PAYMENT_COUNT_CONDITIONS = {
    "total_payments": "true",
    "on_time_payments": "status = 'PAID'",
    "missed_payments": "status = 'OVERDUE'",
    "partial_payments": "status = 'PARTIAL'",
    "late_payments": "days_late > 0",
}


def _penalty() -> Column:
    status = F.col("status")
    status_penalty = first_match(
        *((status == name, points) for name, points in STATUS_PENALTIES), otherwise=0
    )
    return F.sum(
        status_penalty
        + map_by_thresholds(F.col("days_late"), DAYS_LATE_PENALTY_BANDS, otherwise=0)
    ).alias("penalty")


def _payment_score() -> Column:
    return F.expr(
        "CAST(greatest(0, 100 - zeroifnull(sum(penalty))) AS int) AS payment_score"
    )


def payment_history(accounts: DataFrame, loan_payments: DataFrame) -> DataFrame:
    """Score each account holder's instalments as 100 minus the sum of status and lateness penalties.

    Every PAID instalment counts as on time, even if it also counts as late.
    """
    per_account = loan_payments.groupBy("account_id").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _PAYMENT_COUNT_CONDITIONS.items()
        ),
        F.max("days_late").alias("max_days_late"),
        _penalty(),
    )
    return (
        accounts.join(per_account, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            *(
                F.expr(f"zeroifnull(sum({name})) AS {name}")
                for name in _PAYMENT_COUNT_CONDITIONS
            ),
            F.max("max_days_late").alias("max_days_late"),
            _payment_score(),
        )
    )


def _card_aggregates() -> list[Column]:
    return [
        F.expr(
            f"CAST(sum(if(account_type = 'CREDIT', abs(balance), 0)) AS {TOTAL_TYPE}) AS total_credit_used"
        ),
        F.expr("count_if(account_type = 'CREDIT') AS cards"),
        F.expr("bool_and(account_type = 'CREDIT') AS only_cards"),
    ]


def _total_credit_limit() -> Column:
    # A null limit stays null only if all of the customer's accounts are cards; otherwise it becomes 0.
    return F.expr(
        f"CAST(coalesce(cards * credit_limit, if(only_cards, NULL, 0)) AS {TOTAL_TYPE})"
    )


def _utilization_score() -> Column:
    used = F.col("total_credit_used")
    limit = F.col("total_credit_limit")
    bands = (
        (percent_at_most(used, limit, pct), score)
        for pct, score in UTILIZATION_SCORE_BANDS
    )
    return first_match((limit == 0, 80), *bands, otherwise=20)


def credit_utilization(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Score each customer's credit card utilization. The credit limit counts once per card.

    Positive card balances also count as used credit. A total limit of zero gets a neutral score of 80.
    """
    used = F.col("total_credit_used")
    limit = F.col("total_credit_limit")
    return (
        accounts.groupBy("customer_id")
        .agg(*_card_aggregates())
        .join(customers.select("customer_id", "credit_limit"), "customer_id")
        .withColumn("total_credit_limit", _total_credit_limit())
        .select(
            "customer_id",
            used,
            limit,
            F.when(limit == 0, 0)
            .otherwise(percent(used, limit, 2))
            .alias("utilization_pct"),
            _utilization_score().alias("utilization_score"),
        )
    )


def _account_age_seconds(as_of: Column) -> Column:
    return (as_of - F.col("oldest_account").cast("timestamp_ntz")).cast("bigint")


def _age_score(as_of: Column) -> Column:
    thresholds = (
        (years * _SECONDS_PER_YEAR, score) for years, score in ACCOUNT_AGE_SCORE_BANDS
    )
    return map_by_thresholds(_account_age_seconds(as_of), thresholds, otherwise=25)


def account_age(accounts: DataFrame, as_of: datetime) -> DataFrame:
    """Score each account holder on the unrounded age of their oldest account."""
    years = ratio(
        _account_age_seconds(timestamp_ntz_lit(as_of)), F.lit(_SECONDS_PER_YEAR), 1
    )
    return (
        accounts.groupBy("customer_id")
        .agg(
            F.min("opened_date").alias("oldest_account"),
            F.max("opened_date").alias("newest_account"),
            F.count("*").alias("total_accounts"),
        )
        .select(
            "customer_id",
            "oldest_account",
            "newest_account",
            years.cast("decimal(6,1)").alias("years_oldest"),
            "total_accounts",
            _age_score(timestamp_ntz_lit(as_of)).alias("age_score"),
        )
    )


def _account_types_count() -> Column:
    count_sql = " + ".join(
        f"int(bool_or(account_type = '{name}'))" for name in ACCOUNT_TYPES
    )
    return F.expr(f"{count_sql} AS account_types_count")


def _mix_score() -> Column:
    return map_by_thresholds(
        F.col("account_types_count"), CREDIT_MIX_SCORE_BANDS, otherwise=40
    )


def credit_mix(accounts: DataFrame) -> DataFrame:
    """Score each account holder on their number of distinct account types."""
    return (
        accounts.groupBy("customer_id")
        .agg(
            _account_types_count(),
            concat_distinct_labels("account_type", ACCOUNT_TYPES).alias(
                "account_types"
            ),
        )
        .withColumn("mix_score", _mix_score())
    )


def _filter_completed_since(transactions: DataFrame, start_date: date) -> DataFrame:
    return transactions.where(COMPLETED).where(
        F.col("txn_date") >= timestamp_ntz_lit(datetime.combine(start_date, time.min))
    )


def _recent_transactions(ledger: Tables, as_of_date: date) -> DataFrame:
    start_date = as_of_date - timedelta(days=ACTIVITY_DAYS)
    return _filter_completed_since(ledger.transactions_covering(start_date), start_date)


def _activity_score() -> Column:
    expenses = F.col("expenses")
    income = F.col("income")
    bands = (
        (percent_at_most(expenses, income, pct), score)
        for pct, score in SPENDING_SCORE_BANDS
    )
    return first_match(
        (F.expr("txn_count = 0"), 50), (income == 0, 40), *bands, otherwise=40
    )


def recent_activity(
    accounts: DataFrame,
    transactions: DataFrame,
    as_of: datetime,
    days: int = ACTIVITY_DAYS,
) -> DataFrame:
    """Score each account holder's expense-to-income ratio since midnight `days` days ago, including future dates."""
    per_account = (
        _filter_completed_since(transactions, as_of.date() - timedelta(days=days))
        .groupBy("account_id")
        .agg(*flow_totals())
    )
    return (
        accounts.join(per_account, "account_id", "left")
        .groupBy("customer_id")
        .agg(*flow_rollup_totals())
        .select(
            "customer_id",
            F.col("txn_count").alias(f"txns_last_{days}_days"),
            F.col("expenses").alias(f"total_debits_{days}d"),
            F.col("income").alias(f"total_credits_{days}d"),
            _activity_score().alias("activity_score"),
        )
    )


def grade(score: Column) -> Column:
    """Map a credit score to its grade."""
    return map_by_thresholds(score, GRADES, otherwise="POOR")


def _scores(
    customers: DataFrame,
    accounts: DataFrame,
    loan_payments: DataFrame,
    recent_txns: DataFrame,
    as_of: Column,
    per: Sequence[str] = (),
) -> DataFrame:
    """Score every row of `customers`. `per` lists extra grouping and join keys present in all four inputs."""
    account_keys = ["account_id", *per]
    customer_keys = ["customer_id", *per]
    measures = (
        accounts.join(
            loan_payments.groupBy(account_keys).agg(_penalty()), account_keys, "left"
        )
        .join(
            recent_txns.groupBy(account_keys).agg(*flow_totals()), account_keys, "left"
        )
        .groupBy(customer_keys)
        .agg(
            _payment_score(),
            *_card_aggregates(),
            F.min("opened_date").alias("oldest_account"),
            _account_types_count(),
            *flow_rollup_totals(),
        )
    )
    scores = (
        F.col("payment_score"),
        _utilization_score(),
        _age_score(as_of),
        _mix_score(),
        _activity_score(),
    )
    has_account = F.isnotnull("cards")
    factor_columns = (
        F.when(has_account, score).otherwise(factor.default).alias(factor.column)
        for factor, score in zip(FACTORS, scores, strict=True)
    )
    weighted_sum = reduce(
        add, (F.col(factor.column) * factor.weight for factor in FACTORS)
    )
    points = F.round(F.col("composite_score") * (HIGHEST_SCORE - LOWEST_SCORE) / 100)
    return (
        customers.join(measures, customer_keys, "left")
        .withColumn("total_credit_limit", _total_credit_limit())
        .select(*customer_keys, "full_name", "email", *factor_columns)
        .withColumn(
            "composite_score",
            (weighted_sum.cast("decimal(5,0)") / 100).cast("decimal(5,2)"),
        )
        .withColumn("credit_score", points.cast("int") + LOWEST_SCORE)
        .withColumn("credit_grade", grade(F.col("credit_score")))
    )


def credit_scores(ledger: Tables, as_of: datetime) -> DataFrame:
    """Compute each customer's five factor scores, weighted composite, credit score (300 to 850) and grade."""
    recent_txns = _recent_transactions(ledger, as_of.date())
    return _scores(
        ledger.customers,
        ledger.accounts,
        ledger.loan_payments,
        recent_txns,
        timestamp_ntz_lit(as_of),
    )


def credit_score_history(ledger: Tables, score_dates: Sequence[date]) -> DataFrame:
    """Compute each customer's score at the start of each score date, and the change from the previous one.

    Each score uses only accounts opened, instalments due and transactions made before its date; balances and
    statuses use their current stored values. All dates are scored in one pass over each table.
    """
    dates = F.expr(f"explode(array({date_list_sql(score_dates)}))")

    def explode_by_date(df: DataFrame, condition: str) -> DataFrame:
        return (
            repartition_across_cores(df)
            .withColumn("score_date", dates)
            .where(condition)
        )

    scores = _scores(
        explode_by_date(ledger.customers, "true"),
        explode_by_date(
            ledger.accounts, "opened_date IS NULL OR opened_date < score_date"
        ),
        explode_by_date(ledger.loan_payments, "due_date < score_date"),
        explode_by_date(
            _recent_transactions(ledger, min(score_dates)).withColumn(
                "day", F.to_date("txn_date")
            ),
            f"datediff(score_date, day) BETWEEN 1 AND {ACTIVITY_DAYS}",
        ),
        F.col("score_date").cast("timestamp_ntz"),
        per=["score_date"],
    )
    previous_score = F.lag("credit_score").over(
        Window.partitionBy("customer_id").orderBy("score_date")
    )
    change = (F.col("credit_score") - previous_score).alias("score_change")
    return scores.select(
        "customer_id", "score_date", "credit_score", "credit_grade", change
    )
