"""Lending analytics: decision reasons, credit grade migration, score backtesting and arrears aging."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerworks.functions.dates import date_list_sql
from tellerworks.functions.labels import map_by_thresholds, first_match
from tellerworks.functions.money import percent, total
from tellerworks.operators.cash_flow import account_owners
from tellerworks.operators.credit import (
    FACTORS,
    GOOD_SCORE,
    HIGHEST_SCORE,
    LOWEST_SCORE,
    credit_score_history,
    grade,
)
from tellerworks.operators.reports import PROBLEM_PAYMENT
from tellerworks.sources.tables import Tables

OUTCOME_DAYS = 90

# Arrears buckets as (minimum days past due, label).
ARREARS_BUCKETS = ((90, "90+"), (60, "60-89"), (30, "30-59"), (1, "1-29"))


def decision_reasons(scores: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the decision reason (FRAUD, CREDIT or BOTH) for each customer not approved outright.

    When credit is a reason, include the score shortfall and the factor that lost the most points. Ties go to the
    factor with the higher weight.
    """
    factor_losses = (
        F.struct(
            ((100 - F.col(factor.column)) * factor.weight).alias("lost"),
            F.lit(-index).alias("precedence"),
            F.lit(factor.label).alias("label"),
        )
        for index, factor in enumerate(FACTORS)
    )
    weakest_factors = scores.select(
        "customer_id", F.greatest(*factor_losses).alias("weakest")
    )
    is_low_score = F.col("credit_score") < GOOD_SCORE
    is_high_risk = F.col("fraud_risk_level").isin("CRITICAL RISK", "HIGH RISK")
    points_lost = F.expr(
        f"CAST(weakest.lost * {HIGHEST_SCORE - LOWEST_SCORE} * 0.0001 AS decimal(6,3))"
    )
    return (
        decisions.where("loan_decision != 'APPROVED'")
        .join(weakest_factors, "customer_id")
        .select(
            "customer_id",
            "loan_decision",
            first_match(
                (is_low_score & is_high_risk, "BOTH"),
                (is_low_score, "CREDIT"),
                otherwise="FRAUD",
            ).alias("decided_by"),
            "fraud_risk_level",
            "credit_score",
            F.greatest(GOOD_SCORE - F.col("credit_score"), F.lit(0)).alias(
                "points_short"
            ),
            F.when(is_low_score, F.col("weakest.label")).alias("weakest_factor"),
            F.when(is_low_score, points_lost).alias("points_lost"),
        )
    )


def grade_migration(history: DataFrame) -> DataFrame:
    """Count customers by score date, previous grade and current grade, given `credit_score_history` output."""
    transitions = (
        history.where("score_change IS NOT NULL")
        .groupBy(
            "score_date",
            grade(F.expr("credit_score - score_change")).alias("from_grade"),
            F.col("credit_grade").alias("to_grade"),
        )
        .agg(F.count("*").alias("customers"))
    )
    from_grade_total = F.sum("customers").over(
        Window.partitionBy("score_date", "from_grade")
    )
    return transitions.withColumn(
        "pct_of_from_grade",
        percent(F.col("customers"), from_grade_total, 1).cast("decimal(4,1)"),
    )


def backtest_scores(
    ledger: Tables, score_dates: Sequence[date], outcome_days: int = OUTCOME_DAYS
) -> DataFrame:
    """Count the borrowers who paid late or underpaid within `outcome_days`, by score date and grade.

    A borrower is a customer with a PAID, OVERDUE or PARTIAL instalment due in that window. `score_auc` is the
    probability that a good borrower outscored a bad one on that date, with ties counting as half. It is computed
    from the score histogram to avoid a pairwise join.
    """
    is_bad = F.bool_or("is_bad").alias("is_bad")
    outcomes = (
        ledger.loan_payments.where("status IN ('PAID', 'OVERDUE', 'PARTIAL')")
        .withColumn("is_bad", F.expr(f"({PROBLEM_PAYMENT}) IS TRUE"))
        .withColumn(
            "score_date", F.expr(f"explode(array({date_list_sql(score_dates)}))")
        )
        .where(F.datediff("due_date", "score_date").between(0, outcome_days - 1))
        .groupBy("account_id", "score_date")
        .agg(is_bad)
        .join(account_owners(ledger.accounts), "account_id")
        .groupBy("customer_id", "score_date")
        .agg(is_bad)
    )
    histogram = (
        credit_score_history(ledger, score_dates)
        .join(outcomes, ["customer_id", "score_date"])
        .groupBy("score_date", "credit_grade", "credit_score")
        .agg(
            F.count_if(~F.col("is_bad")).alias("good"),
            F.count_if("is_bad").alias("bad"),
        )
    )
    date_window = Window.partitionBy("score_date")
    outscored_bad_count = (
        F.sum("bad").over(date_window.orderBy("credit_score")) - F.col("bad") / 2
    )
    grade_totals = (
        histogram.withColumn("wins", F.col("good") * outscored_bad_count)
        .groupBy("score_date", "credit_grade")
        .agg(*(F.sum(name).alias(name) for name in ("good", "bad", "wins")))
    )
    pair_count = F.sum("good").over(date_window).cast("double") * F.sum("bad").over(
        date_window
    )
    return grade_totals.select(
        "score_date",
        "credit_grade",
        F.expr("good + bad AS borrowers"),
        F.expr("bad AS bad_borrowers"),
        F.expr("bad / (good + bad) AS bad_rate"),
        F.try_divide(F.sum("wins").over(date_window), pair_count).alias("score_auc"),
    )


def arrears_aging(loan_payments: DataFrame, as_of: datetime) -> DataFrame:
    """Return the amount owed, days past due and aging bucket for each account in arrears.

    Only instalments due before the `as_of` date count. Those marked PAID are excluded, and a null `amount_paid` is
    treated as zero.
    """
    as_of_sql = f"DATE '{as_of.date()}'"
    overdue = loan_payments.withColumn(
        "owed", F.expr("amount_due - zeroifnull(amount_paid)")
    ).where(f"due_date < {as_of_sql} AND status IS DISTINCT FROM 'PAID' AND owed > 0")
    account_arrears = overdue.groupBy("account_id").agg(
        F.count("*").alias("instalments"),
        total("owed").alias("arrears"),
        F.expr(f"datediff({as_of_sql}, min(due_date)) AS days_past_due"),
    )
    return account_arrears.withColumn(
        "bucket",
        map_by_thresholds(F.col("days_past_due"), ARREARS_BUCKETS, otherwise=None),
    )
