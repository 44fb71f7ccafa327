"""Features and labels for predicting churn among active customers. Features use only data from before a cutoff."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.models.logistic import build_features
from tellerworks.models.splits import SCORE
from tellerworks.operators.cash_flow import COMPLETED, account_owners
from tellerworks.operators.segments import CHURN_DAYS

LOOKBACK_DAYS = 2 * CHURN_DAYS

# Time windows for transaction counts, where `age` is the number of days before the cutoff.
_COUNT_CONDITIONS = {
    "ahead": "age <= 0",
    "last_period": f"age BETWEEN 1 AND {CHURN_DAYS}",
    "last_14_days": "age BETWEEN 1 AND 14",
    "last_30_days": "age BETWEEN 1 AND 30",
    "last_60_days": "age BETWEEN 1 AND 60",
    "behind": "age > 0",
}
_RECENCY_CONDITIONS = {
    "debit_age": "txn_type = 'DEBIT'",
    "credit_age": "txn_type = 'CREDIT'",
}

FEATURES = {
    "months_since_debit": f"coalesce(debit_age, {LOOKBACK_DAYS}) / 30",
    "months_since_credit": f"coalesce(credit_age, {LOOKBACK_DAYS}) / 30",
    "silence": "ln(least(debit_age, credit_age))",
    "fortnight_traffic": "log1p(least(last_14_days, 100))",
    "month_traffic": "log1p(least(last_30_days, 200))",
    "usual_traffic": "log1p(least(behind, 1200))",
    "month_against_usual": f"least({LOOKBACK_DAYS} / 30 * last_30_days / behind, 2)",
    "two_months_against_usual": f"least({LOOKBACK_DAYS} / 60 * last_60_days / behind, 2)",
}


def churn_examples(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    cutoffs: Mapping[str, date],
) -> DataFrame:
    """Build one example per split for each customer active in the 90 days before that split's cutoff.

    The label is true if the customer was inactive for the 90 days starting at the cutoff. SCORE rows are unlabelled
    because their outcome is not yet known.
    """
    split_ages_sql = ", ".join(
        f"'{split}', datediff(DATE '{cutoff}', date(txn_date))"
        for split, cutoff in cutoffs.items()
    )
    account_activity = (
        transactions.where(COMPLETED)
        .selectExpr(
            "account_id",
            "txn_type",
            f"stack({len(cutoffs)}, {split_ages_sql}) AS (split, age)",
        )
        .where(f"age BETWEEN {1 - CHURN_DAYS} AND {LOOKBACK_DAYS}")
        .groupBy("account_id", "split")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            ),
            *(
                F.expr(f"min(age) FILTER (WHERE age > 0 AND {condition}) AS {name}")
                for name, condition in _RECENCY_CONDITIONS.items()
            ),
        )
    )
    return (
        account_activity.join(account_owners(accounts), "account_id")
        .groupBy("customer_id", "split")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_CONDITIONS),
            *(F.min(name).alias(name) for name in _RECENCY_CONDITIONS),
        )
        .where("last_period > 0")
        .join(customers, "customer_id", "left_semi")
        .select(
            "customer_id",
            "split",
            F.expr(f"if(split = '{SCORE}', NULL, ahead = 0) AS label"),
            build_features(FEATURES),
        )
    )
