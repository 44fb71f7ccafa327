"""Unsupervised detection of transactions that are anomalous for their account.

Each transaction is scored on amount, hour, place and merchant by its negative log-likelihood (surprisal) given the
account's history. This makes scores comparable across accounts: a new merchant scores low on an account that rarely
repeats merchants, and high on one that always uses the same one. Debits and credits are profiled separately.
Accounts with little history fall back on bank-wide baselines. Failed and reversed transactions are included,
because the attempt itself is the signal.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerworks.models.fraud import HAS_TIME_OF_DAY
from tellerworks.operators.cash_flow import account_owners
from tellerworks.operators.timelines import History, Timeline
from tellerworks.plans.frames import union_all
from tellerworks.plans.joins import lookup_join
from tellerworks.plans.ordering import number_rows
from tellerworks.plans.reuse import checkpoint, materialize

TIME_OF_DAY_BUCKETS = 8

# SQL expression for each behavioural feature. Null values score zero.
BEHAVIOR_FEATURES = {
    "hour": f"if({HAS_TIME_OF_DAY}, hour(txn_date) * {TIME_OF_DAY_BUCKETS} div 24, NULL)",
    "place": "upper(trim(merchant_city) || ', ' || trim(ifnull(merchant_country, '')))",
    "merchant": "upper(trim(merchant_name))",
}

# Prior strength: the number of pseudo-observations with baseline variance added to each account and category.
_PRIOR_ROWS = 4
# Additive smoothing pseudocount for each of an account's places and merchants.
_SMOOTHING = 0.5
# Lower bound on the standard deviation of log amounts, even in fixed-price categories.
_MIN_STDDEV = 0.25

_OUTPUT_COLUMNS = ("transaction_id", "account_id", "txn_date", "amount", "txn_type")


def spending_anomalies(
    transactions: DataFrame, accounts: DataFrame, flags: DataFrame
) -> DataFrame:
    """Rank transactions on known accounts by descending anomaly score, excluding those already in `flags`."""
    features_df = transactions.selectExpr(
        *_OUTPUT_COLUMNS,
        "status",
        "log1p(abs(amount)) AS log_amount",
        "ifnull(string(category_id), 'none') AS category",
        *(f"{sql} AS {feature}" for feature, sql in BEHAVIOR_FEATURES.items()),
    )
    history = History(_with_global_baselines(features_df), drawn_from=transactions)
    scored_df = union_all(map(_with_anomaly_scores, history.timelines))
    with_owners_df = lookup_join(
        scored_df,
        account_owners(accounts),
        "account_id",
        spread_by="transaction_id",
        busy=history.busy_accounts,
    )

    score_columns = {
        reason: f"{reason}_surprise" for reason in ("amount", *BEHAVIOR_FEATURES)
    }
    reason_structs = ", ".join(
        f"struct({column} AS surprise, '{reason}' AS reason)"
        for reason, column in score_columns.items()
    )
    unflagged_df = with_owners_df.join(
        flags.select("transaction_id").dropna(), "transaction_id", "left_anti"
    ).selectExpr(
        *_OUTPUT_COLUMNS,
        "customer_id",
        *score_columns.values(),
        f"round({' + '.join(score_columns.values())}, 4) AS anomaly_score",
        f"greatest({reason_structs}).reason AS main_reason",
    )
    return number_rows(
        checkpoint(unflagged_df),
        [F.desc("anomaly_score"), "transaction_id"],
        "anomaly_rank",
    ).rows


def _with_global_baselines(df: DataFrame) -> DataFrame:
    """Add `size`, the log amount's z-score within its category, and `bank_share`, the hour's bank-wide frequency."""
    group_stats = materialize(
        df.groupBy("txn_type", "category", "hour").agg(
            F.expr("count(*) AS n"),
            F.expr("sum(log_amount) AS logs"),
            F.expr("sum(pow(log_amount, 2)) AS squares"),
        )
    )
    count = F.sum("n")
    mean = F.sum("logs") / count
    variance = F.greatest(F.sum("squares") / count - mean**2, F.lit(0))

    def shrink_to_global(statistic: Column) -> Column:
        return (
            count * statistic + _PRIOR_ROWS * group_stats.agg(statistic).scalar()
        ) / (count + _PRIOR_ROWS)

    category_baselines = group_stats.groupBy("txn_type", "category").agg(
        shrink_to_global(mean).alias("norm"),
        F.greatest(F.sqrt(shrink_to_global(variance)), F.lit(_MIN_STDDEV)).alias(
            "spread"
        ),
    )
    share = count / F.sum(count).over(Window.partitionBy("txn_type"))
    hour_shares = (
        group_stats.dropna(subset="hour")
        .groupBy("txn_type", "hour")
        .agg(share.alias("bank_share"))
    )
    return (
        lookup_join(
            df, category_baselines, ["txn_type", "category"], spread_by="transaction_id"
        )
        .join(F.broadcast(hour_shares), ["txn_type", "hour"], "left")
        .selectExpr(
            *_OUTPUT_COLUMNS,
            "status",
            *BEHAVIOR_FEATURES,
            "bank_share",
            "(log_amount - norm) / spread AS size",
        )
    )


def _with_anomaly_scores(timeline: Timeline) -> DataFrame:
    scores = {"amount": _amount_anomaly_score(timeline)}
    value_counts = {
        feature: timeline.totals(F.count(feature), per=["txn_type", feature])[0]
        for feature in BEHAVIOR_FEATURES
    }
    timeline = timeline.where()
    aggregates = [
        agg
        for feature in BEHAVIOR_FEATURES
        for agg in (
            F.count(feature),
            F.sum(F.try_divide(F.lit(1), value_counts[feature])),
        )
    ]
    totals = timeline.totals(*aggregates, per=["txn_type"])
    for (feature, value_count), non_null_count, distinct_count in zip(
        value_counts.items(), totals[::2], totals[1::2], strict=True
    ):
        scores[feature] = F.when(
            F.isnotnull(feature),
            -F.ln(
                _relative_likelihood(
                    feature, value_count, non_null_count, distinct_count
                )
            ),
        )
    rounded_scores = (
        F.round(F.greatest(score, F.lit(0)), 4).alias(f"{name}_surprise")
        for name, score in scores.items()
    )
    return timeline.rows.select(*_OUTPUT_COLUMNS, *rounded_scores)


def _relative_likelihood(
    feature: str, value_count: Column, non_null_count: Column, distinct_count: Column
) -> Column:
    """Return a value's smoothed frequency among an account's non-null values, relative to a uniform distribution.

    Hours are smoothed toward the bank-wide distribution. For places and merchants, the uniform distribution is over
    the account's own `distinct_count` values.
    """
    if feature == "hour":
        return (
            TIME_OF_DAY_BUCKETS
            * (value_count - 1 + distinct_count * F.col("bank_share"))
            / (non_null_count - 1 + distinct_count)
        )
    return (
        distinct_count
        * (value_count + _SMOOTHING)
        / (non_null_count + distinct_count * _SMOOTHING)
    )


def _amount_anomaly_score(timeline: Timeline) -> Column:
    """Score how far `size` exceeds the account's leave-one-out mean, using Student's t to allow for small samples."""
    size = F.col("size")
    count, size_sum, sum_of_squares = timeline.totals(
        F.count("*"), F.sum(size), F.sum(size**2), per=["txn_type"]
    )
    # Replace the current row with a pseudo-observation at the bank-wide mean size, which is zero.
    expected = (size_sum - size) / count
    sum_squared_deviations = (
        sum_of_squares - size**2 - count * expected**2 + _PRIOR_ROWS
    )
    squared_residual = (size - expected) ** 2 * count / (count + 1)
    return F.when(
        size > expected,
        (count - 1 + _PRIOR_ROWS)
        / 2
        * F.log1p(squared_residual / sum_squared_deviations),
    )
