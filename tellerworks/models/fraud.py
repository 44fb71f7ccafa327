"""Features and labels for predicting analysts' fraud verdicts. Reviews are used only for the label."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.functions.dates import timestamp_ntz_lit, time_bucket
from tellerworks.models.logistic import build_features
from tellerworks.models.splits import assign_split
from tellerworks.operators.flags import latest_verdicts
from tellerworks.plans.joins import lookup_join
from tellerworks.schema import CHANNELS, HOME_COUNTRY

# A timestamp of exactly midnight means that only the date is known.
HAS_TIME_OF_DAY = "txn_date > CAST(date(txn_date) AS timestamp_ntz)"

FEATURES = {
    "is_debit": "txn_type = 'DEBIT'",
    "is_abroad": f"merchant_country != '{HOME_COUNTRY}'",
    "is_at_night": f"hour(txn_date) < 5 AND {HAS_TIME_OF_DAY}",
    "was_stopped": "status IN ('FAILED', 'REVERSED')",
    "is_on_card": "account_type = 'CREDIT'",
    **{f"via_{channel.lower()}": f"channel = '{channel}'" for channel in CHANNELS},
    "size": "size",
    "above_usual_size": "greatest(size - usual_size, 0)",
    "below_usual_size": "greatest(usual_size - size, 0)",
    "account_traffic": "ln(least(postings, 1000))",
    "hour_above_usual_traffic": "greatest(ln(postings_that_hour / (1 + 2 * postings / hours_active)), 0)",
}


def fraud_examples(
    transactions: DataFrame,
    accounts: DataFrame,
    reviews: DataFrame,
    test_from: datetime,
) -> DataFrame:
    """Build one example per transaction from its attributes and its account's baseline amount and velocity."""
    df = transactions.withColumns(
        {
            "size": F.expr("log1p(abs(amount))"),
            "hour": time_bucket(F.col("txn_date"), timedelta(hours=1)),
        }
    )
    account_baselines = df.groupBy("account_id").agg(
        F.count("*").alias("postings"),
        F.expr("round(avg(size) FILTER (WHERE txn_type = 'DEBIT'), 6) AS usual_size"),
        F.expr("max(hour) - min(hour) + 24 AS hours_active"),
    )
    account_profiles = account_baselines.join(
        accounts.select("account_id", "account_type"), "account_id", "left"
    )
    hourly_counts = (
        df.groupBy("account_id", "hour")
        .agg(F.count("*").alias("postings_that_hour"))
        .where("postings_that_hour > 1")
    )

    labelled_df = df.join(
        latest_verdicts(reviews).withColumnRenamed("verdict", "label"),
        "transaction_id",
        "left",
    )
    for lookup_df, join_keys in (
        (account_profiles, ["account_id"]),
        (hourly_counts, ["account_id", "hour"]),
    ):
        labelled_df = lookup_join(
            labelled_df,
            lookup_df,
            join_keys,
            "left",
            spread_by="transaction_id",
            drawn_from=df,
        )
    split = assign_split(F.col("txn_date") < timestamp_ntz_lit(test_from))
    return labelled_df.select(
        "transaction_id", split, "label", build_features(FEATURES)
    )
