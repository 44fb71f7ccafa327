"""Build the flag table from rule hits for analyst review, and evaluate the rules against review verdicts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.functions.dates import timestamp_ntz_lit
from tellerworks.functions.labels import first_match
from tellerworks.plans.frames import with_null_safe_key

# Natural key that identifies a flag across runs, compared with null-safe equality.
FLAG_KEY = ("flag_type", "account_id", "transaction_id", "flag_month")
KEPT, NEW, WITHDRAWN = "KEPT", "NEW", "WITHDRAWN"


def create_flags(hits: DataFrame, as_of: datetime, run_number: int) -> DataFrame:
    """Convert hits to unreviewed flags with unique ids. Sorting within partitions keeps ids stable on task retry."""
    return hits.sortWithinPartitions(*FLAG_KEY).select(
        F.monotonically_increasing_id().alias("flag_id"),
        "*",
        timestamp_ntz_lit(as_of).alias("flagged_at"),
        F.lit(False).alias("is_reviewed"),
        F.lit(False).alias("is_confirmed_fraud"),
        F.lit(run_number).alias("run_number"),
    )


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the `verdict` of the latest closed review for each transaction."""
    closed = reviews.where(
        "transaction_id IS NOT NULL AND is_confirmed_fraud IS NOT NULL"
    )
    return closed.groupBy("transaction_id").agg(
        F.max_by("is_confirmed_fraud", "review_id").alias("verdict")
    )


def _with_verdicts(flags: DataFrame, reviews: DataFrame) -> DataFrame:
    # Monthly flags have a null transaction_id. Salt the join key so they don't all land in one partition.
    salted_key = F.expr(
        "struct(transaction_id, if(transaction_id IS NULL, xxhash64(account_id), 0) AS salt)"
    )
    verdicts = latest_verdicts(reviews).selectExpr(
        "struct(transaction_id, 0L AS salt) AS _key", "verdict"
    )
    return flags.withColumn("_key", salted_key).join(verdicts, "_key", "left")


def apply_verdicts(flags: DataFrame, reviews: DataFrame) -> DataFrame:
    """Update the review columns of flags whose transaction has a verdict."""
    review_updates = {
        "is_reviewed": F.expr("is_reviewed OR verdict IS NOT NULL"),
        "is_confirmed_fraud": F.coalesce("verdict", "is_confirmed_fraud"),
    }
    return (
        _with_verdicts(flags, reviews).withColumns(review_updates).select(flags.columns)
    )


def reconcile_flags(
    existing: DataFrame, hits: DataFrame, as_of: datetime, run_number: int
) -> DataFrame:
    """Reconcile existing flags with current hits, returning one row per flag from either side with its `action`.

    KEPT and WITHDRAWN flags retain their id, timestamp, run number and review columns. NEW flags have no id yet.
    Rule output columns, such as the description, come from the current hit unless the flag is WITHDRAWN.
    """
    old = with_null_safe_key(existing, FLAG_KEY).alias("was")
    new = with_null_safe_key(hits, FLAG_KEY).alias("now")
    is_withdrawn = F.isnull("now._key")
    return old.join(new, F.expr("was._key = now._key"), "full").select(
        "flag_id",
        *(
            F.expr(f"if(now._key IS NULL, was.{name}, now.{name}) AS {name}")
            for name in hits.columns
        ),
        F.coalesce("flagged_at", timestamp_ntz_lit(as_of)).alias("flagged_at"),
        F.expr("is_reviewed IS TRUE AS is_reviewed"),
        F.expr("is_confirmed_fraud IS TRUE AS is_confirmed_fraud"),
        F.coalesce("run_number", F.lit(run_number)).alias("run_number"),
        first_match(
            (is_withdrawn, WITHDRAWN), (F.isnull("was._key"), NEW), otherwise=KEPT
        ).alias("action"),
    )


def confirmed_fraud(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return transactions whose latest verdict confirms fraud."""
    return transactions.join(
        latest_verdicts(reviews).where("verdict"), "transaction_id", "left_semi"
    )


def rule_precision(
    flags: DataFrame, transactions: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each rule's precision over its reviewed flags and recall over all confirmed fraud."""
    fraud_count = confirmed_fraud(transactions, reviews).agg(F.count("*")).scalar()
    return (
        _with_verdicts(flags, reviews)
        .groupBy("flag_type")
        .agg(
            F.count("*").alias("flags"),
            F.count("verdict").alias("reviewed"),
            F.count_if("verdict").alias("confirmed"),
        )
        .withColumn("rule_precision", F.try_divide("confirmed", "reviewed"))
        .withColumn("rule_recall", F.try_divide("confirmed", fraud_count))
    )
