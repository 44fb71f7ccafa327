"""Derive a loan decision for every customer from fraud flags and credit scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.functions.labels import first_match
from tellerworks.operators.credit import FAIR_SCORE, GOOD_SCORE
from tellerworks.schema import SEVERITIES


def fraud_summary(customers: DataFrame, flags: DataFrame) -> DataFrame:
    """Compute each customer's flag counts and risk level. Flags below high severity never raise the risk above low."""
    count_conditions = {
        "total_flags": "true",
        **{f"{name.lower()}_flags": f"severity = '{name}'" for name in SEVERITIES},
    }
    per_customer = flags.groupBy("customer_id").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ),
        F.array_join(F.sort_array(F.collect_set("flag_type")), ",").alias("flag_types"),
    )
    risk_level = first_match(
        (F.expr("critical_flags > 0"), "CRITICAL RISK"),
        (F.expr("high_flags > 1"), "HIGH RISK"),
        (F.expr("high_flags > 0"), "MEDIUM RISK"),
        (F.expr("total_flags > 0"), "LOW RISK"),
        otherwise="CLEAN",
    )
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "full_name",
        *(F.zeroifnull(name).alias(name) for name in count_conditions),
        "flag_types",
        risk_level.alias("risk_level"),
    )


def loan_decisions(scores: DataFrame, summary: DataFrame) -> DataFrame:
    """Assign a loan decision to each customer. High or critical fraud risk takes precedence over the credit score."""
    risk = F.col("risk_level")
    score = F.col("credit_score")
    high_risk = risk == "HIGH RISK"
    poor_credit = score < FAIR_SCORE
    # The lending policy, strictest outcome first.
    decision = first_match(
        (risk == "CRITICAL RISK", "DECLINE — FREEZE ACCOUNT"),
        (high_risk & poor_credit, "DECLINE — HIGH RISK"),
        (high_risk, "MANUAL REVIEW REQUIRED"),
        (poor_credit, "DECLINE — POOR CREDIT"),
        (score < GOOD_SCORE, "CONDITIONAL APPROVAL"),
        otherwise="APPROVED",
    )
    return scores.join(summary.drop("full_name"), "customer_id").select(
        "customer_id",
        "full_name",
        "credit_score",
        "credit_grade",
        "composite_score",
        risk.alias("fraud_risk_level"),
        F.col("total_flags").alias("fraud_flags"),
        F.col("critical_flags").alias("critical_fraud_flags"),
        F.coalesce("flag_types", F.lit("None")).alias("fraud_flag_types"),
        decision.alias("loan_decision"),
    )


def decision_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each customer's score, risk and decision between two runs. A new customer counts as changed."""

    def select_with_suffix(decisions: DataFrame, suffix: str) -> DataFrame:
        return decisions.selectExpr(
            "customer_id",
            f"credit_score AS score_{suffix}",
            f"fraud_risk_level AS risk_{suffix}",
            f"loan_decision AS decision_{suffix}",
        )

    joined = select_with_suffix(after, "after").join(
        select_with_suffix(before, "before"), "customer_id", "left"
    )
    columns = (
        f"{field}_{suffix}"
        for field in ("score", "risk", "decision")
        for suffix in ("before", "after")
    )
    return joined.selectExpr(
        "customer_id",
        *columns,
        "decision_before IS DISTINCT FROM decision_after AS changed",
    )
