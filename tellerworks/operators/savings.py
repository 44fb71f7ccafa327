"""Compound-interest projections for savings accounts."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.functions.money import (
    TOTAL_TYPE,
    fraction_limbs,
    multiply_by_fraction,
    total,
)
from tellerworks.operators.cash_flow import filter_by_cohort
from tellerworks.plans.joins import lookup_join

ANNUAL_RATE_PCT = 3.5
MONTHS = 12


def savings_projection(
    accounts: DataFrame,
    customers: DataFrame,
    annual_rate_pct: float = ANNUAL_RATE_PCT,
    months: int = MONTHS,
) -> DataFrame:
    """Project monthly balances with compound interest for each active savings account with a positive balance.

    Every month is computed exactly from the principal and rounded once, so rounding errors do not accumulate.
    """
    rate = Decimal(str(annual_rate_pct))
    growth_factors = fraction_limbs(
        [(1 + Fraction(rate) / 1200) ** month for month in range(1, months + 1)]
    )
    month_number = F.col("month_number")
    factor_limbs = [
        F.element_at(
            F.expr(
                "array({})".format(", ".join(f"{limb}L" for limb in limbs_by_month))
            ),
            month_number,
        )
        for limbs_by_month in zip(*growth_factors, strict=True)
    ]
    funded_accounts = accounts.where(
        "account_type = 'SAVINGS' AND is_active AND balance > 0"
    )
    return (
        lookup_join(
            funded_accounts,
            customers.select("customer_id", "full_name"),
            "customer_id",
            spread_by="account_id",
        )
        .select(
            "account_id",
            "customer_id",
            "full_name",
            "account_number",
            F.col("balance").alias("principal"),
            F.lit(rate).cast("decimal(4,2)").alias("annual_rate_pct"),
            F.explode(F.sequence(F.lit(1), F.lit(months))).alias("month_number"),
        )
        .withColumn(
            "projected_balance", multiply_by_fraction(F.col("principal"), factor_limbs)
        )
        .withColumn(
            "interest_earned",
            F.expr(f"CAST(projected_balance - principal AS {TOTAL_TYPE})"),
        )
    )


def savings_curves(projection: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """Sum the account projections per customer and month, optionally filtered to `cohort`."""
    return (
        filter_by_cohort(projection, cohort)
        .groupBy("customer_id", "full_name", "month_number")
        .agg(
            F.count("*").alias("accounts"),
            total("projected_balance").alias("projected_balance"),
            total("interest_earned").alias("interest_earned"),
        )
    )
