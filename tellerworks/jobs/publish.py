"""Publish the analyst reports and dashboard datasets.

Each set is computed from a single ledger snapshot and atomically replaces the previous set. Row counts and
control totals are computed from the written files, so they reflect what consumers will read.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerworks.analysis import REPORT_VIEWS, Analysis
from tellerworks.functions.money import TOTAL_TYPE, total
from tellerworks.operators import cash_flow, dashboard, reports, savings
from tellerworks.plans.frames import union_all
from tellerworks.plans.reuse import checkpoint, map_concurrently, materialize
from tellerworks.sources.store import Store, open_ledger


class Dataset(NamedTuple):
    """A dataset's build function and the SQL expression summed to produce its control total."""

    build: Callable[[Analysis], DataFrame]
    control: str


def _parse_dollars_sql(column: str) -> str:
    return f"CAST(translate({column}, '$,', '') AS {TOTAL_TYPE})"


REPORTS = {
    "expense_ratio": Dataset(
        lambda a: reports.expense_ratio(a.customer_months, a.ledger.customers),
        "total_expenses",
    ),
    "overspend_months": Dataset(
        lambda a: cash_flow.overspend_months(a.customer_months, a.ledger.customers),
        "overspend_amount",
    ),
    "net_worth": Dataset(
        lambda a: reports.net_worth(a.ledger.customers, a.ledger.accounts),
        _parse_dollars_sql("net_worth"),
    ),
    "loan_delinquency": Dataset(lambda a: a.delinquency, "total_unpaid"),
    "category_growth": Dataset(
        lambda a: reports.category_growth(a.ledger.transactions, a.ledger.categories),
        _parse_dollars_sql("spent"),
    ),
}

DASHBOARD = {
    "top_credit_scores": Dataset(
        lambda a: dashboard.top_credit_scores(a.scores), "credit_score"
    ),
    "customer_cash_flow": Dataset(
        lambda a: cash_flow.customer_cash_flow(a.customer_months, a.ledger.customers),
        "income - expenses",
    ),
    "top_categories": Dataset(
        lambda a: dashboard.top_categories(a.ledger.transactions, a.ledger.categories),
        "total",
    ),
    "segment_counts": Dataset(
        lambda a: dashboard.customers_by(a.dashboard_segments, "segment"), "customers"
    ),
    "risk_level_counts": Dataset(
        lambda a: dashboard.customers_by(a.fraud_summary, "risk_level"), "customers"
    ),
    "savings_curves": Dataset(
        lambda a: savings.savings_curves(a.projection), "projected_balance"
    ),
    "grade_distribution": Dataset(
        lambda a: dashboard.grade_distribution(a.scores), "customers"
    ),
}


def publish(
    store: Store, analysis: Analysis, datasets: Mapping[str, Dataset]
) -> DataFrame:
    """Write each dataset to its own folder in one atomic commit. Returns their row counts and control totals."""
    with store.commit():
        map_concurrently(
            store.spark,
            lambda name: store.replace(name, datasets[name].build(analysis)),
            datasets,
        )
    return union_all(
        store.read(name).agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            total(F.expr(control_sql)).alias("control_total"),
        )
        for name, (_, control_sql) in datasets.items()
    )


def run_reports(
    spark: SparkSession, ledger_folder: str, output_folder: str, as_of: datetime
) -> DataFrame:
    """Publish the five analyst reports, each in its specified sort order."""
    analysis = Analysis(open_ledger(spark, ledger_folder), as_of)
    analysis.customer_months = checkpoint(analysis.customer_months)
    return publish(Store(spark, output_folder), analysis, REPORTS).withColumnRenamed(
        "dataset", "report"
    )


def run_dashboard(
    spark: SparkSession, ledger_folder: str, output_folder: str, as_of: datetime
) -> DataFrame:
    """Publish the seven dashboard datasets and register the trend, projection and segment views."""
    analysis = Analysis(open_ledger(spark, ledger_folder), as_of)
    analysis.scores, analysis.account_months = map_concurrently(
        spark, materialize, (analysis.scores, analysis.account_months)
    )
    analysis.register_views(REPORT_VIEWS)
    return publish(Store(spark, output_folder), analysis, DASHBOARD)
