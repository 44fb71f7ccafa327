"""Dashboard queries. A `cohort` is any DataFrame with a `customer_id` column."""

from pyspark.sql import DataFrame, SparkSession

from tellerworks.analysis import VIEWS
from tellerworks.jobs.publish import run_dashboard
from tellerworks.operators import cash_flow, dashboard, lending, savings
from tellerworks.plans.reuse import checkpoint
from tellerworks.queries.context import AS_OF, create_analysis
from tellerworks.session import new_scratch_path
from tellerworks.sources.tables import Tables


def top_credit_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by credit score, with their factor scores."""
    return dashboard.top_credit_scores(create_analysis(spark, folder).scores)


def customer_cash_flow(
    spark: SparkSession, folder: str, cohort: DataFrame | None = None
) -> DataFrame:
    """Return monthly income and expenses per customer, optionally filtered to a cohort."""
    analysis = create_analysis(spark, folder)
    return cash_flow.customer_cash_flow(
        analysis.customer_months, analysis.ledger.customers, cohort
    )


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top eight expense categories by spending."""
    ledger = Tables.in_folder(spark, folder)
    return dashboard.top_categories(ledger.transactions, ledger.categories)


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers by segment."""
    return dashboard.customers_by(
        create_analysis(spark, folder).dashboard_segments, "segment"
    )


def risk_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers by fraud risk level."""
    return dashboard.customers_by(
        create_analysis(spark, folder).fraud_summary, "risk_level"
    )


def savings_curves(
    spark: SparkSession, folder: str, cohort: DataFrame | None = None
) -> DataFrame:
    """Return a twelve-month savings curve per saver, optionally filtered to a cohort."""
    return savings.savings_curves(create_analysis(spark, folder).projection, cohort)


def grade_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer count, mean score and share of customers for each credit grade."""
    return dashboard.grade_distribution(create_analysis(spark, folder).scores)


def portfolio_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the portfolio KPIs for the overview page."""
    analysis = create_analysis(spark, folder)
    ledger = analysis.ledger
    return dashboard.portfolio_kpis(
        ledger.accounts, ledger.transactions, analysis.scores, analysis.fraud_summary
    )


def score_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of credit scores."""
    return dashboard.score_bands(create_analysis(spark, folder).scores)


def loan_health(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate loan instalments by status."""
    return dashboard.loan_health(Tables.in_folder(spark, folder).loan_payments)


def factor_profile(
    spark: SparkSession, folder: str, cohort: DataFrame | None = None
) -> DataFrame:
    """Return each customer's five factor scores in long format, optionally filtered to a cohort."""
    return dashboard.factor_profile(create_analysis(spark, folder).scores, cohort)


def top_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top six customers by assets."""
    ledger = Tables.in_folder(spark, folder)
    return dashboard.top_assets(ledger.customers, ledger.accounts)


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the eleven SQL views and return the row count and distinct customer count of each."""
    create_analysis(spark, folder).register_views()
    count_sql = "SELECT '{0}' AS view_name, count(*) AS row_count, count(DISTINCT customer_id) AS customers FROM {0}"
    return spark.sql(
        " UNION ALL ".join(count_sql.format(view_name) for view_name in VIEWS)
    )


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the seven dashboard datasets and return their row counts and control totals."""
    return run_dashboard(spark, folder, new_scratch_path(spark, "dashboard"), AS_OF)


def decision_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the score shortfall and weakest factor for each customer not approved outright."""
    analysis = create_analysis(spark, folder)
    analysis.scores = checkpoint(analysis.scores)
    return lending.decision_reasons(analysis.scores, analysis.decisions)
