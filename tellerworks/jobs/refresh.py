"""End-to-end pipeline: inbox load, market ingestion, fraud rules and scoring, then dashboard publishing."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tellerworks.analysis import Analysis
from tellerworks.jobs import load, market, publish, risk
from tellerworks.jobs.ledger import attach_ledger
from tellerworks.operators.fraud import apply_rules
from tellerworks.operators.risk import decision_changes
from tellerworks.plans.reuse import run_concurrently, materialize
from tellerworks.schema import INBOX, MARKET_TABLES
from tellerworks.sources.store import Store
from tellerworks.sources.tables import Tables

PREVIOUS_DECISIONS = "loan_decisions_before_refresh"


def _compute_decisions(ledger: Tables, as_of: datetime) -> DataFrame:
    """Compute loan decisions only. No report reuses the monthly account aggregates, so all rules run in one pass."""
    analysis = Analysis(ledger, as_of)
    analysis.flags = apply_rules(ledger.transactions, ledger.accounts)
    return analysis.decisions


def run_refresh(
    spark: SparkSession, input_folder: str, output_folder: str, as_of: datetime
) -> DataFrame:
    """Run all stages on the store at `output_folder` and return how each customer's loan decision changed.

    The inbox, market data and any ledger tables missing from the store are read from `input_folder`.
    Each stage commits its output with a completion marker for `as_of`, so rerunning with the
    same `as_of` resumes after the last completed stage.
    """
    feed = Tables.checked(spark, input_folder, (INBOX, *MARKET_TABLES))
    store = Store(spark, output_folder)
    attach_ledger(store, input_folder)

    def run_load_stage() -> None:
        pre_load_snapshot = store.tables()
        run_concurrently(
            spark,
            lambda: store.replace(
                PREVIOUS_DECISIONS, _compute_decisions(pre_load_snapshot, as_of)
            ),
            lambda: load.load_inbox(store, feed.inbox, as_of),
        )

    def run_dashboard_stage() -> None:
        analysis = risk.load_stored_analysis(store, as_of)
        analysis.account_months = materialize(analysis.account_months)
        publish.publish(store, analysis, publish.DASHBOARD)

    stages: dict[str, Callable[[], object]] = {
        "load": run_load_stage,
        "market": lambda: market.ingest_market(store, feed, as_of),
        "risk": lambda: risk.decide_loans(store, store.tables(), as_of),
        "dashboard": run_dashboard_stage,
    }
    for name, run_stage in stages.items():
        completion_key = f"refresh stage {name}"
        if store.mark(completion_key) != as_of.isoformat():
            with store.commit():
                run_stage()
                store.set_mark(completion_key, as_of.isoformat())
    return decision_changes(store.read(PREVIOUS_DECISIONS), store.read(risk.DECISIONS))
