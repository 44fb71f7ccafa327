"""Main risk job: write the ledger, flag fraud, score customers and compute loan decisions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tellerworks.analysis import RISK_VIEWS, Analysis
from tellerworks.errors import MissingTableError
from tellerworks.jobs.flags import FLAGS, merge_flags
from tellerworks.jobs.journals import prepare_ledger_overwrite
from tellerworks.jobs.ledger import write_table
from tellerworks.plans.reuse import run_concurrently, map_concurrently
from tellerworks.schema import LEDGER_TABLES
from tellerworks.sources.store import Store, open_ledger
from tellerworks.sources.tables import Tables

SCORES = "credit_scores"
DECISIONS = "loan_decisions"
PROFILES = "customer_profiles"


def decide_loans(store: Store, ledger: Tables, as_of: datetime) -> None:
    """Recompute and save flags, scores and decisions. Existing flags that still apply keep their ids and verdicts."""
    analysis = Analysis(ledger, as_of)
    with store.commit():
        _, analysis.scores = run_concurrently(
            store.spark,
            lambda: merge_flags(store, ledger, as_of),
            lambda: store.replace(SCORES, analysis.scores),
        )
        analysis.flags = store.read(FLAGS)
        store.replace(DECISIONS, analysis.decisions)


def open_analysis(spark: SparkSession, folder: str, as_of: datetime) -> Analysis:
    """Return an `Analysis` of the current ledger in a store or input folder, reusing stored flags if present."""
    analysis = Analysis(open_ledger(spark, folder), as_of)
    store = Store(spark, folder)
    if FLAGS in store:
        analysis.flags = store.read(FLAGS)
    return analysis


def load_stored_analysis(store: Store, as_of: datetime) -> Analysis:
    """Return an `Analysis` of the stored ledger, populated with the results saved by `decide_loans`."""
    analysis = Analysis(store.tables(), as_of)
    analysis.flags, analysis.scores, analysis.decisions = (
        store.read(name) for name in (FLAGS, SCORES, DECISIONS)
    )
    return analysis


def run_risk(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    as_of: datetime,
    rebuild: bool = False,
) -> DataFrame:
    """Copy the ledger to a store, compute and return loan decisions, and register the credit and risk views.

    Overwrites the existing ledger and flags. If the stored ledger has been appended to, this requires
    `rebuild`; use `run_rescore` to recompute decisions without overwriting it.
    """
    ledger = Tables.checked(spark, input_folder, LEDGER_TABLES)
    store = Store(spark, output_folder)
    with store.commit():
        prepare_ledger_overwrite(store, rebuild)
        store.drop(FLAGS)
        map_concurrently(
            spark, lambda table: write_table(store, table, ledger[table]), LEDGER_TABLES
        )
        # The copy is partitioned by month, so scoring scans only recent partitions.
        decide_loans(store, store.tables(), as_of)
    return _open_views_and_get_decisions(store, as_of)


def run_rescore(spark: SparkSession, store_folder: str, as_of: datetime) -> DataFrame:
    """Recompute loan decisions without modifying the stored ledger, and register the credit and risk views."""
    store = Store(spark, store_folder)
    if missing := [table.name for table in LEDGER_TABLES if table.name not in store]:
        raise MissingTableError(
            f"The store at {store.root} holds no ledger to score: it lacks {', '.join(missing)}."
        )
    decide_loans(store, store.tables(), as_of)
    return _open_views_and_get_decisions(store, as_of)


def _open_views_and_get_decisions(store: Store, as_of: datetime) -> DataFrame:
    analysis = load_stored_analysis(store, as_of)
    analysis.register_views(RISK_VIEWS)
    return analysis.decisions


def store_profiles(store: Store, analysis: Analysis) -> DataFrame:
    """Overwrite the profiles table with one wide record per customer, and return the stored table."""
    with store.commit():
        return store.replace(PROFILES, analysis.profiles)
