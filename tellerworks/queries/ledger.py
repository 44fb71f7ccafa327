"""Queries that validate, load and migrate the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerworks.jobs import ledger
from tellerworks.jobs.load import load_inbox, run_load, with_record_ids
from tellerworks.jobs.migrate import run_migration
from tellerworks.operators import constraints
from tellerworks.operators.market.trades import trade_categories
from tellerworks.queries.context import AS_OF, create_store
from tellerworks.schema import (
    ACCOUNTS,
    CATEGORIES,
    CUSTOMERS,
    INBOX,
    LEDGER_TABLES,
    TRANSACTIONS,
)
from tellerworks.session import new_scratch_path
from tellerworks.sources.tables import Tables, table_path


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved value and its origin for each inbox record and each column with a default."""
    return constraints.inbox_defaults(Tables.in_folder(spark, data_dir).inbox, AS_OF)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find not-null, type and allowed-value violations in the inbox."""
    return constraints.inbox_violations(Tables.in_folder(spark, data_dir).inbox)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary and unique keys in the legacy export."""
    return constraints.find_duplicate_keys(
        Tables.in_folder(spark, data_dir).legacy_rows
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that violate a foreign key constraint."""
    return constraints.find_foreign_key_violations(Tables.in_folder(spark, data_dir))


def ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox and return each record's outcome, with its new ID if it was inserted."""
    return run_load(
        spark,
        table_path(data_dir, INBOX),
        create_store(spark, data_dir, LEDGER_TABLES).root,
        AS_OF,
    )


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid inbox transactions to the ledger and return the inserted rows."""
    store = create_store(spark, data_dir, (ACCOUNTS, CATEGORIES, TRANSACTIONS))
    load_inbox(
        store, Tables.in_folder(spark, data_dir).inbox, AS_OF, only=[TRANSACTIONS]
    )
    return with_record_ids(store, TRANSACTIONS)


def insert_or_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid inbox customers, skipping duplicate emails, and return the customer table."""
    store = create_store(spark, data_dir, [CUSTOMERS])
    load_inbox(store, Tables.in_folder(spark, data_dir).inbox, AS_OF, only=[CUSTOMERS])
    return with_record_ids(store, CUSTOMERS, "left").select(
        *CUSTOMERS.columns, "record_id"
    )


def ensure_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create any missing trade and inbox categories and return the category table."""
    store = create_store(spark, data_dir, [CATEGORIES])
    max_existing_id = ledger.get_last_id(store, CATEGORIES)
    with store.commit():
        ledger.ensure_categories(store, trade_categories())
        load_inbox(
            store, Tables.in_folder(spark, data_dir).inbox, AS_OF, only=[CATEGORIES]
        )
    return store.read(CATEGORIES.name).withColumn(
        "created", F.col(CATEGORIES.key) > max_existing_id
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ledger table's row count before and after loading the inbox."""
    store = create_store(spark, data_dir, LEDGER_TABLES)
    tables_before = store.tables()
    load_inbox(store, Tables.in_folder(spark, data_dir).inbox, AS_OF)
    return ledger.compare_table_counts(tables_before, store.tables())


def migrate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy export and return the outcome of each line."""
    return run_migration(spark, data_dir, new_scratch_path(spark, "migration"))
