"""Migrate a loosely typed ledger export into five strictly typed tables.

Parent tables are validated first, so rejecting a customer cascades to its accounts and their postings.
The tables, quarantine and outcomes are overwritten in a single commit, and only if the row counts
reconcile with the export.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerworks.errors import LedgerError
from tellerworks.jobs.journals import prepare_ledger_overwrite
from tellerworks.jobs.ledger import write_table
from tellerworks.operators import admission
from tellerworks.plans.frames import union_all
from tellerworks.plans.reuse import run_concurrently, map_concurrently, materialize
from tellerworks.schema import (
    ACCOUNTS,
    CATEGORIES,
    CUSTOMERS,
    LEDGER_TABLES,
    LEGACY_ROWS,
    LOAN_PAYMENTS,
    TRANSACTIONS,
    Table,
)
from tellerworks.sources.store import Store
from tellerworks.sources.tables import Tables

OUTCOMES = "migration_outcomes"
QUARANTINE = "migration_quarantine"
MIGRATED = "MIGRATED"

_TABLES_BY_DEPENDENCY_LEVEL = (
    (CUSTOMERS, CATEGORIES),
    (ACCOUNTS,),
    (TRANSACTIONS, LOAN_PAYMENTS),
)
# Amount column used to reconcile each table with the legacy system.
_AMOUNT_COLUMNS = {
    CUSTOMERS: "credit_limit",
    ACCOUNTS: "balance",
    TRANSACTIONS: "amount",
    LOAN_PAYMENTS: "amount_due",
}
_TIMESTAMP_FORMAT_OPTIONS = dict.fromkeys(
    ("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd HH:mm:ss"
)


def _validate_export(export_df: DataFrame) -> tuple[dict[Table, DataFrame], DataFrame]:
    """Return the valid typed rows for each table and the quarantined rows. Only rejects are materialized again."""
    typed_dfs, unknown_source_df = admission.read_export(export_df)
    valid_dfs: dict[Table, DataFrame] = {}
    parent_tables = Tables(valid_dfs.__getitem__)

    def validate_table(table: Table) -> DataFrame:
        df = admission.reject_orphans(typed_dfs[table], table, parent_tables, "line_id")
        df = admission.reject_duplicates(
            df, [table.key, *table.unique_columns], "line_id"
        )
        rejected_df = materialize(
            df.where("outcome IS NOT NULL").select(unknown_source_df.columns)
        )
        valid_dfs[table] = typed_dfs[table].join(
            rejected_df.select("line_id"), "line_id", "left_anti"
        )
        return rejected_df

    rejected_dfs = [
        df
        for tables in _TABLES_BY_DEPENDENCY_LEVEL
        for df in map_concurrently(export_df.sparkSession, validate_table, tables)
    ]
    return valid_dfs, union_all([*rejected_dfs, unknown_source_df]).select(
        "line_id", "source_table", "outcome", "reason", "payload"
    )


def _reconcile_row_counts(store: Store, export_df: DataFrame) -> None:
    """Raise `LedgerError` unless each source table's input count equals its written plus rejected counts."""
    signed_count_dfs = [
        export_df.selectExpr("source_table", "1 AS lines"),
        store.read(QUARANTINE).selectExpr("source_table", "-1 AS lines"),
        *(
            store.read(t.name).selectExpr(f"'{t.name}' AS source_table", "-1 AS lines")
            for t in LEDGER_TABLES
        ),
    ]
    mismatch = (
        union_all(signed_count_dfs)
        .groupBy("source_table")
        .agg(F.sum("lines").alias("lines"))
        .where("lines != 0")
        .first()
    )
    if mismatch:
        raise LedgerError(
            f"{mismatch.lines} lines of {mismatch.source_table} are unaccounted for; nothing was published."
        )


def migrate_export(
    store: Store, export_df: DataFrame, rebuild: bool = False
) -> DataFrame:
    """Write the ledger tables from `export_df`, preserving source ids. Returns the outcome of every line.

    Overwriting a stored ledger that has been appended to requires `rebuild`.
    """
    with store.commit():
        prepare_ledger_overwrite(store, rebuild)
        _write(store, *_validate_export(export_df))
        _reconcile_row_counts(store, export_df)
    return store.read(OUTCOMES)


def _write(
    store: Store, valid_dfs: Mapping[Table, DataFrame], quarantine_df: DataFrame
) -> None:
    outcome_dfs = [
        df.selectExpr(
            "line_id",
            "source_table",
            f"'{MIGRATED}' AS outcome",
            f"{table.key} AS row_id",
            f"CAST({_AMOUNT_COLUMNS.get(table, 'NULL')} AS decimal(15,2)) AS money",
        )
        for table, df in valid_dfs.items()
    ]
    run_concurrently(
        store.spark,
        lambda: map_concurrently(
            store.spark,
            lambda table: write_table(store, table, valid_dfs[table]),
            LEDGER_TABLES,
        ),
        lambda: store.replace(QUARANTINE, quarantine_df),
        lambda: store.replace(
            OUTCOMES, union_all([*outcome_dfs, quarantine_df.drop("reason", "payload")])
        ),
    )


def to_export_lines(source_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Convert loosely typed tables keyed by name (e.g. JDBC reads of the legacy database) to export lines."""
    lines_df = union_all(
        df.select(
            F.lit(name).alias("source_table"),
            F.to_json(F.struct("*"), _TIMESTAMP_FORMAT_OPTIONS).alias("payload"),
        )
        for name, df in source_dfs.items()
    )
    return materialize(
        lines_df.select(F.monotonically_increasing_id().alias("line_id"), "*")
    )


def run_migration(
    spark: SparkSession, source_folder: str, target_folder: str, rebuild: bool = False
) -> DataFrame:
    """Migrate the export in `source_folder` to the store at `target_folder`."""
    export_df = Tables.checked(spark, source_folder, [LEGACY_ROWS]).legacy_rows
    return migrate_export(Store(spark, target_folder), export_df, rebuild)
