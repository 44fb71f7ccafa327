"""Load the inbox into the ledger and record an outcome for every record.

Accepted rows, quarantined rows and outcomes are committed atomically. Records that already have an
outcome are skipped, so the load is idempotent across redeliveries, reruns and restarts.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerworks.jobs.journals import LOAD_OUTCOMES as OUTCOMES
from tellerworks.jobs.journals import LOAD_QUARANTINE as QUARANTINE
from tellerworks.jobs.ledger import reserve_ids, append_rows_with_ids, cache_last_ids
from tellerworks.operators import admission
from tellerworks.plans.frames import union_all
from tellerworks.plans.joins import filter_by_id_range, filter_unprocessed
from tellerworks.plans.ordering import number_rows
from tellerworks.plans.reuse import run_concurrently, map_concurrently
from tellerworks.schema import INBOX, LEDGER_TABLES, Table
from tellerworks.sources.store import Store
from tellerworks.sources.tables import Tables, validate_table_schema, read_table

INSERTED = "INSERTED"

_OUTCOME_COLUMNS = ["record_id", "target_table", "outcome"]


def _insert_valid_records(
    store: Store, snapshot: Tables, table: Table, records_df: DataFrame
) -> DataFrame:
    """Validate typed records and append the valid ones. Returns all records, with `new_id` set on those inserted."""
    df = admission.reject_orphans(records_df, table, snapshot, "record_id")
    df = admission.reject_existing_keys(
        df, snapshot[table], table.unique_columns, "record_id"
    )
    df = admission.reject_duplicates(df, table.unique_columns, "record_id")
    df = admission.clear_valid_payloads(df)
    is_valid = F.expr(admission.PASSED)
    numbered_df, valid_count = number_rows(
        df, [~is_valid, "record_id"], "place", start=0, total_of=admission.PASSED
    )
    ids = reserve_ids(store, table, valid_count)
    outcomes_df = numbered_df.withColumn(
        "new_id", F.when(is_valid, F.col("place") + ids.start)
    )
    if ids:
        append_rows_with_ids(
            store,
            table,
            outcomes_df.where(is_valid).withColumnRenamed("new_id", table.key),
        )
    return outcomes_df.select(*_OUTCOME_COLUMNS, "reason", "payload", "new_id")


def load_inbox(
    store: Store,
    inbox_df: DataFrame,
    as_of: datetime,
    only: Sequence[Table] | None = None,
) -> DataFrame:
    """Append valid records to their target tables and quarantine the rest. Returns all outcomes to date.

    Foreign keys are checked against the pre-load ledger snapshot. If `only` is given, records for
    other tables are left for a later load.
    """
    snapshot = store.tables()
    tables, records_df = LEDGER_TABLES if only is None else only, inbox_df.drop(
        "received_at"
    ).distinct()
    if only is not None:
        records_df = records_df.where(
            F.col("target_table").isin([table.name for table in only])
        )
    if OUTCOMES in store:
        records_df = filter_unprocessed(
            records_df, store.read(OUTCOMES), "record_id", drawn_from=inbox_df
        )

    with store.commit():
        (typed_dfs, unknown_target_df), _ = run_concurrently(
            store.spark,
            lambda: admission.read_inbox(records_df, tables, as_of),
            lambda: cache_last_ids(store, tables),
        )
        result_dfs = map_concurrently(
            store.spark,
            lambda table: _insert_valid_records(
                store, snapshot, table, typed_dfs[table]
            ),
            tables,
        )
        outcomes_df = union_all([*result_dfs, unknown_target_df])
        run_concurrently(
            store.spark,
            lambda: store.append(
                QUARANTINE, outcomes_df.where("outcome IS NOT NULL").drop("new_id")
            ),
            lambda: store.append(
                OUTCOMES,
                outcomes_df.select(*_OUTCOME_COLUMNS, "new_id").fillna(
                    {"outcome": INSERTED}
                ),
            ),
        )
    return store.read(OUTCOMES)


def with_record_ids(store: Store, table: Table, how: str = "inner") -> DataFrame:
    """Return the rows of `table` loaded from the inbox, with `record_id` first. A `left` join keeps all rows."""
    inserted_df = store.read(OUTCOMES).where(
        f"target_table = '{table.name}' AND outcome = '{INSERTED}'"
    )
    df = store.read(table.name)
    lineage_df = inserted_df.selectExpr("record_id", f"new_id AS {table.key}")
    joined_df = (
        filter_by_id_range(df, lineage_df, table.key) if how == "inner" else df
    ).join(lineage_df, table.key, how)
    return joined_df.select("record_id", *table.columns)


def run_load(
    spark: SparkSession, inbox_path: str, ledger_folder: str, as_of: datetime
) -> DataFrame:
    """Load the inbox at `inbox_path` into the store at `ledger_folder`."""
    validate_table_schema(spark, inbox_path, INBOX)
    return load_inbox(
        Store(spark, ledger_folder), read_table(spark, inbox_path, INBOX), as_of
    )
