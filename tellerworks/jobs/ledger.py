"""Table maintenance helpers: registration, id allocation, appends, upserts and row counts."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerworks.functions.dates import format_month
from tellerworks.operators import admission
from tellerworks.plans.frames import literal_rows, union_all, with_null_safe_key
from tellerworks.plans.ordering import NumberedRows, number_rows
from tellerworks.plans.reuse import map_concurrently
from tellerworks.plans.sizes import outgrows_cores
from tellerworks.schema import CATEGORIES, LEDGER_TABLES, RUN_LOG, TRANSACTIONS, Table
from tellerworks.sources.store import Store, partition_label
from tellerworks.sources.tables import (
    Tables,
    validate_table_schema,
    has_table,
    read_table,
    table_path,
)


def ledger_month() -> Column:
    """Return the partition expression for transactions, so that updates rewrite only the affected months."""
    return format_month("txn_date")


def _get_partition_column(table: Table) -> Column | None:
    return ledger_month() if table is TRANSACTIONS else None


def _last_id_key(table: Table) -> str:
    return f"last id of {table.name}"


def _rebuild_version_key(table: Table) -> str:
    return f"rebuild of {table.name}"


def attach_tables(store: Store, folder: str, tables: Iterable[Table]) -> None:
    """Register any `tables` missing from the store using the files in `folder`, without copying or modifying them."""

    def attach_table(table: Table) -> None:
        path = table_path(folder, table)
        validate_table_schema(store.spark, path, table)
        store.adopt(table.name, path, read_table(store.spark, path, table).schema)

    with store.commit():
        map_concurrently(
            store.spark,
            attach_table,
            [table for table in tables if table.name not in store],
        )


def attach_ledger(
    store: Store, folder: str, tables: Iterable[Table] = LEDGER_TABLES
) -> None:
    """Attach the ledger's tables, and the run log if the input folder has one."""
    log_tables = [RUN_LOG] if has_table(store.spark, folder, RUN_LOG) else []
    attach_tables(store, folder, [*tables, *log_tables])


def write_table(store: Store, table: Table, df: DataFrame) -> DataFrame:
    """Create or overwrite a ledger table with `df`."""
    with store.commit():
        store.set_mark(_last_id_key(table), None)
        store.set_mark(_rebuild_version_key(table), store.version + 1)
        return store.replace(
            table.name, df.select(table.columns), _get_partition_column(table)
        )


def append_rows_with_ids(store: Store, table: Table, df: DataFrame) -> None:
    """Append rows whose ids are already assigned."""
    store.append(table.name, df.select(table.columns), _get_partition_column(table))


def get_last_rebuild_version(store: Store, table: Table) -> int:
    """Return the store version in which `table` was last overwritten. Rows have only been appended since."""
    return store.mark(_rebuild_version_key(table)) or 0


def _find_max_id(df: DataFrame, key: str) -> int | None:
    """Return the max id. For large tables, one file's max is used as a lower bound so Parquet can skip most data."""

    def get_max_id(subset_df: DataFrame) -> int | None:
        return subset_df.agg(F.max(key)).first()[0]

    if outgrows_cores(df):
        last_file = max(df.inputFiles()).rpartition("/")[2]
        lower_bound = get_max_id(df.where(F.col("_metadata.file_name") == last_file))
        if lower_bound is not None:
            max_above_bound = get_max_id(df.where(F.col(key) > lower_bound))
            return lower_bound if max_above_bound is None else max_above_bound
    return get_max_id(df)


def get_last_id(store: Store, table: Table) -> int:
    """Return the max id of a stored table, or 0. Scans the table only if the id is not cached in store metadata."""
    cached_id = store.mark(_last_id_key(table))
    if cached_id is not None or table.name not in store:
        return cached_id or 0
    return _find_max_id(store.read(table.name), table.key) or 0


def has_issued_ids(store: Store, table: Table) -> bool:
    """Return whether any job has requested new ids since `table` was last overwritten."""
    return store.mark(_last_id_key(table)) is not None


def reserve_ids(store: Store, table: Table, count: int) -> range:
    """Reserve the next `count` ids of `table` in the current commit."""
    first_id = get_last_id(store, table) + 1
    store.set_mark(_last_id_key(table), first_id + count - 1)
    return range(first_id, first_id + count)


def cache_last_ids(store: Store, tables: Iterable[Table]) -> None:
    """Cache each table's max id. Run alongside other work so that later reservations do not block on a scan."""
    map_concurrently(store.spark, lambda table: reserve_ids(store, table, 0), tables)


def assign_new_ids(
    store: Store, table: Table, df: DataFrame, order_by: str
) -> NumberedRows:
    """Assign the next consecutive ids of `table` to `df`, ordered by the unique column `order_by`."""
    numbered_df, count = number_rows(df, [order_by], table.key, start=0)
    first_id = reserve_ids(store, table, count).start
    return NumberedRows(
        numbered_df.withColumn(table.key, F.col(table.key) + first_id), count
    )


def append_rows(
    store: Store, table: Table, df: DataFrame, order_by: str
) -> NumberedRows:
    """Append `df` with new ids. Returns the rows with those ids, preserving any extra input columns."""
    with store.commit():
        numbered = assign_new_ids(store, table, df, order_by)
        if numbered.total or table.name not in store:
            append_rows_with_ids(store, table, numbered.rows)
    return numbered


def insert_or_ignore(
    store: Store, table: Table, df: DataFrame, order_by: str
) -> NumberedRows:
    """Append the typed rows that satisfy all column and unique constraints, keeping the first of any duplicates."""
    validated_df = admission.validate_typed_rows(df, table)
    validated_df = admission.reject_existing_keys(
        validated_df, store.read(table.name), table.unique_columns, order_by
    )
    validated_df = admission.reject_duplicates(
        validated_df, table.unique_columns, order_by
    )
    return append_rows(
        store, table, validated_df.where(admission.PASSED).select(df.columns), order_by
    )


def ensure_categories(
    store: Store, categories: Sequence[tuple[str, str]]
) -> dict[str, int]:
    """Get or create a small set of (name, type) categories and return their ids. Existing ones are never updated."""
    existing_df = store.read(CATEGORIES.name).where(
        F.col("category_name").isin([name for name, _ in categories])
    )
    ids_by_name = dict(existing_df.select("category_name", "category_id").collect())
    new_rows = []
    with store.commit():
        for name, category_type in categories:
            if name not in ids_by_name:
                [ids_by_name[name]] = reserve_ids(store, CATEGORIES, 1)
                new_rows.append((ids_by_name[name], name, category_type))
        if new_rows:
            store.append(
                CATEGORIES.name,
                literal_rows(store.spark, new_rows, CATEGORIES.ddl).coalesce(1),
            )
    return ids_by_name


def upsert(
    store: Store,
    name: str,
    df: DataFrame,
    key_columns: Sequence[str],
    partition_column: str,
) -> None:
    """Insert or replace rows by a null-safe match on `key_columns`, rewriting only the affected partitions.

    `partition_column` is a low-cardinality key column, such as a month. `df` is evaluated several times.
    """
    partitions = None
    if name in store:
        partitions = {
            label
            for (label,) in df.select(partition_label(F.col(partition_column)))
            .distinct()
            .collect()
        }
        if not partitions:
            return
        keys_df = with_null_safe_key(df, key_columns).select("_key")
        unchanged_df = with_null_safe_key(
            store.read(name, partitions), key_columns
        ).join(keys_df, "_key", "left_anti")
        df = unchanged_df.drop("_key").unionByName(df)
    with store.commit():
        store.replace(name, df, F.col(partition_column), partitions)


def compare_table_counts(
    before: Tables, after: Tables, tables: Iterable[Table] = LEDGER_TABLES
) -> DataFrame:
    """Return each table's row count in two ledger snapshots, and the difference between them."""
    counts_df = union_all(
        snapshot[table].selectExpr(
            f"'{table.name}' AS table_name", f"count(*) AS {column}"
        )
        for table in tables
        for snapshot, column in ((before, "rows_before"), (after, "rows_after"))
    )
    return counts_df.groupBy("table_name").agg(
        F.max("rows_before").alias("rows_before"),
        (F.max("rows_after") - F.max("rows_before")).alias("rows_added"),
        F.max("rows_after").alias("rows_after"),
    )
