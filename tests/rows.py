"""Helpers for building small test tables and collecting results as Python values."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tellerworks import schema
from tellerworks.jobs.ledger import write_table
from tellerworks.plans.frames import literal_rows
from tellerworks.plans.reuse import map_concurrently
from tellerworks.sources.tables import Tables

AS_OF = datetime(2026, 6, 30, 18)

# Default column values, which tests can override. `{}` is replaced with the row id. All names are fictional.
_DEFAULT_VALUES = {
    "customers": {
        "full_name": "Customer {}",
        "email": "c{}@bank.example",
        "credit_limit": 5000,
        "is_active": True,
    },
    "accounts": {
        "customer_id": 1,
        "account_type": "CHECKING",
        "account_number": "N{}",
        "balance": 0,
        "is_active": True,
    },
    "categories": {"category_name": "Category {}", "category_type": "EXPENSE"},
    "ledger_transactions": {
        "account_id": 1,
        "txn_date": "2026-01-15 12:00",
        "amount": 10,
        "txn_type": "DEBIT",
        "merchant_country": "US",
        "status": "COMPLETED",
    },
    "loan_payments": {
        "account_id": 1,
        "due_date": "2026-01-15",
        "amount_due": 100,
        "principal": 90,
        "interest": 10,
        "amount_paid": 100,
        "status": "PAID",
        "days_late": 0,
    },
    "ledger_inbox": {"received_at": "2026-06-30"},
    "market_responses": {"fetched_at": "2026-06-30"},
    "instruments": {"asset_class": "STOCK", "merchant_name": "{} Inc", "list_order": 1},
    "trades": {
        "account_id": 1,
        "side": "BUY",
        "quantity": 1,
        "trade_time": "2026-06-15 12:00",
    },
}


def _cast_value(value, data_type: str):
    if value is None:
        return None
    if data_type.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and data_type in ("date", "timestamp_ntz"):
        return (date if data_type == "date" else datetime).fromisoformat(value)
    return value


def make_records(table: schema.Table, rows) -> list[dict]:
    """Fill partial rows with defaults and cast them to the table schema. Ids default to the 1-based row position."""
    records = []
    for position, overrides in enumerate(rows, start=1):
        assert set(overrides) <= set(table.columns)
        row_id = overrides.get(table.key, position)
        defaults = {
            k: v.format(row_id) if isinstance(v, str) else v
            for k, v in _DEFAULT_VALUES.get(table.name, {}).items()
        }
        row = {table.key: row_id, **defaults, **overrides}
        records.append(
            {
                field.name: _cast_value(row.get(field.name), field.type)
                for field in table.fields
            }
        )
    return records


def make_dataframe(spark, table: schema.Table, rows) -> DataFrame:
    return literal_rows(
        spark, [tuple(row.values()) for row in make_records(table, rows)], table.ddl
    )


def bank(spark, transactions=(), **rows_by_table) -> Tables:
    """Build `Tables` from partial rows keyed by table name. Omitted tables are empty."""
    rows_by_table[schema.TRANSACTIONS.name] = transactions
    return Tables(
        lambda table: make_dataframe(spark, table, rows_by_table.get(table.name, ()))
    )


def populate_store(store, tables: Tables, target_tables=schema.LEDGER_TABLES):
    with store.commit():
        map_concurrently(
            store.spark,
            lambda table: write_table(store, table, tables[table]),
            target_tables,
        )


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars if there is only one column."""
    table = (df.select(*columns) if columns else df).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return (
        column_values[0]
        if len(column_values) == 1
        else list(zip(*column_values, strict=True))
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(values(df, *columns))


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    rows = values(df, key, *columns)
    rows_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def connect_duckdb(input_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `input_dir`."""
    connection = duckdb.connect()
    for table in schema.INPUT_TABLES:
        connection.read_parquet(
            str(Path(input_dir) / f"{table.name}.parquet")
        ).create_view(table.name)
    return connection


def assert_matches_sql(result_df: DataFrame, query: str, input_dir) -> int:
    """Assert that `result_df` has the same columns and rows as `query` run in DuckDB, and return the row count."""
    expected = connect_duckdb(input_dir).sql(query)
    assert result_df.columns == expected.columns
    actual_rows = row_multiset(result_df)
    expected_rows = Counter(expected.fetchall())
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])
    return actual_rows.total()


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_scans(df: DataFrame, table_name: str) -> int:
    """Count file scans of the named input or stored table in the optimized plan of `df`."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    file_scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(
        any(f"/{table_name}" in file for file in leaf.relation().inputFiles())
        for leaf in file_scans
    )
