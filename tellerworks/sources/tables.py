"""Read and validate input tables using their declared schemas."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tellerworks import schema
from tellerworks.errors import MissingTableError, SchemaError
from tellerworks.plans.reuse import map_concurrently
from tellerworks.schema import Table
from tellerworks.sources.files import HadoopFileSystem


def table_path(input_dir: str, table: Table) -> str:
    """Return the path of `table` in `input_dir`, which may be a single Parquet file or a directory."""
    return f"{input_dir.rstrip('/')}/{table.name}.parquet"


def has_table(spark: SparkSession, input_dir: str, table: Table) -> bool:
    """Return whether `table` exists in `input_dir`."""
    return HadoopFileSystem(spark, input_dir).exists(table_path(input_dir, table))


def _require_table_exists(spark: SparkSession, path: str, table: Table) -> None:
    if not HadoopFileSystem(spark, path).exists(path):
        raise MissingTableError(
            f"Table {table.name} is missing: there is nothing at {path}."
        )


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet using the declared schema of `table`. Columns missing from the files are read as null."""
    _require_table_exists(spark, path, table)
    return spark.read.schema(table.ddl).parquet(path)


def validate_table_schema(spark: SparkSession, path: str, table: Table) -> None:
    """Raise `SchemaError` if a mandatory column is missing or a column is incompatible with its declared type."""
    _require_table_exists(spark, path, table)
    actual_types = dict(spark.read.parquet(path).dtypes)
    missing = [
        field.name
        for field in table.fields
        if not field.may_be_absent and field.name not in actual_types
    ]
    if missing:
        raise SchemaError(
            f"Table {table.name} at {path} lacks required columns: {', '.join(missing)}."
        )
    for field in table.fields:
        if field.name in actual_types and _type_family(
            actual_types[field.name]
        ) != _type_family(field.type):
            raise SchemaError(
                f"Column {table.name}.{field.name} is {actual_types[field.name]}, not {field.type}."
            )


def _type_family(data_type: str) -> str:
    """Normalize a type name so that types compatible in Parquet reads compare equal."""
    return {"int": "bigint", "timestamp": "timestamp_ntz"}.get(
        data_type, data_type.partition("(")[0]
    )


def _table_property(table: Table) -> property:
    return property(lambda tables: tables[table], doc=f"The {table.name} table.")


class Tables:
    """A snapshot of the bank's tables. Tables are loaded lazily, so only those accessed need to exist."""

    customers = _table_property(schema.CUSTOMERS)
    accounts = _table_property(schema.ACCOUNTS)
    categories = _table_property(schema.CATEGORIES)
    transactions = _table_property(schema.TRANSACTIONS)
    loan_payments = _table_property(schema.LOAN_PAYMENTS)
    inbox = _table_property(schema.INBOX)
    legacy_rows = _table_property(schema.LEGACY_ROWS)
    market_responses = _table_property(schema.MARKET_RESPONSES)
    instruments = _table_property(schema.INSTRUMENTS)
    trades = _table_property(schema.TRADES)
    fraud_reviews = _table_property(schema.FRAUD_REVIEWS)
    run_log = _table_property(schema.RUN_LOG)
    merchant_charges = _table_property(schema.MERCHANT_CHARGES)

    def __init__(
        self,
        read: Callable[[Table], DataFrame],
        read_months_from: Callable[[date], DataFrame] | None = None,
    ):
        self._read = cache(read)
        self._months_from = read_months_from

    def __getitem__(self, table: Table) -> DataFrame:
        return self._read(table)

    def replacing(self, table: Table, df: DataFrame) -> "Tables":
        """Return a copy with `table` replaced by `df`."""
        return Tables(
            lambda requested_table: (
                df if requested_table is table else self[requested_table]
            )
        )

    def transactions_covering(self, start_date: date) -> DataFrame:
        """Return all transactions from `start_date` onwards, possibly along with earlier ones.

        Earlier months are pruned where the data is partitioned by month.
        """
        return self._months_from(start_date) if self._months_from else self.transactions

    @classmethod
    def in_folder(cls, spark: SparkSession, input_dir: str) -> "Tables":
        """Open the tables stored as `<input_dir>/<name>.parquet`."""
        return cls(lambda table: read_table(spark, table_path(input_dir, table), table))

    @classmethod
    def checked(
        cls, spark: SparkSession, input_dir: str, required: Iterable[Table]
    ) -> "Tables":
        """Like `in_folder`, but fail fast if a `required` table is missing or does not match its schema."""
        map_concurrently(
            spark,
            lambda table: validate_table_schema(
                spark, table_path(input_dir, table), table
            ),
            required,
        )
        return cls.in_folder(spark, input_dir)

    @classmethod
    def of(cls, dataframes: Mapping[str, DataFrame]) -> "Tables":
        """Wrap existing DataFrames keyed by table name, for example from a catalog."""
        return cls(partial(_get_provided_table, dict(dataframes)))


def _get_provided_table(dataframes: Mapping[str, DataFrame], table: Table) -> DataFrame:
    if table.name not in dataframes:
        raise MissingTableError(f"Table {table.name} was not given.")
    return dataframes[table.name]
