"""Export the ledger as text files and validate row counts by reading them back."""

from pyspark.sql import SparkSession

from tellerworks.errors import LedgerError
from tellerworks.plans.reuse import map_concurrently
from tellerworks.schema import LEDGER_TABLES, Table
from tellerworks.sources.files import HadoopFileSystem
from tellerworks.sources.tables import Tables
from tellerworks.sources.text_exports import COMPRESSION, read_export, write_export


def _path(folder: str, table: Table, file_format: str) -> str:
    return f"{folder}/{table.name}.{file_format}"


def open_export(spark: SparkSession, folder: str, file_format: str) -> Tables:
    """Open the ledger that `export_ledger` wrote to `folder`, using the declared schemas."""
    return Tables(
        lambda table: read_export(
            spark, _path(folder, table, file_format), table, file_format
        )
    )


def export_ledger(
    spark: SparkSession,
    ledger: Tables,
    folder: str,
    file_format: str,
    compression: str = COMPRESSION,
) -> Tables:
    """Export the five ledger tables as `csv` or `json`, raising if any row count differs when read back.

    Files are gzipped unless `compression` specifies another Spark codec or `none`.
    """
    if any(
        HadoopFileSystem(spark, folder).exists(_path(folder, table, file_format))
        for table in LEDGER_TABLES
    ):
        raise LedgerError(
            f"{folder} already holds a {file_format} export; choose another folder."
        )
    exported = open_export(spark, folder, file_format)

    def export_table(table: Table) -> None:
        write_export(
            ledger[table], _path(folder, table, file_format), file_format, compression
        )
        expected = ledger[table].count()
        actual = exported[table].count()
        if actual != expected:
            raise LedgerError(
                f"The {file_format} export of {table.name} has {actual} rows instead of {expected}."
            )

    map_concurrently(spark, export_table, LEDGER_TABLES)
    return exported
