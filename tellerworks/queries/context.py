"""Shared query context: the default as-of timestamp and scratch storage."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import SparkSession

from tellerworks.analysis import Analysis
from tellerworks.jobs.ledger import attach_tables
from tellerworks.schema import Table
from tellerworks.session import new_scratch_path
from tellerworks.sources.store import Store
from tellerworks.sources.tables import Tables

# End of the reporting period. Operators and jobs accept any other timestamp as an argument.
AS_OF = datetime(2026, 6, 30, 18)


def create_analysis(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> Analysis:
    """Create an `Analysis` of the ledger in the input folder."""
    return Analysis(Tables.in_folder(spark, folder), as_of)


def create_store(
    spark: SparkSession, folder: str, tables: Iterable[Table] = ()
) -> Store:
    """Create a store in shared storage, seeded with `tables` from the input folder."""
    store = Store(spark, new_scratch_path(spark, "store"))
    attach_tables(store, folder, tables)
    return store
