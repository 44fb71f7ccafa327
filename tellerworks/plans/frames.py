"""Small helpers for building DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that its size is known and no Python worker is started."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Spark inlines an ordinary column's expression into every filter that references it, which would parse a
    JSON payload repeatedly. The output of a generator such as `explode` is not inlined.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def with_null_safe_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `_key`, a struct of `columns`, as a join key that treats nulls as equal."""
    return df.withColumn("_key", F.struct(*columns))
