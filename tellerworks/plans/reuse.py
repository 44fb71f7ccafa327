"""Helpers for materializing reused results and running independent actions concurrently.

Results are written to the cluster's shared storage, never kept on executors, so they survive executor loss.
"""

from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerworks.plans.frames import literal_rows
from tellerworks.plans.sizes import coalesce_small_files
from tellerworks.session import new_scratch_path, get_checkpoint_dir
from tellerworks.sources.files import HadoopFileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, preserving the contents of each partition."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This costs a little more than `checkpoint`, but gives downstream plans column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_by(
    rows: DataFrame, column: str, values: Collection[str]
) -> dict[str | None, DataFrame]:
    """Materialize `rows` in one pass, partitioned by a small set of `values` of `column`.

    Returns one DataFrame per value, with all remaining rows under the key None.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    indices = {value: index for index, value in enumerate([None, *values])}
    partition_index = F.zeroifnull(F.array_position(F.lit(list(values)), F.col(column)))
    rows.withColumn("share", partition_index).write.partitionBy("share").parquet(path)
    written_dirs = HadoopFileSystem(spark, path).names(path)

    def read_partition(partition_dir: str) -> DataFrame:
        if partition_dir not in written_dirs:
            return literal_rows(spark, [], rows.schema.toNullable())
        return coalesce_small_files(
            spark.read.schema(rows.schema).parquet(f"{path}/{partition_dir}")
        )

    return {value: read_partition(f"share={index}") for value, index in indices.items()}


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    `at_once` optionally limits concurrency. All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` concurrently on a small number of items, such as tables."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
