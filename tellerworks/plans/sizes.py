"""Partitioning and broadcast decisions based on a plan's input size."""

import math

from pyspark.sql import DataFrame, SparkSession

_SMALLEST_SPLIT_BYTES = 4 * 2**20
_LARGE_TASK_BYTES = 2**30
_MOST_PARTITIONS = 2**31 - 1

# Sorted or grouped rows take about twenty times their Parquet size in memory.
TASK_INPUT_BYTES = 4 * 2**20
# A task that keeps only a few narrow columns can hold this many times more rows.
_NARROW_ROWS = 4


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the inputs of `df`. An input of unknown size is treated as very large.

    Input sizes are reliable, whereas Spark estimates the size of a join's result as their product.
    """
    return sum(size for _, size in _input_stats(df))


def _input_stats(df: DataFrame) -> list[tuple[str, int]]:
    """Return the node name and size in bytes of each leaf of the analyzed plan."""
    leaf_seq = df._jdf.queryExecution().analyzed().collectLeaves()
    leaves = map(leaf_seq.apply, range(leaf_seq.size()))
    return [
        (leaf.nodeName(), int(str(leaf.computeStats().sizeInBytes())))
        for leaf in leaves
    ]


def _known_input_sizes(df: DataFrame) -> list[int]:
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return [
        size
        for node_name, size in _input_stats(df)
        if node_name != "LogicalRDD" and size < default_size
    ]


def tasks_needed(df: DataFrame) -> int:
    """Return the task count for `df`: one per `TASK_INPUT_BYTES` of input, ignoring estimated and unknown sizes."""
    return sum(_known_input_sizes(df)) // TASK_INPUT_BYTES + 1


def join_tasks_needed(*dfs: DataFrame) -> int:
    """Like `tasks_needed`, for a sort-merge join of `dfs`. A table scanned repeatedly by one side counts once."""
    total_bytes = sum(sum(set(_known_input_sizes(df))) for df in dfs)
    return total_bytes // (_NARROW_ROWS * TASK_INPUT_BYTES) + 1


def outgrows_cores(df: DataFrame) -> bool:
    """Return whether `df` needs more tasks than the one per core that Spark already gives a shuffle."""
    return tasks_needed(df) > df.sparkSession.sparkContext.defaultParallelism


def repartition_by_size(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a large input by `key` before windows and aggregations, scaling the task count with its size.

    By default tasks grow instead, because Spark caps the partition count and coalesces by compressed size.
    """
    return df.repartition(tasks_needed(df), *key) if outgrows_cores(df) else df


def repartition_narrow_rows(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a narrow DataFrame by `key` into bounded-size partitions, with the same number per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        num_cores * math.ceil(tasks_needed(df) / (_NARROW_ROWS * num_cores)), *key
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the inputs of `df` fit the broadcast threshold. Assumes `df` has no more rows than its inputs."""
    return input_bytes(df) <= _broadcast_threshold(df.sparkSession)


def estimate_fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's own size estimate for `df`, after column pruning, fits the broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _broadcast_threshold(df.sparkSession)


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs have enough splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if input_bytes(df) < num_cores * _SMALLEST_SPLIT_BYTES
        else df
    )


def coalesce_to_large_partitions(df: DataFrame) -> DataFrame:
    """Coalesce `df` to about 1 GiB of input per partition, keeping at least one per core, without a shuffle.

    An aggregate with a large buffer, such as a sketch, emits one buffer per task. Coalescing leaves fewer buffers
    to merge, while a failed task still reprocesses only about 1 GiB.
    """
    num_partitions = max(
        input_bytes(df) // _LARGE_TASK_BYTES + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.coalesce(min(num_partitions, _MOST_PARTITIONS))


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce files far below the minimum split size. Spark would otherwise give each a core and an output file."""
    return df.coalesce(
        min(input_bytes(df) // _SMALLEST_SPLIT_BYTES + 1, _MOST_PARTITIONS)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
