"""Row numbers, ranks and running totals that never shuffle a whole table or group to one task.

Rows are range-partitioned on their full sort order, so even a single huge group is split evenly.
Each partition is processed independently, and only one summary row per partition is exchanged. The partitions
are checkpointed first, because their bounds come from a sample and must not change when a task is retried.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerworks.plans.reuse import checkpoint

SortOrder = Sequence[Column | str]

# `monotonically_increasing_id` stores the row position in this many low bits, and the partition id above them.
_POSITION_BITS = 33


class NumberedRows(NamedTuple):
    """A numbered DataFrame and its row count."""

    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame, order: SortOrder, id_col: str, start: int = 1, total_of: str = "true"
) -> NumberedRows:
    """Add consecutive row numbers from `start` as `id_col`. `order` must uniquely identify each row.

    The returned total counts only the rows that match the SQL predicate `total_of`.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(id_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(id_col, _POSITION_BITS).cast("int")
    counts = (
        sorted_df.groupBy(partition_id)
        .agg(F.count("*"), F.count_if(F.expr(total_of)))
        .collect()
    )
    sizes = {index: size for index, size, _ in counts}
    start_ids = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    offsets = ", ".join(
        f"{start_id - (index << _POSITION_BITS)}L"
        for index, start_id in enumerate(start_ids)
    )
    numbered = sorted_df.withColumn(
        id_col, F.col(id_col) + F.get(F.expr(f"array({offsets})"), partition_id)
    )
    return NumberedRows(numbered, sum(match_count for _, _, match_count in counts))


def _range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    return checkpoint(
        df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )


def rank_descending(
    df: DataFrame, scores: Sequence[Column], row_id: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`: one plus the number of rows with a higher score. Nulls tie for last.

    The `scores` columns are compared in order. `row_id` is part of the partitioning key, so a large group of
    tied rows can be split across partitions.
    """
    score_cols = {f"_score_{index}": expr for index, expr in enumerate(scores)}
    desc_order = [F.desc(column) for column in score_cols]
    ranked = _range_partition(
        df.withColumns(score_cols), [*desc_order, row_id]
    ).withColumns(
        {
            rank_col: F.rank().over(Window.partitionBy("_slice").orderBy(*desc_order)),
            "_score": F.struct(*score_cols),
        }
    )

    # Only a partition's highest score can continue a tie, which began as the lowest score of an earlier partition.
    preceding = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    tie_start = F.struct(
        F.col("_worst").alias("score"),
        (F.col("_before") + F.col("_worst_rank")).alias("rank"),
    )
    partition_stats = (
        ranked.groupBy("_slice")
        .agg(
            F.count("*").alias("_size"),
            F.min("_score").alias("_worst"),
            F.max(rank_col).alias("_worst_rank"),
        )
        .withColumn("_before", F.coalesce(F.sum("_size").over(preceding), F.lit(0)))
        .select(
            "_slice", "_before", F.min(tie_start).over(preceding).alias("_open_tie")
        )
    )
    tie_rank = F.when(
        F.col("_score").eqNullSafe(F.col("_open_tie.score")), F.col("_open_tie.rank")
    )
    global_rank = F.coalesce(tie_rank, F.col("_before") + F.col(rank_col))
    return ranked.join(F.broadcast(partition_stats), "_slice").select(
        *df.columns, global_rank.alias(rank_col)
    )


def running_totals(
    df: DataFrame, group_col: str, order: SortOrder, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add each amount's running total as `<name>` and its group total as `<name>_total`.

    Amounts must be non-null, and `order` must uniquely identify each row within a group.
    """
    partitioned = _range_partition(df, [group_col, *order])

    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    group_window = Window.partitionBy(group_col).orderBy("_slice")
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_group = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(group_col, "_slice")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            F.struct(group_col, "_slice").alias("_piece"),
            F.count("*").over(full_group).alias("_pieces"),
            *(
                F.sum(name).over(preceding).alias(f"_earlier_{name}")
                for name in amounts
            ),
            *(
                (F.sum(name).over(full_group) - F.col(name)).alias(f"_other_{name}")
                for name in amounts
            ),
        )
        .where("_pieces > 1")
    )

    local_window = Window.partitionBy(group_col, "_slice").orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = []
    for name, amount in amounts.items():
        totals.append(
            (
                F.sum(amount).over(running_window) + F.zeroifnull(f"_earlier_{name}")
            ).alias(name)
        )
        totals.append(
            (F.sum(amount).over(total_window) + F.zeroifnull(f"_other_{name}")).alias(
                f"{name}_total"
            )
        )
    joined = partitioned.join(
        F.broadcast(offsets), F.struct(group_col, "_slice") == F.col("_piece"), "left"
    )
    return joined.select(*df.columns, *totals)


def top_rows(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top `k` rows by `order`, with a 1-based row number `place` as the first column."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_number.alias("place"), "*")
