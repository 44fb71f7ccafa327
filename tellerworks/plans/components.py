"""Connected components of a graph of any size and shape."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.plans.edge_blocks import in_blocks, local_roots
from tellerworks.plans.joins import lookup_join
from tellerworks.plans.reuse import materialize

EDGES_PER_BLOCK = 1_000_000


def block_count(edges: DataFrame, block_size: int) -> int:
    """Return the number of blocks to partition `edges` into: at least one per core, or 0 if there are no edges."""
    min_blocks = math.ceil(edges.count() / block_size)
    return min_blocks and max(
        min_blocks, edges.sparkSession.sparkContext.defaultParallelism
    )


def connected_components(
    edges: DataFrame, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each `node` of the undirected edges `a`-`b` with a `leader` that uniquely identifies its component.

    Uses randomised contraction: each iteration assigns new random priorities, merges each node into the node with
    the lowest priority value that any block connects it to, and repeats on the contracted graph until no edges
    remain. Each iteration is expected to remove a constant fraction of the nodes, so even a long chain takes
    O(log n) iterations. Edges are range-partitioned on both endpoints, which splits high-degree nodes across blocks.
    """
    levels: list[DataFrame] = []
    while num_blocks := block_count(edges, block_size):
        seed = F.lit(len(levels))
        partitioned = edges.select("a", "b").repartitionByRange(num_blocks, "a", "b")
        hashed = partitioned.withColumns(
            {"a_lot": F.xxhash64("a", seed), "b_lot": F.xxhash64("b", seed)}
        )
        roots = materialize(
            hashed.mapInArrow(
                partial(in_blocks, local_roots, block_size), "node long, root long"
            )
        )
        leaders = materialize(
            roots.groupBy("node").agg(
                F.min_by("root", F.xxhash64("root", seed)).alias("leader")
            )
        )
        levels.append(leaders)
        merged = (
            _relabel(roots, "root", leaders)
            .join(leaders, "node")
            .where("leader != root")
        )
        edges = materialize(
            merged.selectExpr(
                "least(leader, root) AS a", "greatest(leader, root) AS b"
            ).distinct()
        )

    labels = levels.pop() if levels else edges.selectExpr("a AS node", "b AS leader")
    while levels:
        labels = materialize(_relabel(levels.pop(), "leader", labels))
    return labels


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmatched nodes unchanged."""
    lookup_df = leaders.selectExpr(f"node AS {column}", "leader AS _leader")
    joined = lookup_join(df, lookup_df, column, "left", spread_by="node")
    return joined.withColumn(column, F.coalesce("_leader", column)).select(df.columns)
