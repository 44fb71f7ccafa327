"""Graph analysis of transfers between accounts: rings (connected components) and fraud exposure in hops.

Both jobs iterate joins and aggregations until convergence, with no limit on path length or node degree.
A node's edges can be split across partitions, so a hub with millions of neighbours does not cause skew.
Each iteration is materialized to the shared folder to truncate lineage.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.functions.money import total
from tellerworks.plans.components import (
    EDGES_PER_BLOCK,
    block_count,
    connected_components,
)
from tellerworks.plans.edge_blocks import in_blocks, local_reach
from tellerworks.plans.joins import lookup_join
from tellerworks.plans.reuse import map_concurrently, materialize

STEPS_PER_REGROUPING = 6


def transfer_rings(
    transfers: DataFrame, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each transferring account with its ring's id (lowest account id), size and total amount transferred."""
    endpoints = (
        F.least("payer", "payee").alias("a"),
        F.greatest("payer", "payee").alias("b"),
    )
    edges = materialize(
        transfers.groupBy(*endpoints).agg(total("amount").alias("amount"))
    )
    node_amounts = edges.groupBy(F.col("a").alias("node")).agg(
        total("amount").alias("amount")
    )
    components = connected_components(edges, block_size)
    rings = (
        components.join(node_amounts, "node", "left")
        .groupBy("leader")
        .agg(
            F.min("node").alias("ring_id"),
            F.count("*").alias("ring_accounts"),
            total("amount").alias("ring_amount"),
        )
    )
    ring_members = lookup_join(components, rings, "leader", spread_by="node")
    return ring_members.selectExpr(
        "node AS account_id", "ring_id", "ring_accounts", "ring_amount"
    )


def _regroup_reachable_edges(
    edges: DataFrame, frontier: DataFrame, block_size: int
) -> DataFrame:
    """Return the edges still connected to `frontier`, assigning a `group` to each component that fits in a block."""
    components = connected_components(
        edges.selectExpr("payer AS a", "payee AS b"), block_size
    )
    node_groups = components.selectExpr("node AS payer", "leader AS group")
    active_groups = (
        node_groups.join(frontier, "payer", "left_semi").select("group").distinct()
    )
    active_nodes = lookup_join(
        node_groups, active_groups, "group", "left_semi", spread_by="payer"
    )
    grouped = materialize(
        lookup_join(edges.drop("group"), active_nodes, "payer", spread_by="payee")
    )
    with_counts = lookup_join(
        grouped, grouped.groupBy("group").count(), "group", spread_by="payee"
    )
    return with_counts.select(
        "payer",
        "payee",
        F.when(F.col("count") <= block_size, F.col("group")).alias("group"),
    )


def _frontier(reached: DataFrame) -> DataFrame:
    return reached.where("is_new").selectExpr("account AS payer", "hops", "source")


def _advance(
    reached: DataFrame, edges: DataFrame, blocks: int, block_size: int
) -> DataFrame:
    """Propagate frontier labels by at least one hop. Accounts rejoin the frontier only on a strictly better label."""
    ungrouped_endpoints = (
        F.when(F.isnull("group"), F.col(endpoint)) for endpoint in ("payer", "payee")
    )
    propagate_labels = partial(in_blocks, local_reach, 2 * block_size, together="group")
    candidate_labels = (
        lookup_join(edges, _frontier(reached), "payer", "left", spread_by="payee")
        .repartitionByRange(blocks, "group", *ungrouped_endpoints)
        .sortWithinPartitions("group")
        .mapInArrow(propagate_labels, "account long, hops int, source long")
    )
    return (
        reached.withColumn("is_new", F.lit(False))
        .unionByName(candidate_labels.withColumn("is_new", F.lit(True)))
        .groupBy("account")
        .agg(F.min(F.struct("hops", "source", "is_new")).alias("best"))
        .select("account", "best.*")
    )


def exposure_hops(
    transfers: DataFrame, sources: DataFrame, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Find every account reachable through transfers from the `account_id`s in `sources`.

    `hops` is the shortest path length and `source_account_id` the lowest source id at that distance. Each
    iteration prunes edges into accounts whose label is final. After the first few iterations, mostly long chains
    remain. Each component that fits in a block is then co-located in one, where it converges in a single iteration.
    """
    edges = (
        transfers.select("payer", "payee")
        .distinct()
        .withColumn("group", F.lit(None).cast("long"))
    )
    source_ids = sources.select("account_id").distinct()
    reached = source_ids.selectExpr(
        "account_id AS account", "0 AS hops", "account_id AS source", "true AS is_new"
    )
    edges, reached = map_concurrently(
        source_ids.sparkSession, materialize, (edges, reached)
    )
    steps = 0
    while blocks := block_count(edges, block_size):
        reached = materialize(_advance(reached, edges, blocks, block_size))
        if _frontier(reached).isEmpty():
            break
        steps += 1
        settled = reached.where(f"hops <= {steps}").selectExpr("account AS payee")
        edges = materialize(
            lookup_join(
                edges.where("group IS NULL"),
                settled,
                "payee",
                "left_anti",
                spread_by="payer",
            )
        )
        if steps % STEPS_PER_REGROUPING == 0:
            edges = materialize(
                _regroup_reachable_edges(edges, _frontier(reached), block_size)
            )
    return reached.selectExpr(
        "account AS account_id", "hops", "source AS source_account_id"
    )
