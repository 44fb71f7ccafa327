"""Link all 64-bit fingerprints within a Hamming radius using exact, tiled comparison.

Fingerprints are sorted by popcount and split into tiles. The difference in popcount is a lower bound on Hamming
distance, so tile pairs whose popcounts differ by more than the radius are pruned. The remaining pairs are compared
exhaustively with XOR and popcount. Each pair emits only enough edges to preserve its connected components, so a
dense cluster of near-duplicates does not produce a quadratic number of edges.

Comparing all tiles would be quadratic in the corpus size, so fingerprints are first hash-partitioned into groups
of roughly fixed size. This is repeated with several bit masks so that any two within the radius share a group.
"""

import math
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.plans.edge_blocks import union_edges
from tellerworks.plans.ordering import number_rows
from tellerworks.plans.reuse import materialize

FINGERPRINTS_PER_TILE = 2_048
FINGERPRINTS_PER_GROUP = 32_768

# Sized so that each step's XOR results fit in the CPU cache.
_COMPARISONS_PER_STEP = 2**16


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int = FINGERPRINTS_PER_TILE,
    group_size: int = FINGERPRINTS_PER_GROUP,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all `fingerprint` pairs within `radius`."""
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    tiles = materialize(
        _build_tiles(
            distinct,
            radius,
            tile_size,
            max(math.ceil(distinct.count() / group_size), 1),
        )
    )

    candidate_popcount = F.explode(F.sequence("fewest", F.col("most") + radius)).alias(
        "fewest"
    )
    tile_pairs = (
        tiles.select("group", F.col("tile").alias("lower"), candidate_popcount)
        .join(
            tiles.select("group", F.col("tile").alias("upper"), "fewest"),
            ["group", "fewest"],
        )
        .where("lower <= upper")
    )
    sides = tile_pairs.select(
        "lower",
        "upper",
        F.explode(F.array_distinct(F.array("lower", "upper"))).alias("tile"),
    )
    with_members = sides.join(tiles.select("tile", "members"), "tile")
    return with_members.groupBy("lower", "upper").applyInArrow(
        lambda pair: _link_tiles(pair, radius), "a long, b long"
    )


def agreement_masks(radius: int, num_groups: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` are equal under at least one.

    Each mask is wide enough to distinguish `num_groups` groups. By the pigeonhole principle, if the bits are split
    into `radius + n` blocks, at least `n` blocks match exactly.
    """
    num_matching = next(
        n
        for n in count()
        if 2 ** (64 * n // max(radius + n, 1)) >= num_groups or radius + n >= 64
    )
    num_blocks = radius + num_matching
    block_masks = [
        sum(1 << bit for bit in range(offset, 64, num_blocks))
        for offset in range(num_blocks)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(block_masks, num_matching)
    ]


def _build_tiles(
    fingerprints: DataFrame, radius: int, tile_size: int, num_groups: int
) -> DataFrame:
    """Return one row per `group` and `tile`, with its `members` and their min (`fewest`) and max (`most`) popcount."""
    group_ids = [
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), F.lit(num_groups))
        + mask_index * num_groups
        for mask_index, mask in enumerate(agreement_masks(radius, num_groups))
    ]
    with_groups = fingerprints.select(
        "*",
        F.bit_count("fingerprint").alias("ones"),
        F.explode(F.array(*group_ids)).alias("group"),
    )
    numbered = number_rows(
        with_groups, ["group", "ones", "fingerprint"], "place", start=0
    ).rows
    # Adding the group id starts a new tile at every group boundary.
    tile_id = (F.expr(f"place div {tile_size}") + F.col("group")).alias("tile")
    return numbered.groupBy("group", tile_id).agg(
        F.min("ones").alias("fewest"),
        F.max("ones").alias("most"),
        F.collect_list("fingerprint").alias("members"),
    )


def _link_tiles(pair: pa.Table, radius: int) -> pa.Table:
    """Compare two tiles, or one with itself, and emit one edge from each non-root fingerprint to its component root."""
    tiles = [members.values.to_numpy().view(np.uint64) for members in pair["members"]]
    nodes = np.concatenate(tiles)
    roots = np.arange(len(nodes))
    batch_size = max(_COMPARISONS_PER_STEP // len(tiles[-1]), 1)
    for left_start in range(0, len(tiles[0]), batch_size):
        right_start = len(tiles[0]) if len(tiles) == 2 else left_start
        distances = np.bitwise_count(
            tiles[0][left_start : left_start + batch_size, None] ^ nodes[right_start:]
        )
        if distances.min() <= radius:
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), distances.shape[1]
            )
            roots = union_edges(
                roots, np.stack([left_start + rows, right_start + columns])
            )
    is_non_root = roots != np.arange(len(nodes))
    return pa.table(
        {
            "a": nodes[is_non_root].view(np.int64),
            "b": nodes[roots[is_non_root]].view(np.int64),
        }
    )
