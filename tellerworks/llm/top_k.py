"""Exact top-k search by inner product, using branch and bound on a ball tree per shard.

Each query searches one shard first, then the remaining shards in progressively larger waves. Its current kth score
is carried forward as a threshold, so later shards prune nodes that cannot beat it and return only better matches.
Each task holds one shard and one block of queries, regardless of the size of either table.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerworks.llm.ball_tree import NO_SCORE, TopKMatches, search_shard
from tellerworks.llm.batches import as_matrix
from tellerworks.plans.frames import literal_rows
from tellerworks.plans.reuse import map_concurrently, materialize

VECTORS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 8_192
WAVE_GROWTH = 16

_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embedding: Column, scale: float) -> Column:
    """Quantize each component `x` to the integer `floor(scale * x)`. Null and non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(embedding, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_size: int = VECTORS_PER_SHARD,
    block_size: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector` (see `quantize`); other columns are ignored.

    - Self-matches (same id) are excluded. If fewer than `k` candidates remain, all are returned.
    - Ties are broken by the smaller `vec_id`.
    - Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the smallest vector.
    - Shorter vectors are zero-padded, and scores saturate at the 64-bit limit.
    - The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = candidates.sparkSession
    queries, candidates = map_concurrently(
        spark, lambda df: materialize(_clean_vectors(df)), (queries, candidates)
    )
    n_queries, n_candidates = map_concurrently(
        spark, lambda df: df.count(), (queries, candidates)
    )
    n_shards = max(
        math.ceil(n_candidates / shard_size), spark.sparkContext.defaultParallelism
    )
    shard_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )

    top_matches = literal_rows(spark, [], f"{_MATCH_SCHEMA}, rank int")
    wave_start = 0
    while wave_start < n_shards:
        wave_end = min(max(wave_start * WAVE_GROWTH, 1), n_shards)
        n_blocks = max(
            math.ceil(n_queries * (wave_end - wave_start) / n_shards / block_size), 1
        )
        thresholds = top_matches.where(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS kth_score", "vec_id AS kth_id"
        )
        sharded_queries = (
            queries.join(thresholds, "vec_id", "left")
            .withColumn(
                "step", F.explode(F.sequence(F.lit(wave_start), F.lit(wave_end - 1)))
            )
            .withColumns(
                {
                    "shard": (shard_id + F.col("step")) % n_shards,
                    "block": F.pmod(F.hash("vec_id"), F.lit(n_blocks)),
                }
            )
        )
        sharded_candidates = candidates.select(
            "*", shard_id.alias("shard"), _explode_range(n_blocks).alias("block")
        )
        cogrouped = sharded_queries.groupBy("shard", "block").cogroup(
            sharded_candidates.groupBy("shard", "block")
        )
        new_matches = cogrouped.applyInArrow(
            partial(_find_better_matches, k), _MATCH_SCHEMA
        )
        top_matches = materialize(
            top_matches.drop("rank")
            .unionByName(new_matches)
            .withColumn("rank", rank)
            .where(F.col("rank") <= k)
        )
        wave_start = wave_end
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.where(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _explode_range(limit: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(limit - 1)))


def _find_better_matches(k: int, queries: pa.Table, shard: pa.Table) -> pa.Table:
    """Return the matches in one shard that outrank each query's current kth match."""
    query_ids = queries["vec_id"].to_numpy()
    kth_scores = queries["kth_score"].fill_null(NO_SCORE).to_numpy()
    kth_ids = queries["kth_id"].fill_null(0).to_numpy()
    top_matches = TopKMatches(k, kth_scores, kth_ids)
    if len(queries) and len(shard):
        width = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, shard)
        )
        candidate_vectors, query_vectors = (
            as_matrix(table["vector"], width) for table in (shard, queries)
        )
        search_shard(
            shard["vec_id"].to_numpy(),
            candidate_vectors,
            query_ids,
            query_vectors,
            top_matches,
        )
    is_better = (top_matches.scores != kth_scores[:, None]) | (
        top_matches.ids != kth_ids[:, None]
    )
    matched_query_ids = query_ids[np.nonzero(is_better)[0]]
    return pa.table(
        {
            "query_id": matched_query_ids,
            "vec_id": top_matches.ids[is_better],
            "score": top_matches.scores[is_better],
        }
    )
