"""Test exact top-k search against a brute-force reference."""

import math

import numpy as np
from pyspark.sql import functions as F

from tellerworks.llm.ball_tree import NO_SCORE, BallTree, TopKMatches, search_shard
from tellerworks.llm.top_k import quantize, top_k
from tellerworks.plans.frames import literal_rows
from tests.llm.corpus import with_colliding_columns
from tests.rows import values


def vectors(spark, rows):
    return literal_rows(spark, rows, "vec_id long, vector array<long>")


def brute_force(queries, candidates, k):
    return sorted(
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in queries
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-math.sumprod(query, vector), vec_id)
                for vec_id, vector in candidates
                if vec_id != query_id
            )[:k],
            1,
        )
    )


def test_matches_brute_force_with_many_shards_blocks_and_ties(spark, as_if_large):
    points = np.random.default_rng(0).integers(-3, 4, (600, 5))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist(), start=-20))
    matches_df = top_k(
        vectors(spark, rows[::7]),
        vectors(spark, rows),
        k=4,
        shard_size=30,
        block_size=25,
    )
    assert sorted(values(matches_df)) == brute_force(rows[::7], rows, 4)


def test_ball_tree_is_exact_and_prunes_with_known_kth_score():
    rng = np.random.default_rng(1)
    points = rng.integers(-200, 200, (30, 16))[
        rng.integers(30, size=3000)
    ] + rng.integers(-5, 6, (3000, 16))
    ids = np.arange(3000)
    tree = BallTree(np.arange(3000), points, leaf_size=16)
    matches = TopKMatches(3, np.full(20, NO_SCORE), np.zeros(20, np.int64))
    tree.search(ids[:20], points[:20], matches)
    rows = list(enumerate(points.tolist()))
    assert matches.ids.ravel().tolist() == [
        match[2] for match in brute_force(rows[:20], rows, 3)
    ]
    assert (
        tree.search(
            ids[:20],
            points[:20],
            TopKMatches(3, matches.scores[:, -1], matches.ids[:, -1]),
        )
        < 20 * 3000 / 3
    )


def test_skips_duplicate_vectors_that_cannot_reach_top_k():
    points = np.random.default_rng(2).integers(-9, 10, (3000, 8))
    points[40:] = 9
    ids = np.random.default_rng(3).permutation(3000)
    query_indices = np.r_[0:5, np.argsort(ids)[:15]]
    matches = TopKMatches(3, np.full(20, NO_SCORE), np.zeros(20, np.int64))
    assert search_shard(
        ids, points, ids[query_indices], points[query_indices], matches
    ) <= 20 * (40 + 4)
    rows = list(zip(ids.tolist(), points.tolist(), strict=True))
    assert matches.ids.tolist() == [
        [match[2] for match in brute_force([rows[i]], rows, 3)] for i in query_indices
    ]


def test_finds_matches_with_scores_below_int64_range():
    matches = TopKMatches(2, np.full(1, NO_SCORE), np.zeros(1, np.int64))
    BallTree(np.arange(1, 5), np.full((4, 1), -(2**40)), leaf_size=1).search(
        np.zeros(1), np.array([[2**40]]), matches
    )
    assert matches.ids.tolist() == [[1, 2]]


def test_handles_edge_case_vectors(spark):
    large_value = 2**31 + 1
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
        (6, [large_value, 0]),
    ]
    candidates_df = with_colliding_columns(vectors(spark, rows))
    queries_df = vectors(
        spark, [(1, [1, 2]), (4, None), (7, [large_value, 1]), (8, [2**62, 0])]
    )
    matches_by_query = {}
    for query_id, _, *match in sorted(values(top_k(queries_df, candidates_df, k=9))):
        matches_by_query.setdefault(query_id, []).append(tuple(match))
    assert matches_by_query == {
        1: [(6, large_value), (2, 3), (3, 0)],
        7: [(6, large_value**2), (2, 3 * large_value), (1, large_value + 2), (3, 0)],
        8: [(2, 2**63 - 1), (6, 2**63 - 1), (1, 2**62), (3, 0)],
    }


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        values(top_k(non_empty_df, empty_df, 3))
        == values(top_k(empty_df, non_empty_df, 3))
        == []
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = literal_rows(
        spark, [([0.5, -0.001, math.nan, -math.inf, None],)], "embedding array<float>"
    )
    assert values(df.select(quantize(F.col("embedding"), 256))) == [
        [128, -1, None, None, None]
    ]
