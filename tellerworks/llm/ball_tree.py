"""Exact maximum inner product search over one shard of integer vectors, for a batch of queries."""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 128

# Sentinels: the two smallest int64 values rank below every real score.
EXCLUDED = np.iinfo(np.int64).min
NO_SCORE = EXCLUDED + 1


class Ball(NamedTuple):
    """A tree node whose `rows` lie within `radius` of `centre`. `halves` holds its children and is empty for a leaf."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple


class TopKMatches:
    """The running top `k` matches per query, best first. Unfilled slots hold the threshold score and id."""

    def __init__(self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray):
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a score matrix into the top k. Its rows correspond to `query_rows` and its columns to `ids`."""
        can_improve = scores.max(axis=1) >= self.scores[query_rows, -1]
        query_rows = query_rows[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self.ids[query_rows], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_rows], scores])
        best = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        self.scores[query_rows], self.ids[query_rows] = np.take_along_axis(
            scores, best, 1
        ), np.take_along_axis(ids, best, 1)


class BallTree:
    """A ball tree over vectors. Scores within a node are at most `dot(query, centre) + norm(query) * radius`."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ):
        self._ids = ids
        self._vectors = vectors
        self._leaf_size = leaf_size
        self._root = self._enclose(np.arange(len(ids)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKMatches
    ) -> int:
        """Update `top_k` in place, excluding self-matches, and return the number of scores computed.

        Nodes are visited best-first by upper bound, and pruned for queries whose kth score exceeds that bound.
        """
        points = queries.astype(float)
        norms = np.linalg.norm(points, axis=1)
        tiebreaker, num_scored = count(), 0
        heap = [
            (
                0.0,
                next(tiebreaker),
                self._root,
                np.arange(len(queries)),
                np.full(len(queries), np.inf),
            )
        ]
        while heap:
            *_, node, query_rows, bounds = heapq.heappop(heap)
            query_rows = query_rows[bounds >= top_k.scores[query_rows, -1]]
            if not query_rows.size:
                continue
            for child in node.halves:
                bounds = np.maximum(
                    points[query_rows] @ child.centre
                    + norms[query_rows] * child.radius,
                    NO_SCORE,
                )
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, query_rows, bounds)
                )
            if not node.halves:
                scores = _inner_products(queries[query_rows], self._vectors[node.rows])
                scores[query_ids[query_rows, None] == self._ids[node.rows]] = EXCLUDED
                top_k.offer(query_rows, self._ids[node.rows], scores)
                num_scored += scores.size
        return num_scored

    def _enclose(self, rows: np.ndarray) -> Ball:
        """Build the subtree for `rows`, splitting at the median along the axis between two distant points."""
        points = self._vectors[rows].astype(float)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        rounding_tolerance = 1e-9 * (distances.max() + np.linalg.norm(centre))
        children = ()
        if len(rows) > self._leaf_size:
            farthest = points[distances.argmax()]
            opposite = points[np.linalg.norm(points - farthest, axis=1).argmax()]
            projection_order = np.argsort(points @ (opposite - farthest))
            children = tuple(
                self._enclose(child_rows)
                for child_rows in np.array_split(rows[projection_order], 2)
            )
        return Ball(rows, centre, distances.max() + rounding_tolerance, children)


def search_shard(
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    top_k: TopKMatches,
) -> int:
    """Run `BallTree.search` after dropping duplicate vectors that cannot reach the top k.

    Identical vectors tie for every query, so only their `k` smallest ids are needed, plus one to replace a self-match.
    """
    max_copies = top_k.ids.shape[1] + 1
    order = np.lexsort((ids, *vectors.T))
    is_redundant = (vectors[order[max_copies:]] == vectors[order[:-max_copies]]).all(
        axis=1
    )
    rows = np.r_[order[:max_copies], order[max_copies:][~is_redundant]]
    return BallTree(ids[rows], vectors[rows]).search(query_ids, queries, top_k)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, falling back to Python integers if float64 could lose precision."""
    a, b = left.astype(float), right.astype(float)
    if np.abs(a).max(initial=0) * np.abs(b).sum(axis=1).max() < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = left.astype(object) @ right.astype(object).T
    return exact.clip(NO_SCORE + 1, np.iinfo(np.int64).max).astype(np.int64)
