"""Task-local steps of the graph algorithms, each run on one bounded-size block of edges.

Each function is a combiner: it runs to convergence within its block, which saves distributed iterations.
The calling loops merge the per-block results and are correct for any partitioning of the edges.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def in_blocks(
    combine: Callable[[pa.Table], pa.RecordBatch],
    block_size: int,
    batches: Batches,
    together: str | None = None,
) -> Batches:
    """Apply `combine` to a partition in blocks of about `block_size` edges.

    Consecutive edges with the same non-null value in the `together` column are never split across blocks.
    """
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= block_size:
            block = pa.Table.from_batches(buffer)
            num_rows = (
                pc.sum(
                    pc.equal(block[together], block[together][-1]), min_count=0
                ).as_py()
                if together
                else 0
            )
            buffer = block.slice(len(block) - num_rows).to_batches()
            yield combine(block.slice(0, len(block) - num_rows))
    if num_rows:
        yield combine(pa.Table.from_batches(buffer))


def _concat_columns(block: pa.Table, first_col: str, second_col: str) -> np.ndarray:
    return np.concatenate([block[first_col].to_numpy(), block[second_col].to_numpy()])


def union_edges(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Merge edges (a 2 x N array of node indices) into a union-find forest rooted at each tree's lowest index."""
    while True:
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        if not endpoints.size:
            return roots
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed


def local_roots(block: pa.Table) -> pa.RecordBatch:
    """Map each node of the edges `a`-`b` to its `root`: the lowest-priority node in its block-local component."""
    nodes, first_idx, endpoints = np.unique(
        _concat_columns(block, "a", "b"), return_index=True, return_inverse=True
    )
    priority_order = np.argsort(
        _concat_columns(block, "a_lot", "b_lot")[first_idx], kind="stable"
    )
    nodes = nodes[priority_order]
    endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)
    return pa.record_batch(
        {"node": nodes, "root": nodes[union_edges(np.arange(len(nodes)), endpoints)]}
    )


def local_reach(block: pa.Table) -> pa.RecordBatch:
    """Propagate `hops` and `source` from the labelled payers along the block's edges until convergence.

    Returns the minimum hop count and its source for every reachable account, breaking ties by the lowest source.
    """
    accounts, endpoints = np.unique(
        _concat_columns(block, "payer", "payee"), return_inverse=True
    )
    payers, payees = endpoints.reshape(2, -1)
    is_labelled = block["hops"].is_valid()
    sources, source_rank = np.unique(
        block["source"].filter(is_labelled).to_numpy(), return_inverse=True
    )

    # Encode each label as one integer that sorts by hops, then by source.
    hop_cost = max(len(sources), 1)
    unreached = np.iinfo(np.int64).max
    min_cost = np.full(len(accounts), unreached)
    known_hops = block["hops"].filter(is_labelled).to_numpy().astype(np.int64)
    min_cost[payers[is_labelled.to_numpy()]] = known_hops * hop_cost + source_rank

    payer_order = np.argsort(payers, kind="stable")
    offsets = np.searchsorted(payers[payer_order], np.arange(len(accounts) + 1))
    frontier = np.flatnonzero(min_cost != unreached)
    while frontier.size:
        degree = offsets[frontier + 1] - offsets[frontier]
        edges = payer_order[
            np.repeat(offsets[frontier + 1] - degree.cumsum(), degree)
            + np.arange(degree.sum())
        ]
        candidate_cost = min_cost[payers[edges]] + hop_cost
        targets = payees[edges]
        frontier = np.unique(targets[candidate_cost < min_cost[targets]])
        np.minimum.at(min_cost, targets, candidate_cost)

    reached = min_cost != unreached
    hops, source_rank = np.divmod(min_cost[reached], hop_cost)
    labels = {
        "account": accounts[reached],
        "hops": hops.astype(np.int32),
        "source": sources[source_rank],
    }
    return pa.record_batch(labels)
