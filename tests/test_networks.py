"""Tests for transfer graph algorithms against a reference BFS. Small block sizes exercise the iterative path."""

import random
from decimal import Decimal
from itertools import pairwise
from unittest.mock import Mock

import pytest

from tellerworks.operators import networks
from tellerworks.operators.networks import exposure_hops, transfer_rings
from tellerworks.plans.frames import literal_rows
from tests.rows import index_by_key


def network(chain_length: int) -> list[tuple[int, int]]:
    """Build an edge list with a chain in ID order, a hub, a cycle with a duplicate edge, and random edges."""
    rng = random.Random(9)
    edges = [(node, node + 1) for node in range(1000, 1000 + chain_length)]
    edges += [(-5, leaf) for leaf in range(100, 180)] + [(1, 2), (2, 3), (3, 1), (3, 1)]
    return edges + [tuple(rng.sample(range(170, 260), 2)) for _ in range(60)]


def make_transfers(spark, edges):
    return literal_rows(
        spark,
        [(*edge, Decimal(1)) for edge in edges],
        "payer long, payee long, amount decimal(20,2)",
    )


def search(edges, sources) -> dict[int, tuple[int, int]]:
    visited = {source: (0, source) for source in sources}
    while frontier := sorted(
        (
            (visited[src], dst)
            for src, dst in edges
            if src in visited and dst not in visited
        ),
        reverse=True,
    ):
        visited |= {account: (hops + 1, source) for (hops, source), account in frontier}
    return visited


@pytest.mark.parametrize("block_size", [120, 10_000])
def test_rings_match_connected_components(spark, block_size):
    edges = network(chain_length=300)
    expected = {}
    for account in sorted({account for edge in edges for account in edge}):
        if account not in expected:
            component = search(edges + [edge[::-1] for edge in edges], [account])
            expected |= dict.fromkeys(
                component,
                (
                    account,
                    len(component),
                    sum(payer in component for payer, _ in edges),
                ),
            )
    rings_df = transfer_rings(make_transfers(spark, edges), block_size)
    assert (
        index_by_key(rings_df, "account_id", "ring_id", "ring_accounts", "ring_amount")
        == expected
    )


@pytest.mark.parametrize(("block_size", "chain_length"), [(40, 7), (10_000, 300)])
def test_hops_use_shortest_directed_path_and_break_ties_by_lowest_source_id(
    spark, block_size, chain_length
):
    edges = network(chain_length)
    sources = [-5, 2, 175, 200, 1000, 5000]
    sources_df = literal_rows(
        spark, [(source,) for source in sources * 2], "account_id long"
    )
    hops_df = exposure_hops(make_transfers(spark, edges), sources_df, block_size)
    assert index_by_key(hops_df, "account_id", "hops", "source_account_id") == search(
        edges, sources
    )


def test_iteration_count_is_bounded_for_long_chain_with_random_ids(spark, monkeypatch):
    accounts = random.Random(10).sample(range(5000), 1400)
    chain = accounts[:200]
    unreachable = accounts[200:]
    edges = [*pairwise(chain), *zip(unreachable[::2], unreachable[1::2], strict=True)]
    monkeypatch.setattr(
        networks, "_advance", advance_spy := Mock(wraps=networks._advance)
    )
    hops_df = exposure_hops(
        make_transfers(spark, edges),
        literal_rows(spark, [chain[:1]], "account_id long"),
        250,
    )
    assert index_by_key(hops_df, "account_id", "hops", "source_account_id") == search(
        edges, chain[:1]
    )
    assert advance_spy.call_count <= networks.STEPS_PER_REGROUPING + 1


def test_empty_graph_has_no_rings_and_reaches_only_sources(spark):
    assert transfer_rings(make_transfers(spark, [])).isEmpty()
    hops_df = exposure_hops(
        make_transfers(spark, []), literal_rows(spark, [(4,)], "account_id long")
    )
    assert index_by_key(hops_df, "account_id", "hops") == {4: 0}
