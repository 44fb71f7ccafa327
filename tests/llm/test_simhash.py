"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tellerworks.llm.hamming_tiles import agreement_masks, link_fingerprints
from tellerworks.llm.simhash import SimHash, drop_near_duplicates, group_near_duplicates
from tellerworks.plans.frames import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    with_colliding_columns,
)
from tests.rows import row_multiset, index_by_key, values


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def flip_random_bits(bits, count, rng):
    return to_signed_int64(bits ^ sum(1 << bit for bit in rng.sample(range(64), count)))


@pytest.mark.parametrize("group_size", [100, 10**6])
def test_tiled_components_match_brute_force(spark, as_if_large, group_size):
    rng = random.Random(0)
    nodes = [
        0,
        15,
        255,
        -1,
        -16,
        *(to_signed_int64(rng.getrandbits(64)) for _ in range(200)),
    ]
    for _ in range(500):
        nodes.append(
            flip_random_bits(rng.choice(nodes), rng.choice([0, 1, 4, 4, 5]), rng)
        )
    fingerprints_df = literal_rows(spark, zip(nodes), "fingerprint long")
    edges = values(
        link_fingerprints(
            fingerprints_df, radius=4, tile_size=37, group_size=group_size
        )
    )
    assert find_components(nodes, edges) == find_components(
        nodes, find_near_duplicate_pairs(nodes)
    )


def test_dense_cluster_produces_minimal_edge_count(spark):
    fingerprints = [
        to_signed_int64(1 << a | 1 << b) for a, b in combinations(range(64), 2)
    ]
    edges = values(
        link_fingerprints(
            literal_rows(spark, zip(fingerprints), "fingerprint long"), radius=4
        )
    )
    assert len(edges) == len(fingerprints) - 1


@pytest.mark.parametrize(
    ("radius", "groups"), [(0, 1), (0, 50), (4, 1), (4, 50), (4, 10**6), (7, 10**4)]
)
def test_fingerprints_within_radius_match_on_at_least_one_mask(radius, groups):
    rng = random.Random(0)
    masks = agreement_masks(radius, groups)
    for _ in range(2_000):
        differing_bits = flip_random_bits(0, radius, rng)
        assert any(differing_bits & mask == 0 for mask in masks)


def test_assigns_fingerprint_and_min_doc_id_of_component(spark):
    base = generate_text("base", 600)
    texts = [
        *(generate_text(n, 30) for n in range(20)),
        *(f"{base} {generate_text(n, n % 7)}" for n in range(30)),
        *EDGE_CASE_TEXTS,
    ]
    texts += ["A b\tC", "a B c", "É", "é", "a b c d e", generate_text("long", 40_000)]
    fingerprints = list(map(plain_fingerprint, texts))
    components = find_components(fingerprints, find_near_duplicate_pairs(fingerprints))
    expected = {
        doc_id: (fingerprint, min(map(fingerprints.index, components[fingerprint])))
        for doc_id, fingerprint in enumerate(fingerprints)
    }
    assert max(map(len, components.values())) > 5
    assert (
        index_by_key(
            group_near_duplicates(make_documents(spark, texts)),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_keeps_exactly_one_row_per_group(spark, as_if_large):
    base = generate_text("base", 600)
    rows = [
        (5, base),
        (3, f"{base} more"),
        (3, f"{base} more"),
        (None, base),
        (None, "alone"),
        (7, None),
        (8, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(make_documents(spark, rows)), SimHash(radius=6)
    )
    assert row_multiset(deduplicated_df, "doc_id", "text") == {
        (3, f"{base} more"): 1,
        (None, "alone"): 1,
        (7, None): 1,
    }
    assert_colliding_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert values(group_near_duplicates(make_documents(spark, []))) == []
