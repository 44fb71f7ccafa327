"""Test the q-gram filter against brute-force edit distance, and decontamination on injected benchmark items."""

import random

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tellerworks.llm import qgram_filter
from tellerworks.llm.decontamination import drop_contaminated, find_leaks
from tellerworks.llm.qgram_filter import MatchConfig, ProbeIndex
from tellerworks.plans.frames import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    with_colliding_columns,
)
from tests.rows import row_multiset, index_by_key, values


def min_edit_distance(probe, text):
    costs = [0] * (len(text) + 1)
    for row, probe_char in enumerate(probe, 1):
        previous_costs, costs = costs, [row]
        for column, text_char in enumerate(text):
            costs.append(
                min(
                    previous_costs[column] + (probe_char != text_char),
                    previous_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def min_window_edit_distance(item, text, window_length):
    windows = sliding_window_view(np.array(list(item)), min(window_length, len(item)))
    text_chars = np.array(list(text))
    columns = np.arange(len(text) + 1)
    costs = np.zeros((len(windows), len(columns)), int)
    for probe_chars in windows.T:
        previous_costs, costs = costs, costs + 1
        costs[:, 1:] = np.minimum(
            costs[:, 1:], previous_costs[:, :-1] + (probe_chars[:, None] != text_chars)
        )
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
    return costs.min()


def add_typos(text, edits, rng):
    """Apply `edits` random deletions, substitutions or insertions to `text`."""
    for _ in range(edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "c", "c" + text[position]])
            + text[position + 1 :]
        )
    return text


def make_benchmark(spark, rows):
    return literal_rows(spark, rows, "item_id long, text string")


@pytest.mark.parametrize("hits_per_step", [50, 10**6])
def test_qgram_filter_matches_brute_force(monkeypatch, hits_per_step):
    monkeypatch.setattr(qgram_filter, "_HITS_PER_STEP", hits_per_step)
    rng = random.Random(hits_per_step)

    def random_string(length):
        return "".join(rng.choices("abé", k=length))

    items = [*(random_string(rng.randint(14, 40)) for _ in range(8)), "a" * 30]
    texts = [
        random_string(n % 23)
        + add_typos(rng.choice(items), n % 9, rng)
        + random_string(n % 5)
        for n in range(200)
    ]
    texts += ["", "a" * 200, items[0][:9], items[0][9:]]
    expected = [
        {
            n: edits
            for n, item in enumerate(items)
            if (edits := min_edit_distance(item, text)) <= len(item) * 15 // 100
        }
        for text in texts
    ]
    config = MatchConfig(probe_length=40, shortest_item=14, error_rate=0.15, q=4)
    assert ProbeIndex(items, config).search(texts) == expected
    assert 50 < sum(map(bool, expected)) < 190


@pytest.mark.parametrize("edits", [0, 10, 11])
def test_finds_excerpt_within_edit_limit_at_every_offset(edits):
    item = "".join(random.Random(0).choices("abcdefghijklmnop", k=233))
    texts = []
    for offset in range(134):
        # Space the synthetic typos so that they corrupt as many q-grams as possible.
        excerpt = list(item[offset : offset + 100])
        excerpt[7 : 8 * edits : 8] = "z" * edits
        texts.append("y" * (offset % 13) + "".join(excerpt) + "y" * (offset % 3))
    assert all(min_window_edit_distance(item, text, 100) == edits for text in texts)
    assert ProbeIndex([item], MatchConfig()).search(texts) == [
        {0: edits} if edits <= 10 else {}
    ] * len(texts)


@pytest.mark.parametrize("per_step", [50, 10**6])
def test_long_item_excerpts_match_sliding_window_brute_force(monkeypatch, per_step):
    monkeypatch.setattr(qgram_filter, "_HITS_PER_STEP", per_step)
    monkeypatch.setattr(qgram_filter, "_PROBES_PER_STEP", per_step, raising=False)
    rng = random.Random(per_step)
    items = [
        *("".join(rng.choices("abdé", k=size)) for size in (600, 90, 41, 25)),
        "ab" * 30,
    ]
    texts = []
    for n in range(120):
        item = rng.choice(items)
        start = rng.randrange(max(len(item) - 38, 1))
        texts.append(
            "d" * (n % 7)
            + add_typos(item[start : start + rng.randint(35, 55)], n % 10, rng)
        )
    texts.insert(0, items[0][-40:])
    max_edits = [min(len(item), 40) * 15 // 100 for item in items]
    distances = (
        [min_window_edit_distance(item, text, 40) for item in items] for text in texts
    )
    expected = [
        {n: edits for n, edits in enumerate(row) if edits <= max_edits[n]}
        for row in distances
    ]
    config = MatchConfig(probe_length=40, shortest_item=14, error_rate=0.15, q=4)
    assert ProbeIndex(items, config).search(texts) == expected
    assert 30 < sum(map(bool, expected)) < 115


@pytest.mark.parametrize("characters_per_pass", [200, 10**6])
def test_find_leaks_flags_only_contaminated_documents(spark, characters_per_pass):
    short_item = generate_text("short", 12)
    long_item = generate_text("long", 120)
    benchmark = make_benchmark(
        spark,
        [
            (1, short_item),
            (1, short_item),
            (2, long_item),
            (3, "Yes."),
            (4, None),
            (5, ""),
            (None, short_item),
        ],
    )
    cases = {
        100: (f"{generate_text(1, 200_000)} {short_item}", [None, 1]),
        101: (long_item.upper().replace(" ", ",\n"), [2]),
        102: (
            f"{generate_text(2, 30)} {add_typos(long_item, 40, random.Random(0))}",
            [2],
        ),
        103: (f"{long_item[213:365]} {short_item}", [None, 1, 2]),
        104: (f"Yes. {long_item[:60]} {generate_text(3, 300)}", []),
    }
    documents = make_documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            *((doc_id, text) for doc_id, (text, _) in cases.items()),
        ],
    )
    actual = index_by_key(
        find_leaks(documents, benchmark, characters_per_pass=characters_per_pass),
        "doc_id",
        "leaks.item_id",
    )
    assert actual == dict.fromkeys(range(len(EDGE_CASE_TEXTS)), []) | {
        doc_id: ids for doc_id, (_, ids) in cases.items()
    }


def test_drop_contaminated_preserves_clean_rows(spark):
    item = generate_text("item", 20)
    documents = with_colliding_columns(
        make_documents(
            spark, [(1, item), (1, "clean"), (1, "clean"), (None, item), (None, None)]
        )
    )
    clean_documents = drop_contaminated(documents, make_benchmark(spark, [(1, item)]))
    assert clean_documents.columns == documents.columns and row_multiset(
        clean_documents, "doc_id", "text"
    ) == {(1, "clean"): 2, (None, None): 1}
    assert_colliding_columns_preserved(clean_documents)
    for benchmark_rows in ([], [(1, "short")]):
        assert (
            drop_contaminated(documents, make_benchmark(spark, benchmark_rows)).count()
            == 5
        )
    assert (
        values(
            drop_contaminated(
                make_documents(spark, []), make_benchmark(spark, [(1, item)])
            )
        )
        == []
    )


def test_rejects_config_that_allows_false_negatives():
    with pytest.raises(ValueError, match="q-gram"):
        MatchConfig(error_rate=0.2, q=8)
