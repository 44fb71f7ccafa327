"""Test the built-in queries on the sample corpus against SQL and Python references and held-out labels."""

import html
import os
import re
import zlib
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tellerworks.llm import queries, queries_sql
from tests.llm.corpus import make_documents
from tests.rows import row_multiset, index_by_key, values


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


def column(folder, table_name, column_name) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True))


@pytest.fixture(scope="module")
def texts(folder) -> dict:
    return column(folder, "documents", "text")


@pytest.mark.parametrize("query", [queries.top_k_search, queries.substring_dedup])
def test_matches_reference_sql(spark, folder, query):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    result = query(spark, folder)
    expected = connection.sql(getattr(queries_sql, query.__name__.upper()))
    assert result.columns == expected.columns and row_multiset(result) == dict.fromkeys(
        expected.fetchall(), 1
    )


def test_token_counts(spark, folder, texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, queries.TOKENIZER))
    counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = {
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts.items()
    }
    assert set(values(queries.token_counts(spark, folder))) == expected


def test_quality_scores_match_held_out_labels(spark, folder):
    labels = column(folder, "labels", "quality")
    rows = values(queries.quality_scores(spark, folder))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out, _, _ in rows
    )
    errors = [
        score - labels[doc_id]
        for doc_id, held_out, score, _ in rows
        if held_out and doc_id in labels
    ]
    assert sum(abs(error) > 0.5 for error in errors) <= 0.02 * len(errors)
    assert sum(error**2 for error in errors) <= 0.02 * len(errors)


def test_source_mix_assigns_weights_round_robin(spark, folder, texts):
    mix_pdf = queries.source_mix(spark, folder).toArrow().to_pandas()
    source_totals = mix_pdf.groupby("source").agg({"target": "first", "taken": "sum"})
    weights = ([5, 2, 1] * len(source_totals))[: len(source_totals)]
    total_words = sum(len(text.encode().split()) for text in texts.values())
    assert list(source_totals["target"]) == pytest.approx(
        [total_words * weight / sum(weights) for weight in weights]
    )
    assert list(source_totals["taken"]) == pytest.approx(
        list(source_totals["target"]), abs=64
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, folder, texts):
    def normalize(text):
        return re.sub(r"[\W_]+", " ", text.lower()).strip()

    items = [normalize(item) for item in column(folder, "benchmark", "text").values()]
    expected = {
        doc_id: any(map(normalize(text).__contains__, items))
        for doc_id, text in texts.items()
    }
    assert (
        index_by_key(queries.benchmark_leaks(spark, folder), "doc_id", "contaminated")
        == expected
    )
    assert any(expected.values())


def test_line_dedup_preserves_distinct_lines_and_empties_duplicate_documents(
    spark, folder, texts
):
    deduplicated = index_by_key(queries.line_dedup(spark, folder), "doc_id", "text")
    seen = set()
    assert set("\n".join(deduplicated.values()).split("\n")) >= set(
        "\n".join(texts.values()).split("\n")
    )
    for doc_id, text in sorted(texts.items()):
        assert deduplicated[doc_id] == "" or text not in seen or "\n" not in text
        seen.add(text)


def test_secret_spans_are_sorted_by_start_then_rule(spark, folder, texts):
    actual = index_by_key(
        queries.secret_scan(spark, folder), "doc_id", "spans", "base_sha256", "n_assign"
    )
    for doc_id, text in texts.items():
        matches = list(re.finditer('(?i)token = "([0-9a-f]{40})"', text))
        rule_matches = [
            (kind, match)
            for match in matches
            for kind in ("assign", "hex")
            if kind == "assign" or match[1].islower()
        ]
        spans = ",".join(
            f"{kind}:{match.start(0 if kind == 'assign' else 1)}:{match.end(1)}"
            for kind, match in rule_matches
        )
        assert actual[doc_id] == (
            spans,
            sha256(spans.encode()).hexdigest(),
            len(matches),
        )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are made up for the test.
    expected = {
        "😀 API_Key': 'abcd1234' x": "assign:2:21",
        "token=" + "0" * 32: "assign:0:38,hex:6:38",
        "AKIA" + "Z" * 8 + "TOKEN=abcdefgh": "access:0:17,assign:12:26",
        None: "",
    }
    make_documents(spark, expected).write.parquet(str(tmp_path / "documents.parquet"))
    actual = index_by_key(
        queries.secret_scan(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    )
    assert actual == {
        doc_id: (spans, sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(expected.values())
    }


def test_exact_duplicates_share_fingerprint_and_component(spark, folder, texts):
    actual = index_by_key(
        queries.simhash_groups(spark, folder), "doc_id", "fingerprint", "component_id"
    )
    first_id_by_text = {}
    for doc_id, text in sorted(texts.items()):
        assert (
            actual[doc_id] == actual[first_id_by_text.setdefault(text, doc_id)]
            and actual[doc_id][1] <= doc_id
        )
        assert re.fullmatch("[0-9a-f]{16}", actual[doc_id][0])


def test_page_texts_match_article_content(spark, folder):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in column(folder, "pages", "html").items()
    }
    assert (
        index_by_key(queries.page_texts(spark, folder), "page_id", "text") == expected
    )
