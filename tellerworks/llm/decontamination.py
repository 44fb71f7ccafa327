"""Benchmark decontamination: find documents containing a fuzzy match of a benchmark item or a long part of one."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tellerworks.llm.batches import decode_texts, iter_slices
from tellerworks.llm.documents import unpack_row, pack_row
from tellerworks.llm.qgram_filter import MatchConfig, ProbeIndex
from tellerworks.plans.reuse import materialize

# An index over this many characters takes about 150 MB.
CHARACTERS_PER_PASS = 2_000_000

_LEAKS_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    characters_per_pass: int = CHARACTERS_PER_PASS,
) -> DataFrame:
    """Add a `leaks` column with the `item_id` and best-match `edits` of each benchmark item found in `text`.

    `benchmark` has `item_id` and `text` columns; see `MatchConfig` for the match criteria. The benchmark index is
    broadcast, so the corpus is never shuffled. Items are indexed in batches that end once they reach
    `characters_per_pass`, and each batch takes one pass over the corpus.

    - Each row is searched independently and in full, regardless of its id. Null or empty text has no leaks.
    - Null items, very short items and an empty benchmark match nothing. Duplicate items count once.
    - Leaks are sorted by `item_id`, nulls first.
    """
    with_leaks = documents.select(
        pack_row(), F.array().cast(from_arrow_type(_LEAKS_TYPE)).alias("leaks")
    )
    for batch_index, items in enumerate(
        _iter_benchmark_batches(benchmark, characters_per_pass)
    ):
        if batch_index:
            with_leaks = materialize(with_leaks)
        with_leaks = with_leaks.withColumn(
            "leaks", F.concat("leaks", _build_leaks_column(with_leaks, items, config))
        )
    return unpack_row(with_leaks, leaks=F.sort_array("leaks"))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that contain no benchmark item, unchanged. See `find_leaks`."""
    return unpack_row(
        find_leaks(documents.select(pack_row(), "text"), benchmark, config).where(
            F.size("leaks") == 0
        )
    )


def _iter_benchmark_batches(
    benchmark: DataFrame, target_chars: int
) -> Iterator[list[Row]]:
    items = (
        benchmark.where(F.isnotnull("text"))
        .select(F.col("item_id").cast("long"), "text")
        .distinct()
    )
    batch, num_chars = [], 0
    for item in materialize(items).toLocalIterator():
        batch.append(item)
        num_chars += len(item.text) + 1
        if num_chars >= target_chars:
            yield batch
            batch, num_chars = [], 0
    if batch:
        yield batch


def _build_leaks_column(df: DataFrame, items: list[Row], config: MatchConfig) -> Column:
    item_ids, texts = zip(*items, strict=True)
    broadcast_index = df.sparkSession.sparkContext.broadcast(
        (item_ids, ProbeIndex(texts, config))
    )

    @F.arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def search(batch: pa.Array) -> pa.Array:
        ids, index = broadcast_index.value
        results = (
            matches
            for rows in iter_slices(batch)
            for matches in index.search(decode_texts(batch[rows]))
        )
        return pa.array(
            [
                [(ids[item], edits) for item, edits in matches.items()]
                for matches in results
            ],
            _LEAKS_TYPE,
        )

    return search("row.text")
