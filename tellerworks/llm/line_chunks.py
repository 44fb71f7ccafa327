"""Deduplicate multi-line spans using overlapping content-defined chunks and native Spark functions.

A chunk extends from one non-blank line to the next. Boundaries do not depend on context, so a span of lines is
fully covered by the same chunks wherever it appears. Chunks are first compared by hash, and only candidate
duplicates are shuffled in full and compared byte by byte. Both comparisons are aggregations with a map-side
combine, so even a chunk found in a third of all documents reaches its reducer only once per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerworks.llm.documents import let, split_contents, unpack_row

_NOT_BLANK = r"\S"


def split_into_chunks(text: Column) -> Column:
    """Split `text` into overlapping chunks, each starting with the last line of the previous one."""
    return let(
        _compute_chunk_bounds(text),
        lambda content: F.transform(
            _chunk_numbers(content), lambda n: _get_chunk_text(content, n)
        ),
    )


def remove_repeated_chunks(documents: DataFrame) -> DataFrame:
    """Remove from `text` every multi-line span that is a byte-for-byte duplicate of an earlier span.

    Spans are ordered by `doc_id`, then by start position, so the first occurrence of a non-blank line is always
    kept. Lines are split on line feeds, and a span starts and ends with a non-blank line; a single duplicate line
    is not removed. Blank lines around a span are kept unless nothing else remains.
    Adds `n_chunks` and `n_removed_chunks`, which count the overlapping chunks from `split_into_chunks`.

    - Every row is returned, even if all its text is removed. Null text stays null and has no chunks.
    - Null ids sort first, and different texts with the same id are ordered by hash.
    - Rows with the same id and text are treated as one document and get the same result.
    """
    rows, chunked = split_contents(documents, _compute_chunk_bounds(F.col("text")))
    content = F.col("content")
    empty_array = F.array().cast("array<int>")
    chunk_numbers = _chunk_numbers(content)

    by_hash = _explode_chunks(chunked, chunk_numbers).groupBy(F.xxhash64("chunk"))
    unique_chunks = by_hash.agg(
        F.min("place").alias("place"), F.count("*").alias("times")
    ).where("times = 1")
    with_candidates = chunked.join(
        _collect_by_document(unique_chunks, "lone"), "key", "left"
    ).withColumn(
        "suspects", F.array_except(chunk_numbers, F.coalesce("lone", empty_array))
    )
    first_seen = (
        _explode_chunks(with_candidates, F.col("suspects"))
        .groupBy("chunk")
        .agg(F.min("place").alias("place"))
    )
    with_removals = with_candidates.join(
        _collect_by_document(first_seen, "earliest"), "key", "left"
    ).withColumn(
        "removed", F.array_except("suspects", F.coalesce("earliest", empty_array))
    )

    return unpack_row(
        rows.join(with_removals, "key"),
        text=_remove_chunks(content, F.col("removed")),
        n_chunks=F.zeroifnull(F.array_size(chunk_numbers)),
        n_removed_chunks=F.zeroifnull(F.array_size("removed")),
    )


def _compute_chunk_bounds(text: Column) -> Column:
    """Return a struct of the text's `lines` and `bounds`, the indices of the lines where chunks start and end."""

    def with_bounds(lines: Column) -> Column:
        bounds = F.filter(_array_indices(lines), lambda i: lines[i].rlike(_NOT_BLANK))
        return F.struct(lines.alias("lines"), bounds.alias("bounds"))

    return let(F.split(text, "\n"), with_bounds)


def _chunk_numbers(content: Column) -> Column:
    return F.array_remove(_array_indices(content["bounds"]), 0)


def _line_numbers(content: Column, chunk_number: Column) -> Column:
    return F.sequence(
        content["bounds"][chunk_number - 1], content["bounds"][chunk_number]
    )


def _get_chunk_text(content: Column, chunk_number: Column) -> Column:
    return _join_lines(content, _line_numbers(content, chunk_number))


def _join_lines(content: Column, line_numbers: Column) -> Column:
    return F.concat_ws("\n", F.transform(line_numbers, lambda i: content["lines"][i]))


def _remove_chunks(content: Column, chunk_numbers: Column) -> Column:
    removed_lines = F.flatten(
        F.transform(chunk_numbers, lambda n: _line_numbers(content, n))
    )
    all_removed = (F.array_size(chunk_numbers) > 0) & (
        F.array_size(F.array_except(content["bounds"], removed_lines)) == 0
    )
    remaining_text = _join_lines(
        content, F.array_except(_array_indices(content["lines"]), removed_lines)
    )
    return F.when(all_removed, "").when(content["lines"].isNotNull(), remaining_text)


def _explode_chunks(chunked: DataFrame, chunk_numbers: Column) -> DataFrame:
    """Return one row per selected chunk, with its text (`chunk`) and location (`place`)."""
    chunks = F.transform(
        chunk_numbers,
        lambda n: F.struct(
            n.alias("number"), _get_chunk_text(F.col("content"), n).alias("chunk")
        ),
    )
    return chunked.select("key", F.inline(chunks)).select(
        "chunk", F.struct("key", "number").alias("place")
    )


def _collect_by_document(locations: DataFrame, output_col: str) -> DataFrame:
    return locations.groupBy(F.col("place.key").alias("key")).agg(
        F.collect_list("place.number").alias(output_col)
    )


def _array_indices(array: Column) -> Column:
    return F.transform(array, lambda _, i: i)
