"""Helpers for passing a document's input columns through an operator, isolated from its intermediate columns."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, exactly as in `bytes.split`.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class SplitDocuments(NamedTuple):
    """Documents split into narrow `rows` (`key`, `row`) and large `contents` (`key`, `content`; unique by key)."""

    rows: DataFrame
    contents: DataFrame


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def document_key() -> Column:
    """Build a composite key that identifies documents even with null or duplicate ids. It sorts by id, nulls first.

    The fields are nullable to match their schema once written. Otherwise a join with persisted keys would add a
    cast and another shuffle.
    """
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: long, digest: long>"
    )


def pack_row(without_text: bool = False) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    row = F.struct("*")
    return (row.withField("text", F.lit("")) if without_text else row).alias("row")


def unpack_row(packed_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the `row` struct into columns, adding `result_columns` or replacing columns of the same name."""
    row = F.col("row")
    for name, value in result_columns.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")


def split_contents(documents: DataFrame, content: Column) -> SplitDocuments:
    """Separate the text, represented by the `content` expression, from the other columns.

    The contents are shuffled once, and every join on `key` in the same query reuses that shuffle.
    """
    key = document_key().alias("key")
    rows = documents.select(key, pack_row(without_text=True))
    return SplitDocuments(
        rows,
        documents.select(key, content.alias("content"))
        .repartition("key")
        .dropDuplicates(["key"]),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]
