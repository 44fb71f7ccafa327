"""Exact substring deduplication: remove passages that occur earlier in the corpus, using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences give every residue modulo the period. Two equal
passages therefore reach a cover position at the same word within one period, wherever they start. This means only
the short anchors at cover positions need to be hashed and compared. Each shared anchor is then expanded to the
windows that contain it, and only those windows are compared in full.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tellerworks.llm.batches import to_utf8_bytes
from tellerworks.llm.documents import document_key, split_contents, unpack_row
from tellerworks.llm.phrases import TEXT_BYTES_PER_BUCKET, PhraseSearch
from tellerworks.plans.reuse import materialize
from tellerworks.plans.sizes import shuffle_partitions

WINDOW_WORDS = 20
# Shorter anchors match by chance, and each false positive causes an unnecessary expansion.
MIN_ANCHOR_WORDS = 8

# Minimal difference covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_RESULT_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": _SPANS_TYPE,
    }
)


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also starts at an earlier position.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same document. Windows are
    compared on the input text, ignoring whitespace differences, and match if more than 96 bits of their digests
    do. Each word is removed with its trailing whitespace. Adds `n_words` (the input word count), `n_removed`, and
    the `removed` spans as zero-based word offsets with exclusive ends.

    - Every row is returned. Texts that are null, empty or shorter than a window are unchanged, and long texts are
      processed in full.
    - Rows with a null id cannot be ordered, so they are unchanged and do not affect other rows.
    - Rows with the same id are treated as one document and have the same word positions removed.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    rows, texts = split_contents(documents, F.col("text"))
    unique_docs = materialize(_deduplicate_by_text(documents))
    repeated_windows = _find_repeated_windows(texts, unique_docs, window)

    is_duplicate = F.isnotnull("key.doc_id") & F.isnull("starts")
    remove_passages_udf = F.arrow_udf(
        lambda *columns: _remove_passages_batch(window, *columns),
        from_arrow_type(_RESULT_TYPE),
    )
    joined = rows.join(texts, "key").join(repeated_windows, "key", "left")
    results = joined.select(
        "row", remove_passages_udf("content", "starts", is_duplicate).alias("result")
    )
    fields = {name: F.col("result")[name] for name in _RESULT_TYPE.names}
    return unpack_row(results, **fields | {"text": fields["text"].cast("string")})


def _deduplicate_by_text(documents: DataFrame) -> DataFrame:
    """Return the first document per distinct text. Exact duplicates repeat every window, so they skip the search."""
    return (
        documents.where(F.isnotnull("doc_id"))
        .groupBy(F.unhex(F.sha2("text", 256)), F.octet_length("text").alias("bytes"))
        .agg(F.min(document_key()).alias("key"))
        .select("key", "key.doc_id", "bytes")
    )


def _find_repeated_windows(
    texts: DataFrame, unique_docs: DataFrame, window: int
) -> DataFrame:
    """Return each unique document's `key` and the `starts` of its windows that also occur earlier."""
    period = max(
        (
            period
            for period in DIFFERENCE_COVERS
            if window - period + 1 >= MIN_ANCHOR_WORDS
        ),
        default=1,
    )
    text_bytes = unique_docs.agg(F.sum("bytes")).first()[0] or 0
    num_buckets = max(
        text_bytes // TEXT_BYTES_PER_BUCKET, shuffle_partitions(texts.sparkSession)
    )
    # Short digests are enough for anchors, since a hash collision only causes an unnecessary expansion.
    anchor_search = PhraseSearch(
        window - period + 1,
        partial(_select_anchor_starts, period),
        num_buckets,
        digest_bits=32,
        report_earliest=True,
    )
    window_search = PhraseSearch(
        window,
        partial(_expand_anchors_to_windows, period),
        num_buckets,
        digest_bits=96,
        report_earliest=False,
    )
    empty_starts = F.array().cast("array<int>")

    def join_texts(selected_docs: DataFrame) -> DataFrame:
        return texts.join(selected_docs, "key").selectExpr(
            "doc_id", "content AS text", "starts AS hints"
        )

    shared_anchors = anchor_search.run(
        join_texts(unique_docs.withColumn("starts", empty_starts))
    )
    repeated_windows = window_search.run(
        join_texts(unique_docs.join(shared_anchors, "doc_id"))
    )
    return unique_docs.join(repeated_windows, "doc_id", "left").select(
        "key", F.coalesce("starts", empty_starts).alias("starts")
    )


def _select_anchor_starts(
    period: int, num_positions: int, _hints: np.ndarray
) -> np.ndarray:
    starts = (
        np.arange(0, num_positions, period)[:, None] + DIFFERENCE_COVERS[period]
    ).ravel()
    return starts[starts < num_positions]


def _expand_anchors_to_windows(
    period: int, num_positions: int, anchor_starts: np.ndarray
) -> np.ndarray:
    """Return the start positions of all windows that contain one of the anchors."""
    return np.flatnonzero(_covered(anchor_starts - period + 1, period, num_positions))


def _covered(starts: np.ndarray, length: int, num_positions: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any interval `[start, start + length)`."""
    start_counts, end_counts = (
        np.bincount(offsets.clip(0, num_positions), minlength=num_positions + 1)
        for offsets in (starts, starts + length)
    )
    return (start_counts - end_counts).cumsum()[:-1] > 0


def _remove_passages_batch(
    window: int, texts: pa.Array, repeated_starts: pa.Array, duplicate_flags: pa.Array
) -> pa.Array:
    results = []
    for text, starts, is_duplicate in zip(
        to_utf8_bytes(texts), repeated_starts, duplicate_flags.to_pylist(), strict=True
    ):
        num_words = len(text.split())
        if is_duplicate and num_words >= window:
            results.append(_remove_words(text, np.ones(num_words, bool)))
        elif starts.is_valid and len(starts):
            results.append(
                _remove_words(
                    text, _covered(starts.values.to_numpy(), window, num_words)
                )
            )
        else:
            results.append(
                (text if texts[len(results)].is_valid else None, num_words, 0, [])
            )
    return pa.array(results, _RESULT_TYPE)


def _remove_words(text: bytes, is_removed: np.ndarray) -> tuple:
    """Remove the words flagged in `is_removed` and return a tuple matching `_RESULT_TYPE`."""
    raw_bytes = np.frombuffer(text, np.uint8)
    in_word = (raw_bytes != 0x20) & ((raw_bytes < 0x09) | (raw_bytes > 0x0D))
    word_offsets = np.r_[
        np.flatnonzero(np.diff(in_word, prepend=False))[::2], len(text)
    ]
    span_bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    retained_ranges = (
        np.r_[0, word_offsets[span_bounds], len(text)].reshape(-1, 2).tolist()
    )
    removed_spans = list(map(tuple, span_bounds.reshape(-1, 2).tolist()))
    return (
        b"".join(text[start:end] for start, end in retained_ranges),
        len(is_removed),
        np.count_nonzero(is_removed),
        removed_spans,
    )
