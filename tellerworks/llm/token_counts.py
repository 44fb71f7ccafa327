"""Compute exact token counts without materializing token ids, encoding each distinct pre-token once per corpus."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerworks.llm.batches import Batches, decode_texts, iter_slices
from tellerworks.llm.documents import document_key
from tellerworks.llm.vocabularies import read_vocabulary
from tellerworks.plans.reuse import materialize

# Together, these limits cap the size of the broadcast table.
MAX_COMMON_PRE_TOKENS = 2**19
MAX_COMMON_PRE_TOKEN_BYTES = 64

_SLICE_BYTES = 2 * 2**20


def count_tokens(
    documents: DataFrame, tokenizer_file: str, common_limit: int = MAX_COMMON_PRE_TOKENS
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes` and `n_tokens`. See `read_vocabulary` for supported tokenizer files.

    Counts match the tokenizer's own library with no added tokens, truncation or padding. Special token strings in
    the text follow that library's default handling. Only the driver reads `tokenizer_file`.

    Up to `common_limit` of the most frequent pre-tokens are broadcast-joined to the per-document frequencies to
    avoid shuffling hot keys. The rest use a shuffle join.

    Null or empty text has zero bytes and tokens, and long texts are counted in full. Every row is returned,
    including duplicates and rows with null ids, so the counts sum to the table total. Other columns are ignored.
    """
    rule, token_counter = map(
        documents.sparkSession.sparkContext.broadcast, read_vocabulary(tokenizer_file)
    )
    texts = documents.select(document_key().alias("key"), "text").select(
        "key.*", "text"
    )

    batch_frequencies = texts.select("text").mapInArrow(
        partial(_count_pre_tokens, rule), "pre_token string, uses long"
    )
    corpus_frequencies = batch_frequencies.groupBy("pre_token").agg(
        F.sum("uses").alias("uses")
    )
    vocabulary = materialize(
        corpus_frequencies.withColumn(
            "pieces", _pieces(F.col("pre_token"), token_counter)
        )
    )
    is_common = _is_common(vocabulary, common_limit)
    common_pre_tokens, rare_pre_tokens = (
        vocabulary.where(condition).drop("uses")
        for condition in (is_common, ~is_common)
    )

    frequency = F.col("uses")
    partial_counts = (
        texts.mapInArrow(
            partial(_count_pre_tokens_per_document, rule),
            "doc_id long, digest long, pre_token string, uses long",
        )
        .join(F.broadcast(common_pre_tokens), "pre_token", "left")
        .groupBy(
            "doc_id",
            "digest",
            F.when(F.isnull("pieces"), F.col("pre_token")).alias("pending"),
        )
        .agg(
            F.sum(frequency * F.coalesce("pieces", F.lit(1))).alias("uses"),
            F.count_if(F.col("pre_token") == "").alias("copies"),
        )
    )
    # Rows with a null `pending` never match. Salt their join key to avoid skewing a single task.
    join_key = F.coalesce("pending", F.hash("doc_id", "digest").cast("string"))
    token_counts = (
        partial_counts.join(
            rare_pre_tokens,
            (join_key == F.col("pre_token")) & F.isnotnull("pending"),
            "left",
        )
        .groupBy("doc_id", "digest")
        .agg(
            F.expr("sum(uses * coalesce(pieces, 1)) div sum(copies)").alias("n_tokens")
        )
    )
    key = F.struct("doc_id", "digest").alias("key")
    byte_counts = texts.select(
        key, F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes")
    )
    return byte_counts.join(token_counts.select(key, "n_tokens"), "key").select(
        "key.doc_id", "n_bytes", "n_tokens"
    )


def _pieces(pre_token: Column, token_counter: Broadcast) -> Column:
    return F.arrow_udf(
        lambda batch: pa.array(map(token_counter.value, batch.to_pylist()), pa.int32()),
        "int",
    )(pre_token)


def _is_common(vocabulary: DataFrame, limit: int) -> Column:
    """Build a predicate that selects at most `limit` of the most frequent short pre-tokens.

    The cutoff comes from a log-scale histogram with eight buckets per doubling in frequency.
    """
    is_short = F.octet_length("pre_token") <= MAX_COMMON_PRE_TOKEN_BYTES
    frequency_bucket = F.floor(8 * F.log2("uses"))
    cumulative_count = 0
    for bucket, count in sorted(
        vocabulary.where(is_short).groupBy(frequency_bucket).count().collect(),
        reverse=True,
    ):
        cumulative_count += count
        if cumulative_count > limit:
            return is_short & (frequency_bucket > bucket)
    return is_short


def _count_pre_tokens(rule: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            pre_tokens, counts = (
                rule.value(decode_texts(batch["text"][row_slice]))[0]
                .value_counts()
                .flatten()
            )
            yield pa.record_batch(
                {"pre_token": pre_tokens.cast(pa.string()), "uses": counts}
            )


def _count_pre_tokens_per_document(rule: Broadcast, batches: Batches) -> Batches:
    """Yield pre-token frequencies per row, plus one empty sentinel pre-token per row for counting duplicate rows."""
    for batch in batches:
        keys = batch.drop_columns("text")
        yield _build_counts_batch(
            keys, pa.repeat("", len(keys)), np.zeros(len(keys), np.int64)
        )
        for row_slice in iter_slices(batch["text"]):
            pre_tokens, lengths = rule.value(decode_texts(batch["text"][row_slice]))
            encoded = pre_tokens.dictionary_encode()
            row_indices = np.repeat(np.arange(row_slice.start, row_slice.stop), lengths)
            packed_pairs, counts = np.unique(
                row_indices << 32 | encoded.indices.to_numpy(), return_counts=True
            )
            yield _build_counts_batch(
                keys.take(packed_pairs >> 32),
                encoded.dictionary.cast(pa.string()).take(packed_pairs & 0xFFFFFFFF),
                counts,
            )


def _build_counts_batch(
    keys: pa.RecordBatch, pre_tokens: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    return keys.append_column("pre_token", pre_tokens).append_column(
        "uses", pa.array(counts)
    )
