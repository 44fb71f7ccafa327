"""Learn word vectors by random indexing and pool them into one vector per document.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of its neighbours' index vectors
across the corpus, so words that occur in similar contexts get similar vectors. Words are hashed into a fixed number
of buckets, which bounds the table size for any vocabulary. A word is a case-sensitive run of letters, of digits or
of punctuation, because artifacts such as `|` or `$$$` are a useful signal about a text.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.llm.batches import (
    Batches,
    as_lists,
    as_matrix,
    iter_slices,
    to_utf8_bytes,
)

NUM_HASH_BUCKETS = 2**15
DIMENSIONS = 32
LAGS = (1, 2, 3)
POOLED_WIDTH = DIMENSIONS + len(LAGS) + 2

_WORDS_PER_STEP = 2**14
_LETTER, _SPACE, _DIGIT, _SIGN = range(4)
_CHARS_BY_CLASS = {
    _SPACE: string.whitespace,
    _DIGIT: string.digits,
    _SIGN: string.punctuation,
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            char_class
            for char_class in _CHARS_BY_CLASS
            if chr(byte) in _CHARS_BY_CLASS[char_class]
        ),
        _LETTER,
    )
    for byte in range(256)
)


class _RandomIndex:
    """A seeded word hash and sparse index vectors, each with `SIGNS` placed in randomly chosen dimensions."""

    SIGNS = (1, 1, -1, -1)

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self._pair_codes = rng.integers(2**32, size=2**16, dtype=np.uint32)
        self._dimensions = rng.integers(
            DIMENSIONS, size=(len(self.SIGNS), NUM_HASH_BUCKETS), dtype=np.uint8
        )

    def words(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the hash buckets of each text's words. A word's hash is the sum of its byte-pair codes."""
        for row_slice in iter_slices(texts):
            encoded_texts = to_utf8_bytes(texts[row_slice])
            joined = b" ".join([b"", *encoded_texts, b""])
            raw_bytes = np.frombuffer(joined, np.uint8)
            byte_classes = np.frombuffer(joined.translate(_BYTE_CLASS_TABLE), np.uint8)
            is_same_class = byte_classes[1:] == byte_classes[:-1]
            byte_pairs = (raw_bytes[:-1] * is_same_class).astype(
                np.uint16
            ) << 8 | raw_bytes[1:]
            prefix_sums = np.r_[
                np.uint32(0), self._pair_codes.take(byte_pairs).cumsum(dtype=np.uint32)
            ]
            boundaries = np.flatnonzero(~is_same_class)
            is_word = byte_classes[boundaries[:-1] + 1] != _SPACE
            buckets = (
                np.diff(prefix_sums[boundaries])[is_word] % NUM_HASH_BUCKETS
            ).astype(np.intp)
            text_ends = np.cumsum([len(text) + 1 for text in encoded_texts])
            yield from np.split(
                buckets, np.searchsorted(boundaries[:-1][is_word], text_ends[:-1])
            )

    def add(
        self, table: np.ndarray, row_indices: np.ndarray, buckets: np.ndarray
    ) -> None:
        """Add each bucket's index vector to `table` in place, at the corresponding row in `row_indices`."""
        row_offsets = row_indices * DIMENSIONS
        for sign, dimension in zip(self.SIGNS, self._dimensions, strict=True):
            np.add.at(table.reshape(-1), row_offsets + dimension.take(buckets), sign)


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per hash bucket."""

    seed: int
    table: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: mean word vector, word similarity at each lag, norm of the mean, log word count."""
        pooled = np.zeros((len(texts), POOLED_WIDTH))
        for row, buckets in zip(
            pooled, _RandomIndex(self.seed).words(texts), strict=True
        ):
            for start in range(0, len(buckets), _WORDS_PER_STEP):
                vectors = self.table.take(
                    buckets[start : start + _WORDS_PER_STEP + max(LAGS)], axis=0
                )
                row[:DIMENSIONS] += np.einsum("wd->d", vectors[:_WORDS_PER_STEP])
                for column, lag in enumerate(LAGS, DIMENSIONS):
                    shifted = vectors[lag : lag + _WORDS_PER_STEP]
                    row[column] += np.einsum(
                        "wd,wd->", vectors[: len(shifted)], shifted
                    )
            row /= max(len(buckets), 1)
            row[-1] = np.log1p(len(buckets))
        pooled[:, -2] = np.linalg.norm(pooled[:, :DIMENSIONS], axis=1)
        return pooled


def learn_word_vectors(documents: DataFrame, seed: int = 0) -> WordVectors:
    """Learn word vectors from `text`, weighting each word's index vector and mean-centred context vector equally."""
    contexts = (
        documents.select("text")
        .mapInArrow(partial(_sum_contexts, seed), "slot long, context array<long>")
        .groupBy("slot")
        .agg(
            F.array(
                *(F.sum(F.col("context")[dimension]) for dimension in range(DIMENSIONS))
            ).alias("context")
        )
        .toArrow()
        .sort_by("slot")
    )
    table = np.zeros((NUM_HASH_BUCKETS, DIMENSIONS))
    _RandomIndex(seed).add(
        table, np.arange(NUM_HASH_BUCKETS), np.arange(NUM_HASH_BUCKETS)
    )
    table = _l2_normalize(table)
    if len(contexts):
        unit_contexts = _l2_normalize(as_matrix(contexts["context"], DIMENSIONS))
        table[contexts["slot"].to_numpy()] += _l2_normalize(
            unit_contexts - unit_contexts.mean(axis=0)
        )
    return WordVectors(seed, _l2_normalize(table).astype(np.float32))


def _sum_contexts(seed: int, batches: Batches) -> Batches:
    index = _RandomIndex(seed)
    contexts = np.zeros((NUM_HASH_BUCKETS, DIMENSIONS), np.int64)
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            buckets_per_text = list(index.words(batch["text"][row_slice]))
            left = np.concatenate([buckets[:-1] for buckets in buckets_per_text])
            right = np.concatenate([buckets[1:] for buckets in buckets_per_text])
            index.add(contexts, left, right)
            index.add(contexts, right, left)
    nonzero_buckets = np.flatnonzero(contexts.any(axis=1))
    yield pa.record_batch(
        {"slot": nonzero_buckets, "context": as_lists(contexts[nonzero_buckets])}
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
