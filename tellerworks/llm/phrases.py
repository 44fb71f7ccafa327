"""Find duplicate phrases (word n-grams) by comparing their digests.

Each task deduplicates its phrases locally and forwards only the first occurrence of each for global comparison.
A phrase in a third of all documents therefore costs one entry per input slice, and occurrences are never compared
pairwise. Entries are packed into one row per digest bucket for the shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tellerworks.llm.batches import Batches, iter_slices, to_utf8_bytes

TEXT_BYTES_PER_BUCKET = 8 * 2**20

_SLICE_BYTES = 2 * 2**20
_PACKED_SCHEMA = "bucket long, is_settled boolean, doc_ids array<long>, starts array<int>, digests array<int>"


class _Places(NamedTuple):
    """Phrase occurrences ordered by document and position. Each digest is a row of 32-bit integers."""

    doc_ids: np.ndarray
    starts: np.ndarray
    digests: np.ndarray

    def take(self, selection: np.ndarray) -> "_Places":
        return _Places(*(column[selection] for column in self))

    def report(self) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": self.doc_ids, "start": self.starts})


@dataclass(frozen=True)
class PhraseSearch:
    """A search for duplicate phrases of `words` words.

    `choose` selects the start positions to check, given a text's number of positions and its `hints`. The first
    32 bits of a digest select one of the `buckets`, within which phrases match if their next `digest_bits` bits do.
    With `report_earliest`, the first occurrence of a duplicate phrase is reported along with the later ones.
    """

    words: int
    choose: Callable[[int, np.ndarray], np.ndarray]
    buckets: int
    digest_bits: int
    report_earliest: bool
    entries_per_fold: int = 2**20

    def run(self, texts: DataFrame) -> DataFrame:
        """Return each `doc_id` with duplicate phrases and their `starts`, given `doc_id`, `text` and `hints`."""

        # Wrap the method, because Spark would count `self` as a parameter and also pass the grouping key.
        def reduce_bucket(batches: Batches) -> Batches:
            return self._settle(batches)

        matches = (
            texts.mapInArrow(self._deal, _PACKED_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(reduce_bucket, "doc_id long, start int")
        )
        return matches.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))

    def _deal(self, batches: Batches) -> Batches:
        for batch in batches:
            for rows in iter_slices(batch["text"], _SLICE_BYTES):
                duplicates, earliest = self._compare(
                    self._places(batch[rows].sort_by("doc_id"))
                )
                yield _pack(duplicates, duplicates.doc_ids % self.buckets, 0)
                yield _pack(
                    earliest,
                    earliest.digests[:, 0] % self.buckets,
                    self.digest_bits // 32,
                )

    def _places(self, batch: pa.RecordBatch) -> _Places:
        starts_per_doc, digests = [], bytearray()
        for text, hints in zip(
            to_utf8_bytes(batch["text"]), batch["hints"], strict=True
        ):
            normalized = b" ".join([b"", *text.split(), b""])
            space_offsets = np.flatnonzero(
                np.frombuffer(normalized, np.uint8) == ord(" ")
            )
            starts = self.choose(
                max(len(space_offsets) - self.words, 0), hints.values.to_numpy()
            )
            spans = zip(
                space_offsets[starts].tolist(),
                space_offsets[starts + self.words].tolist(),
                strict=True,
            )
            digests += b"".join(
                [xxh3_128_digest(normalized[begin:end]) for begin, end in spans]
            )
            starts_per_doc.append(starts.astype(np.int32))
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), [len(starts) for starts in starts_per_doc]
        )
        return _Places(
            doc_ids,
            np.concatenate(starts_per_doc),
            np.frombuffer(digests, np.int32).reshape(-1, 4),
        )

    def _compare(self, occurrences: _Places) -> tuple[_Places, _Places]:
        """Return the duplicate occurrences to report and the first occurrence of every phrase."""
        digest_type = pa.binary(4 * occurrences.digests.shape[1])
        buffer = pa.py_buffer(occurrences.digests)
        digests = pa.Array.from_buffers(
            digest_type, len(occurrences.starts), [None, buffer]
        )
        phrase_ids = digests.dictionary_encode().indices.to_numpy()
        earliest = np.flatnonzero(
            np.diff(np.maximum.accumulate(phrase_ids), prepend=-1)
        )
        first = earliest[phrase_ids]
        is_duplicate = (occurrences.doc_ids != occurrences.doc_ids[first]) | (
            occurrences.starts != occurrences.starts[first]
        )
        if self.report_earliest:
            is_duplicate[first[is_duplicate]] = True
        return occurrences.take(is_duplicate), occurrences.take(earliest)

    def _settle(self, batches: Batches) -> Batches:
        """Reduce a bucket incrementally, so memory scales with distinct phrases rather than total occurrences."""
        buffered, n_pending = [], 0
        for batch in batches:
            yield _unpack(batch.filter(batch["is_settled"]), 0).report()
            buffered.append(
                _unpack(
                    batch.filter(pc.invert(batch["is_settled"])), self.digest_bits // 32
                )
            )
            n_pending += len(buffered[-1].starts)
            if n_pending >= self.entries_per_fold:
                duplicates, earliest = self._compare(_merge_occurrences(buffered))
                yield duplicates.report()
                buffered, n_pending = [earliest], 0
        yield self._compare(_merge_occurrences(buffered))[0].report()


def _merge_occurrences(parts: list[_Places]) -> _Places:
    occurrences = _Places(*map(np.concatenate, zip(*parts, strict=True)))
    return occurrences.take(np.argsort(occurrences.doc_ids, kind="stable"))


def _pack(
    occurrences: _Places, bucket_ids: np.ndarray, digest_width: int
) -> pa.RecordBatch:
    """Pack occurrences into one row per bucket. Confirmed duplicates need no digest."""
    order = np.argsort(bucket_ids, kind="stable")
    occurrences = occurrences.take(order)
    bucket_ids = bucket_ids[order].astype(np.int64)
    bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    offsets = np.r_[bucket_starts, len(bucket_ids)]
    digests = occurrences.digests[:, 1 : 1 + digest_width].ravel()
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts],
            "is_settled": np.full(len(bucket_starts), digest_width == 0),
            "doc_ids": pa.ListArray.from_arrays(offsets, occurrences.doc_ids),
            "starts": pa.ListArray.from_arrays(offsets, occurrences.starts),
            "digests": pa.ListArray.from_arrays(offsets * digest_width, digests),
        }
    )


def _unpack(batch: pa.RecordBatch, digest_width: int) -> _Places:
    doc_ids, starts, digests = (
        pc.list_flatten(batch[name]).to_numpy() for name in _Places._fields
    )
    return _Places(doc_ids, starts, digests.reshape(len(starts), digest_width))
