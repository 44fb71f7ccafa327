"""Detect near-duplicates with SimHash: texts that share most of their shingles get similar 64-bit fingerprints."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tellerworks.llm.batches import to_utf8_bytes
from tellerworks.llm.documents import document_key, unpack_row, pack_row
from tellerworks.llm.hamming_tiles import link_fingerprints
from tellerworks.plans.components import connected_components
from tellerworks.plans.joins import lookup_join
from tellerworks.plans.reuse import materialize

# Small enough that the per-bit counts of one step fit in a uint16.
_SHINGLES_PER_STEP = 2**15


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of `shingle_words` words. Fingerprints within Hamming distance `radius` are linked."""

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42

    def fingerprint(self, text: bytes) -> int:
        """Return a signed integer with the bits that are set in more than half of the shingles' XXH64 hashes.

        Only ASCII letters are lowercased. Text shorter than `shingle_words` is one shingle; blank text returns zero.
        """
        hashes = map(
            xxh64_intdigest, self._shingles(text.lower().split()), repeat(self.seed)
        )
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while (chunk := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")).size:
            bit_counts += (
                np.unpackbits(chunk.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            num_shingles += chunk.size
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
        )

    def _shingles(self, words: list[bytes]) -> Iterable[bytes]:
        shifted = (
            islice(words, shift, None)
            for shift in range(min(self.shingle_words, len(words)))
        )
        return map(b" ".join, zip(*shifted, strict=False))


def group_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are deduplicated before comparison, so exact duplicates add no comparisons.

    Null, empty and blank texts get a fingerprint of zero and are linked like any other. Long texts are not
    truncated. Every row is returned, including those with null or duplicate ids. `component_id` is null if all ids
    in the component are null. Other columns are ignored.
    """
    fingerprints = _fingerprint_documents(documents, simhash)
    components = _assign_components(fingerprints, simhash.radius)
    joined = lookup_join(
        fingerprints, components.drop("keeper"), "fingerprint", spread_by="key"
    )
    return joined.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Keep exactly one unchanged row per component, choosing the smallest id. See `group_near_duplicates`."""
    canonical_keys = (
        _assign_components(_fingerprint_documents(documents, simhash), simhash.radius)
        .select(F.col("keeper").alias("key"))
        .dropna()
    )
    keyed = documents.select(document_key().alias("key"), pack_row()).repartition("key")
    return unpack_row(
        keyed.join(canonical_keys, "key", "left_semi").dropDuplicates(["key"])
    )


def _fingerprint_documents(documents: DataFrame, simhash: SimHash) -> DataFrame:
    fingerprint_udf = F.arrow_udf(
        lambda texts: pa.array(
            map(simhash.fingerprint, to_utf8_bytes(texts)), pa.int64()
        ),
        "long",
    )
    return materialize(
        documents.select(
            document_key().alias("key"), fingerprint_udf("text").alias("fingerprint")
        )
    )


def _assign_components(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Map each `fingerprint` to its `component_id`.

    `keeper` holds the key of the component's first document on that document's fingerprint, and is null elsewhere.
    """
    nulls_last_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    components = connected_components(
        materialize(link_fingerprints(fingerprints, radius))
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint")
        .agg(F.min(nulls_last_key).alias("first"))
        .join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
    )
    connected_nodes = nodes.where(F.isnotnull("leader"))
    canonical_docs = connected_nodes.groupBy("leader").agg(F.min("first").alias("head"))
    isolated_nodes = nodes.where(F.isnull("leader")).withColumn("head", F.col("first"))
    return (
        lookup_join(connected_nodes, canonical_docs, "leader", spread_by="fingerprint")
        .unionByName(isolated_nodes)
        .select(
            "fingerprint",
            F.col("head.key.doc_id").alias("component_id"),
            F.when(F.col("first") == F.col("head"), F.col("head.key")).alias("keeper"),
        )
    )
