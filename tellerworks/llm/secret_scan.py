"""Detect credentials in text with regex rules, then classify the remaining candidates with a character-level network."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tellerworks.llm.batches import Batches, decode_texts, iter_slices
from tellerworks.llm.char_network import Excerpt
from tellerworks.llm.documents import unpack_row, pack_row
from tellerworks.llm.secret_model import SecretModel
from tellerworks.llm.secret_rules import (
    find_candidates,
    is_harmless,
    find_rule_matches,
    find_rule_spans,
)

LEARNED = "learned"

_EXCERPT_SCHEMA = pa.schema(dict.fromkeys(Excerpt._fields, pa.string()))
_SECRET_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "score": pa.float64(),
}
_SECRETS_TYPE = pa.list_(pa.struct({**_SECRET_FIELDS, "match_start": pa.int32()}))


def label_by_rules(documents: DataFrame) -> DataFrame:
    """Generate weakly labelled findings for `fit_secret_model` when no manually reviewed findings exist.

    Rule matches are labelled positive and benign-looking candidates negative. Other candidates are omitted.
    """
    texts = documents.select("text")
    positives, negatives = (
        texts.mapInArrow(
            partial(_extract_excerpts, label), from_arrow_schema(_EXCERPT_SCHEMA)
        ).withColumn("is_secret", F.lit(label))
        for label in (True, False)
    )
    return positives.unionByName(negatives)


def find_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start`, `end` and model `score` of each secret in `text`.

    Offsets are zero-based code points with exclusive ends. Rule matches are always kept regardless of score, and
    the model adds spans of kind `learned`. Secrets are sorted by start, then by rule order. The full match runs
    from `match_start` to `end`, and `match_start` precedes `start` only for assignments.

    Each row is scanned independently and in full, regardless of its id or other columns, with no shuffle. Null or
    empty text has no secrets.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(from_arrow_type(_SECRETS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        secrets_by_row = [
            spans
            for row_slice in iter_slices(texts)
            for spans in _scan(decode_texts(texts[row_slice]), broadcast_model.value)
        ]
        return pa.array(secrets_by_row, _SECRETS_TYPE)

    return unpack_row(
        documents.select(pack_row(), scan("text").alias("secrets")),
        secrets=F.col("secrets"),
    )


def _scan(texts: list[str], model: SecretModel) -> list[list[tuple]]:
    spans = []
    for row, rule_matches in enumerate(find_rule_matches(texts)):
        candidates = [
            (LEARNED, *offsets) for offsets in find_candidates(texts[row], rule_matches)
        ]
        sorted_spans = sorted([*rule_matches, *candidates], key=lambda span: span[1])
        spans += [
            (row, *span, rule_matches.get(span, span[1])) for span in sorted_spans
        ]
    scores, predictions = model.judge(
        [Excerpt.of(texts[row], start, end) for row, _, start, end, _ in spans]
    )

    secrets_by_row: list[list[tuple]] = [[] for _ in texts]
    for (row, kind, start, end, match_start), score, is_secret in zip(
        spans, scores.tolist(), predictions, strict=True
    ):
        if is_secret or kind != LEARNED:
            secrets_by_row[row].append((kind, start, end, score, match_start))
    return [_merge_overlapping_spans(secrets) for secrets in secrets_by_row]


def _merge_overlapping_spans(secrets: list[tuple]) -> list[tuple]:
    """Merge overlapping `learned` spans, keeping the highest score."""
    merged, last_learned_index = [], None
    for kind, start, end, score, match_start in secrets:
        if (
            kind == LEARNED
            and last_learned_index is not None
            and start < merged[last_learned_index][2]
        ):
            _, prev_start, prev_end, prev_score, _ = merged[last_learned_index]
            merged[last_learned_index] = (
                kind,
                prev_start,
                max(end, prev_end),
                max(score, prev_score),
                prev_start,
            )
        else:
            last_learned_index = len(merged) if kind == LEARNED else last_learned_index
            merged.append((kind, start, end, score, match_start))
    return merged


def _extract_excerpts(is_secret: bool, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            texts, excerpts = decode_texts(batch["text"][row_slice]), []
            for text, rule_spans in zip(texts, find_rule_spans(texts), strict=True):
                spans = (
                    [span[1:] for span in rule_spans]
                    if is_secret
                    else find_candidates(text, rule_spans)
                )
                excerpts += [Excerpt.of(text, *offsets) for offsets in spans]
            labelled = [
                excerpt
                for excerpt in excerpts
                if is_secret or is_harmless(excerpt.value)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(labelled, pa.struct(_EXCERPT_SCHEMA))
            )
