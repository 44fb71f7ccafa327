"""Document quality classifier using pooled random-indexing vectors, a two-layer network and temperature scaling."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.llm.batches import as_lists, as_matrix
from tellerworks.llm.documents import unpack_row, pack_row
from tellerworks.llm.learning import train_for_steps, fit_temperature, sigmoid
from tellerworks.llm.word_vectors import POOLED_WIDTH, WordVectors, learn_word_vectors

MAX_EXAMPLES = 20_000
HIDDEN_UNITS = 32
STEPS = 3_000
CALIBRATION_STRIDE = 5
# Noise added to the standardized inputs during training, to avoid overfitting on a few hundred examples.
INPUT_NOISE = 0.3


class _Network(NamedTuple):
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden, hidden @ self.output_weights + self.output_bias

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        hidden, logits = self.forward(inputs)
        logit_grad = (sigmoid(logits) - labels) / len(labels)
        hidden_grad = np.outer(logit_grad, self.output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            logit_grad @ hidden,
            logit_grad.sum(keepdims=True),
        ]


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Its size is about 4 MB regardless of the training data."""

    vectors: WordVectors
    centre: np.ndarray
    spread: np.ndarray
    network: _Network
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability that each text is high quality."""
        _, logits = self.network.forward(
            (self.vectors.pool(texts) - self.centre) / self.spread
        )
        return sigmoid(logits / self.temperature)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> QualityModel:
    """Fit a binary classifier that predicts the `quality` (0 or 1) in `labels` from `text` alone.

    Word vectors are learned from all documents. The network is trained on at most `max_examples` labeled documents,
    sampled by `doc_id` hash; every fifth example is held out to fit the temperature. Training is deterministic.

    Null or conflicting labels, null ids and labels with no matching document are ignored, and duplicate ids count
    as one example. If the examples are all of one class, every text gets the smoothed class prior, which is 0.5
    if there are no examples.
    """
    vectors = learn_word_vectors(documents, seed)
    inputs, targets = _sample_examples(documents, labels, vectors, max_examples, seed)
    rng = np.random.default_rng(seed)
    n_pos = np.count_nonzero(targets)
    n_neg = np.count_nonzero(targets == 0)
    first_layer = rng.normal(0, POOLED_WIDTH**-0.5, (POOLED_WIDTH, HIDDEN_UNITS))
    network = _Network(
        first_layer,
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.log([(n_pos + 1) / (n_neg + 1)]),
    )
    if not n_pos or not n_neg:
        return QualityModel(
            vectors, np.zeros(POOLED_WIDTH), np.ones(POOLED_WIDTH), network, 1.0
        )

    mean = inputs.mean(axis=0)
    std = inputs.std(axis=0) + 0.01
    inputs = (inputs - mean) / std
    is_calibration = np.arange(1, len(targets) + 1) % CALIBRATION_STRIDE == 0
    train_inputs = inputs[~is_calibration]
    train_targets = targets[~is_calibration]

    def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
        return network.gradients(
            rng.normal(train_inputs[batch], INPUT_NOISE), train_targets[batch]
        )

    train_for_steps(network, compute_gradients, len(train_targets), STEPS, rng)
    temperature = fit_temperature(
        network.forward(inputs[is_calibration])[1], targets[is_calibration]
    )
    return QualityModel(vectors, mean, std, network, temperature)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that the full `text` is high quality. Requires no shuffle.

    Each row is scored independently of its id and other columns. A null text is scored as an empty string.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    score_udf = F.arrow_udf(
        lambda texts: pa.array(broadcast_model.value.probabilities(texts)), "double"
    )
    return unpack_row(
        documents.select(pack_row(), score_udf("text").alias("score")),
        score=F.col("score"),
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `threshold`, unchanged. See `score_quality`."""
    scored = score_quality(documents.select(pack_row(), "text"), model)
    return unpack_row(scored.where(F.col("score") >= threshold))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, vectors: WordVectors, limit: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pooled vectors and labels of at most `limit` documents, in a seeded random order."""
    sampled_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .where(F.col("label").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .withColumn("lot", F.xxhash64("doc_id", F.lit(seed)))
        .orderBy("lot")
        .limit(limit)
    )
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(vectors)
    pool_udf = F.arrow_udf(
        lambda texts: as_lists(broadcast_vectors.value.pool(texts)), "array<double>"
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("lot", "label")
        .agg(F.min(pool_udf("text")).alias("pooled"))
        .toArrow()
        .sort_by("lot")
    )
    return as_matrix(examples["pooled"], POOLED_WIDTH), examples["label"].to_numpy()
