"""A character-level convolutional network that classifies a string together with its surrounding context."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tellerworks.llm.learning import train_for_epochs, sigmoid

BEFORE, BODY, AFTER = 24, 48, 8
EMBEDDING, KERNEL, FILTERS = 12, 5, 32

_WINDOW_WIDTH = BEFORE + BODY + AFTER
_WINDOWS_PER_STEP = 64
# The value's characters use token ids 128 and above, which distinguishes them from the context.
_SET_HIGH_BIT_TABLE = bytes(byte | 128 for byte in range(256))


class Excerpt(NamedTuple):
    """A string and its context."""

    before: str
    value: str
    after: str

    @classmethod
    def of(cls, text: str, start: int, end: int) -> "Excerpt":
        """Extract `text[start:end]` with as much context as the network uses."""
        return cls(
            text[max(start - BEFORE, 0) : start],
            text[start:end],
            text[end : end + AFTER],
        )


class CharNetwork(NamedTuple):
    """A character CNN: embedding, convolution, ReLU, max and mean pooling, and a single linear output."""

    embedding: np.ndarray
    kernels: np.ndarray
    kernel_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "CharNetwork":
        """Create a network with randomly initialised weights."""
        std_by_shape = {
            (256, EMBEDDING): 0.3,
            (KERNEL * EMBEDDING, FILTERS): 0.15,
            FILTERS: 0,
            2 * FILTERS: 0.05,
            1: 0,
        }
        return cls(
            *(
                rng.normal(0, std, shape).astype(np.float32)
                for shape, std in std_by_shape.items()
            )
        )

    def train(
        self,
        excerpts: Sequence[Excerpt],
        labels: np.ndarray,
        num_epochs: int,
        rng: np.random.Generator,
    ) -> None:
        """Train in place on labelled excerpts for `num_epochs`, minimising log loss."""
        windows, excerpt_indices = _encode_windows(excerpts)
        targets = labels[excerpt_indices].astype(np.float32)
        train_for_epochs(
            self,
            lambda rows: self.gradients(windows[rows], targets[rows]),
            len(windows),
            num_epochs,
            rng,
        )

    def logits(self, excerpts: Sequence[Excerpt]) -> np.ndarray:
        """Return one logit per excerpt, taking the maximum when a long value spans several windows."""
        windows, excerpt_indices = _encode_windows(excerpts)
        max_logits = np.full(len(excerpts), -np.inf)
        for start in range(0, len(windows), _WINDOWS_PER_STEP):
            batch = slice(start, start + _WINDOWS_PER_STEP)
            np.maximum.at(
                max_logits, excerpt_indices[batch], self.forward(windows[batch])[-1]
            )
        return max_logits

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run a forward pass on windows of token ids and return each layer's output, with the logits last."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = np.ascontiguousarray(
            sliding_window_view(embedded, KERNEL * EMBEDDING, axis=1)[:, ::EMBEDDING]
        )
        activations = np.maximum(patches @ self.kernels + self.kernel_bias, 0)
        pooled = np.hstack([activations.max(axis=1), activations.mean(axis=1)])
        return (
            patches,
            activations,
            pooled,
            pooled @ self.output_weights + self.output_bias,
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each parameter."""
        patches, activations, pooled, logits = self.forward(windows)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_max, grad_mean = np.split(
            np.outer(grad_logits, self.output_weights)[:, None], 2, axis=2
        )
        is_max = (
            np.arange(activations.shape[1])[:, None]
            == activations.argmax(axis=1)[:, None]
        )
        grad_conv = (grad_max * is_max + grad_mean / activations.shape[1]) * (
            activations > 0
        )
        indices = sliding_window_view(windows, KERNEL, axis=1)[..., None] * np.intp(
            EMBEDDING
        ) + np.arange(EMBEDDING)
        grad_embedding = np.bincount(
            indices.ravel(), (grad_conv @ self.kernels.T).ravel(), self.embedding.size
        )
        return [
            grad_embedding.reshape(self.embedding.shape),
            (patches.transpose(0, 2, 1) @ grad_conv).sum(axis=0),
            grad_conv.sum(axis=(0, 1)),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        ]


def _encode_windows(excerpts: Sequence[Excerpt]) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width windows of token ids covering every value, and the excerpt index of each window."""
    windows, excerpt_indices = [], []
    for index, excerpt in enumerate(excerpts):
        before, value, after = (part.encode("ascii", "replace") for part in excerpt)
        token_ids = (
            before[-BEFORE:].rjust(BEFORE, b"\0")
            + value.translate(_SET_HIGH_BIT_TABLE)
            + after[:AFTER]
        )
        last_start = max(len(value) - BODY, 0)
        for start in (*range(0, last_start, BODY), last_start):
            windows.append(
                token_ids[start : start + _WINDOW_WIDTH].ljust(_WINDOW_WIDTH, b"\0")
            )
            excerpt_indices.append(index)
    return np.frombuffer(b"".join(windows), np.uint8).reshape(
        -1, _WINDOW_WIDTH
    ), np.array(excerpt_indices, np.intp)
