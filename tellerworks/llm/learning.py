"""Shared training utilities for the small NumPy networks: the Adam optimiser and temperature scaling."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np

BATCH_SIZE = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.02


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def train_for_steps(
    weights: Sequence[np.ndarray],
    grad_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    num_examples: int,
    num_steps: int,
    rng: np.random.Generator,
) -> None:
    """Update `weights` in place with Adam. `grad_fn` maps a mini-batch of example indices to the loss gradients."""
    _run_adam(
        weights,
        (
            grad_fn(rng.integers(num_examples, size=BATCH_SIZE))
            for _ in range(num_steps)
        ),
        num_steps,
    )


def train_for_epochs(
    weights: Sequence[np.ndarray],
    grad_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    num_examples: int,
    num_epochs: int,
    rng: np.random.Generator,
) -> None:
    """Train like `train_for_steps`, but use every example exactly once per epoch."""
    num_batches = -(-num_examples // BATCH_SIZE)
    batches = [
        batch
        for _ in range(num_epochs)
        for batch in np.array_split(rng.permutation(num_examples), num_batches)
    ]
    _run_adam(weights, map(grad_fn, batches), len(batches))


def _run_adam(
    weights: Sequence[np.ndarray],
    grads_by_step: Iterable[Sequence[np.ndarray]],
    num_steps: int,
) -> None:
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step, grads in enumerate(grads_by_step, 1):
        learning_rate = LEARNING_RATE * (1 - step / (num_steps + 1))
        for weight, grad, m, v in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            weight -= learning_rate * (update + WEIGHT_DECAY * weight)


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None
) -> float:
    """Return the temperature (logit divisor) that minimises log loss on held-out examples.

    Labels are Laplace-smoothed with one pseudo-error per class, which avoids overconfidence on a small, perfectly
    separated sample. Returns 1.0 unless both classes are present. If given, `counts` holds the number of examples
    that each logit represents.
    """
    counts = np.ones(len(labels)) if counts is None else counts
    num_positives = counts[labels != 0].sum()
    num_examples = counts.sum()
    if num_positives in (0, num_examples):
        return 1.0
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (num_examples - num_positives + 2),
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.average(np.logaddexp(0, scaled) - targets * scaled, weights=counts)

    return float(min(np.geomspace(0.1, 20, 200), key=log_loss))
