"""Gradient descent for the structured models, which are fitted on a bounded sample."""

from collections.abc import Callable, Sequence

import numpy as np


def run_adagrad(
    parameters: Sequence[np.ndarray],
    grad_fn: Callable,
    batches: Sequence,
    epochs: int,
    rate: float,
    seed: int = 0,
) -> None:
    """Update ``parameters`` in place with AdaGrad. ``grad_fn`` takes a batch and returns one gradient per parameter."""
    accumulators = [np.ones_like(param) for param in parameters]
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for batch_idx in rng.permutation(len(batches)):
            for param, accumulator, gradient in zip(
                parameters, accumulators, grad_fn(batches[batch_idx]), strict=True
            ):
                accumulator += gradient**2
                param -= rate * gradient / np.sqrt(accumulator)


def feature_gradient(
    features: np.ndarray, errors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the weight gradient by scatter-adding each row of ``errors`` at its indices in ``features``."""
    gradient = np.empty_like(weights)
    for label, label_errors in enumerate(errors.T):
        gradient[:, label] = np.bincount(
            features.ravel(), np.repeat(label_errors, features.shape[1]), len(weights)
        )
    return gradient
