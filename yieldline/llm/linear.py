"""Logistic regression on sparse features, for samples of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from yieldline.llm import arrays


@dataclass(frozen=True)
class SparseRows:
    """CSR-style matrix of feature indices. Every feature in a row has that row's ``scale`` value."""

    features: np.ndarray
    bounds: np.ndarray
    scale: np.ndarray

    def take(self, row_idx: np.ndarray) -> SparseRows:
        """Select the rows at the given indices."""
        sizes = np.diff(self.bounds)[row_idx]
        features = self.features[arrays.concat_ranges(self.bounds[row_idx], sizes)]
        return SparseRows(features, arrays.sizes_to_offsets(sizes), self.scale[row_idx])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by ``weights`` (one column per output) to compute each row's margins."""
        feature_weights = weights.take(self.features, axis=0)
        return arrays.row_sums(feature_weights, self.bounds) * self.scale[:, None]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities for independent binary outputs."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities over mutually exclusive classes."""
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def fit_logistic(
    examples: SparseRows,
    targets: np.ndarray,
    n_features: int,
    activation: Callable[[np.ndarray], np.ndarray],
    steps: int,
    rate: float,
    batch_size: int = 128,
) -> np.ndarray:
    """Fit weights with mini-batch AdaGrad so ``activation(margins)`` predicts the 0/1 ``targets``."""
    weights = np.zeros((n_features, targets.shape[1]), np.float32)
    grad_sq_sums = np.ones_like(weights)
    shuffled_idx = np.random.default_rng(0).permutation(len(targets))
    for batch_idx in np.resize(shuffled_idx, (steps, min(batch_size, len(targets)))):
        batch = examples.take(batch_idx)
        errors = (activation(batch.times(weights)) - targets[batch_idx]) * batch.scale[
            :, None
        ]
        active_idx, inverse_idx = np.unique(batch.features, return_inverse=True)
        feature_errors = np.repeat(errors.T, np.diff(batch.bounds), axis=1)
        gradient = np.column_stack(
            [np.bincount(inverse_idx, error) for error in feature_errors]
        )
        grad_sq_sums[active_idx] = active_sq_sums = (
            grad_sq_sums.take(active_idx, axis=0) + gradient**2
        ).astype(np.float32)
        weights[active_idx] = weights.take(
            active_idx, axis=0
        ) - rate * gradient / np.sqrt(active_sq_sums)
    return weights
