"""Gradient-boosted trees that are fitted on a small sample and scored as a SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from yieldline.llm.linear import sigmoid

_SHRINKAGE = 0.4
_LEAF_PENALTY = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """Tree node that routes ``feature <= limit`` to ``low``. Children are splits or leaf values."""

    feature: int
    limit: int
    low: Split | float
    high: Split | float


def fit_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> list:
    """Fit trees by Newton boosting on log loss. Features must be small non-negative integers."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(_grow_tree(features, labels - probs, probs * (1 - probs), depth))
        margins += _predict_tree(trees[-1], features)
    return trees


def predict(trees: list, features: np.ndarray) -> np.ndarray:
    """Return the raw margin for each row."""
    return sum(_predict_tree(tree, features) for tree in trees)


def trees_to_sql(trees: list, features: str) -> str:
    """Build a SQL expression that computes the margin from the SQL array ``features``."""

    def node_to_sql(node: Split | float) -> str:
        if not isinstance(node, Split):
            return f"{node!r}D"
        condition = f"{features}[{node.feature}] <= {node.limit}"
        return f"IF({condition}, {node_to_sql(node.low)}, {node_to_sql(node.high)})"

    return f"({' + '.join(map(node_to_sql, trees))})"


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    inputs = np.column_stack((margins, np.ones(len(labels))))
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
):
    best_split = _find_best_split(features, residuals, hessians) if depth else None
    if best_split is None:
        return round(
            float(_SHRINKAGE * residuals.sum() / (hessians.sum() + _LEAF_PENALTY)), 6
        )
    low = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1)
        for mask in (low, ~low)
    )
    return Split(*best_split, *children)


def _find_best_split(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[int, int] | None:
    """Find the best (feature, threshold) from histograms; return None if the gain is too small."""
    n_features = features.shape[1]
    n_bins = int(features.max()) + 1
    bin_indices = (features + n_bins * np.arange(n_features)).ravel()

    def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            bin_indices, np.repeat(weights, n_features), n_features * n_bins
        )
        return histogram.reshape(n_features, n_bins).cumsum(axis=1)

    def score(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return residual**2 / (hessian + _LEAF_PENALTY)

    residual = residuals.sum()
    hessian = hessians.sum()
    low_residual = cumulative_histogram(residuals)
    low_hessian = cumulative_histogram(hessians)
    scores = score(low_residual, low_hessian) + score(
        residual - low_residual, hessian - low_hessian
    )
    should_split = scores.max() > score(residual, hessian) + _MIN_GAIN
    return divmod(int(scores.argmax()), n_bins) if should_split else None


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    low = _predict_tree(tree.low, features)
    high = _predict_tree(tree.high, features)
    return np.where(features[:, tree.feature] <= tree.limit, low, high)
