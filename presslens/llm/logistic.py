"""Logistic regression on a bounded sample with a few sparse and dense features per row."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 25
_GRADIENT_STEPS = 40


class DesignMatrix(NamedTuple):
    """A feature matrix of ``n_cues`` sparse binary columns followed by the ``dense`` columns.

    ``rows`` and ``cues`` are the row and column indices of the nonzero sparse entries.
    """

    rows: np.ndarray
    cues: np.ndarray
    n_cues: int
    dense: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        sparse = np.bincount(self.rows, weights[self.cues], len(self.dense))
        return sparse + self.dense @ weights[self.n_cues :]

    def cue_sums(self, values: np.ndarray) -> np.ndarray:
        """For each sparse feature, sum ``values`` over the rows where it is set."""
        return np.bincount(self.cues, values[self.rows], self.n_cues)

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X.T @ values``."""
        return np.concatenate([self.cue_sums(values), values @ self.dense])


def predict_proba(design: DesignMatrix, weights: np.ndarray) -> np.ndarray:
    """Return the predicted probability of the positive class for each row."""
    return 1 / (1 + np.exp(-np.clip(design.times(weights), -50, 50)))


def fit(
    design: DesignMatrix, labels: np.ndarray, train_mask: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularised weights on the rows in ``train_mask`` using Newton-CG."""

    def loss(weights: np.ndarray) -> float:
        logits = design.times(weights)
        return (
            train_mask @ (np.logaddexp(0, logits) - labels * logits)
            + penalty * weights @ weights / 2
        )

    def hessian_matvec(vector: np.ndarray) -> np.ndarray:
        return (
            design.transposed_times(variance * design.times(vector)) + penalty * vector
        )

    weights = np.zeros(design.n_cues + design.dense.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = predict_proba(design, weights)
        variance = train_mask * probs * (1 - probs)
        gradient = (
            design.transposed_times(train_mask * (probs - labels)) + penalty * weights
        )
        step = _solve_linear_system(hessian_matvec, gradient)
        if step @ gradient < 1e-3:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def find_best_threshold(probs: np.ndarray, labels: np.ndarray) -> float:
    """Return the threshold that maximises F1, midway in log-odds between adjacent probabilities."""
    if labels.all() or not labels.any():
        return 0.5
    unique_probs, inverse = np.unique_inverse(np.clip(probs, 1e-12, 1 - 1e-12))
    predicted_positives = len(labels) - np.cumsum(np.bincount(inverse))
    true_positives = labels.sum() - np.cumsum(np.bincount(inverse, labels))
    best_index = int(np.argmax(true_positives / (predicted_positives + labels.sum())))
    adjacent_probs = unique_probs[best_index : best_index + 2]
    return float(1 / (1 + np.exp(np.log(1 / adjacent_probs - 1).mean())))


def _solve_linear_system(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_GRADIENT_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-4 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
