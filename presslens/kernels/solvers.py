"""Numerical solvers that fit small models to counts already aggregated by Spark."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def fit_ridge_logistic(series: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression with unit L2 penalty per series and return intercepts and slopes.

    Each series is a list of ``x, trials, hits``. All series are fitted at once using Newton's
    method, halving each step until the objective improves.
    """
    series_ids = pc.list_parent_indices(series).to_numpy()
    x, trials, successes = (
        column.to_numpy().astype(float) for column in series.flatten().flatten()
    )

    def sum_by_series(values: np.ndarray) -> np.ndarray:
        return np.bincount(series_ids, values, minlength=len(series))

    def loss(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        logits = a[series_ids] + b[series_ids] * x
        nll = successes * np.logaddexp(0, -logits) + (
            trials - successes
        ) * np.logaddexp(0, logits)
        return sum_by_series(nll) + (a * a + b * b) / 2

    a, b = np.zeros(len(series)), np.zeros(len(series))
    for _ in range(100):
        prob = np.exp(-np.logaddexp(0, -(a[series_ids] + b[series_ids] * x)))
        residual = successes - trials * prob
        weight = trials * prob * (1 - prob)
        grad_a = sum_by_series(residual) - a
        grad_b = sum_by_series(residual * x) - b
        h_aa = sum_by_series(weight) + 1
        h_ab = sum_by_series(weight * x)
        h_bb = sum_by_series(weight * x * x) + 1
        step = np.array(
            [h_bb * grad_a - h_ab * grad_b, h_aa * grad_b - h_ab * grad_a]
        ) / (h_aa * h_bb - h_ab**2)
        max_loss = loss(a, b) * (1 + 1e-12)
        while (overshot := loss(a + step[0], b + step[1]) > max_loss).any():
            step[:, overshot] /= 2
        a, b = a + step[0], b + step[1]
        if np.abs(step).max(initial=0) < 1e-12:
            break
    return a, b
