"""Weighted logistic regression on sparse rows, small enough for one process."""

from __future__ import annotations

import numpy as np

#: Entries of the matrix handled at a time, which bounds the temporary memory.
ENTRIES = 1 << 20


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray | None, scale: np.ndarray,
                 labels: np.ndarray, row_weights: np.ndarray, penalty: float,
                 steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept minimising the weighted mean log-loss plus ``penalty / 2 * |weights|**2``.

    Entry ``i`` of the matrix is ``values[i]`` (1 if there are no values) times its column's ``scale``, at
    (``rows[i]``, ``columns[i]``).  Uses accelerated gradient descent with a step from the largest
    curvature, so there is no learning rate to set.
    """
    share = row_weights / row_weights.sum()
    parts = [slice(start, start + ENTRIES) for start in range(0, len(rows), ENTRIES)]

    def added(to: np.ndarray, source: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        total = np.zeros(size)
        for part in parts:
            entry = source[at[part]] if values is None else source[at[part]] * values[part]
            total += np.bincount(to[part], entry, size)
        return total

    def product(weights: np.ndarray) -> np.ndarray:
        return added(rows, weights * scale, columns, len(labels))

    def transposed(row_values: np.ndarray) -> np.ndarray:
        return added(columns, row_values, rows, len(scale)) * scale

    direction = np.ones(len(scale))
    largest = 0.0
    for _ in range(20):  # power iteration: the curvature is at most a quarter of the largest eigenvalue
        direction = transposed(share * product(direction))
        largest = float(np.linalg.norm(direction))
        direction /= max(largest, 1e-12)
    step = 1 / ((largest + 1) / 4 + penalty)

    weights = ahead = np.zeros(len(scale))
    rate = np.clip((share * labels).sum(), 1e-6, 1 - 1e-6)
    intercept = ahead_intercept = float(np.log(rate / (1 - rate)))
    for k in range(steps):
        error = share * (sigmoid(product(ahead) + ahead_intercept) - labels)
        new = ahead - step * (transposed(error) + penalty * ahead)
        new_intercept = ahead_intercept - step * error.sum()
        ahead = new + k / (k + 3) * (new - weights)
        ahead_intercept = new_intercept + k / (k + 3) * (new_intercept - intercept)
        weights, intercept = new, new_intercept
    return weights, float(intercept)
