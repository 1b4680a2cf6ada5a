"""A small logistic regression for bounded training samples."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(features: np.ndarray, target: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights, the intercept last, by Newton's method. ``target`` may hold probabilities.

    Without rows, all weights are 0.
    """
    rows = np.hstack([features, np.ones((len(features), 1))])
    ridge = np.full(rows.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        guess = sigmoid(rows @ weights)
        slope = rows.T @ (guess - target) + ridge * weights
        bend = (rows * (guess * (1 - guess))[:, None]).T @ rows + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights
