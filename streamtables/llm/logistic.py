"""Logistic regression on samples that fit the driver."""

from __future__ import annotations

import numpy as np


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of class 1 for each row of features."""
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights by Newton steps; ``ridge`` keeps them finite when the classes can be told apart fully."""
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = probability(x, w)
        slope = x.T @ (p - y) + ridge * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w
