"""Turning a classifier's raw scores into probabilities."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def calibrate(x: np.ndarray, label: np.ndarray, start: tuple[float, float] = (0.0, 1.0), steps: int = 50) -> tuple[float, float]:
    """Shift and scale that turn a feature into log odds of label 1, kept near ``start`` where labels are few."""
    x = np.stack((np.ones_like(x), x), axis=1)
    b = np.array(start)
    for _ in range(steps):
        p = sigmoid(x @ b)
        slope = x.T @ (label - p) - 0.5 * (b - np.array(start))
        curve = (x.T * (p * (1 - p))) @ x + 0.5 * np.eye(2)
        b = b + np.clip(np.linalg.solve(curve, slope), -1, 1)
    return float(b[0]), float(max(b[1], 0.0))
