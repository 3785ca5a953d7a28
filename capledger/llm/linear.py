"""Linear support vector machines fitted by dual coordinate descent."""

from __future__ import annotations

import numpy as np


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, cost: float = 1.0,
              passes: int = 12, seed: int = 0) -> np.ndarray:
    """Weights (and a bias at the end) of the largest margin between rows of sign 1 and -1.

    Each row is its feature numbers and their values. One dual variable is solved
    exactly at a time; errors of the rarer class weigh as much as the others' in sum.
    """
    weights = np.zeros(size + 1)
    duals = np.zeros(len(rows))
    limits = np.where(signs > 0, cost * len(rows) / max(1, 2 * (signs > 0).sum()), cost * len(rows) / max(1, 2 * (signs < 0).sum()))
    lengths = [float(values @ values) + 1 for _, values in rows]
    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            features, values = rows[i]
            error = signs[i] * (weights[features] @ values + weights[-1]) - 1
            new = min(max(duals[i] - error / lengths[i], 0.0), limits[i])
            if new != duals[i]:
                step = (new - duals[i]) * signs[i]
                weights[features] += step * values
                weights[-1] += step
                duals[i] = new
    return weights


def fit_probability(margins: np.ndarray, positive: np.ndarray, passes: int = 50) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities 1 / (1 + exp(-(slope * margin + shift)))."""
    target = np.where(positive, (positive.sum() + 1) / (positive.sum() + 2), 1 / ((~positive).sum() + 2))
    inputs = np.stack([margins, np.ones_like(margins)], axis=1)
    fit = np.array([1.0, 0.0])
    for _ in range(passes):
        p = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        curve = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        fit = fit - np.linalg.solve(curve, inputs.T @ (p - target) + 1e-6 * fit)
    return max(float(fit[0]), 0.0), float(fit[1])
