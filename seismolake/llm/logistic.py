"""Ridge logistic regression on small dense arrays, for models fitted on bounded samples."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


class Logistic:
    """Standardised inputs, Newton steps, one ridge for all weights but the intercept."""

    def __init__(self, ridge: float = 1.0):
        self.ridge = ridge

    def fit(self, x: np.ndarray, y: np.ndarray) -> Logistic:
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        z = self._inputs(x)
        penalty = np.full(z.shape[1], self.ridge)
        penalty[-1] = 1e-3
        self.weights = np.zeros(z.shape[1])
        for _ in range(25):
            p = sigmoid(z @ self.weights)
            slope = z.T @ (y - p) - penalty * self.weights
            curve = (z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty)
            step = np.linalg.solve(curve, slope)
            self.weights += step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
            if np.abs(step).max() < 1e-6:
                break
        return self

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.concatenate([z, np.ones((len(x), 1))], axis=1)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self._inputs(x) @ self.weights
