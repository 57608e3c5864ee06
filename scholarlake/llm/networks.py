"""Small pieces that the numpy networks share."""

from __future__ import annotations

import numpy as np


class Adam:
    """Adam updates in place for a list of weight arrays."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.first = [np.zeros_like(w) for w in weights]
        self.second = [np.zeros_like(w) for w in weights]

    def update(self, grads: list[np.ndarray]) -> None:
        self.step += 1
        for w, g, a, b in zip(self.weights, grads, self.first, self.second):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            w -= self.rate * (a / (1 - 0.9**self.step)) / (np.sqrt(b / (1 - 0.99**self.step)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5
