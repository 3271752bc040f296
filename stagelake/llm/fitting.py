"""Gradient descent for small models trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimize_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    num_weights: int,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Minimize a function with Adam, using zero-initialized weights and linear learning rate decay toward zero."""
    weights, first_moment, second_moment = np.zeros((3, num_weights))
    for step in range(1, steps + 1):
        grad = grad_fn(weights)
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-6)
        )
        weights -= rate * (1 - step / (steps + 1)) * update
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(log_odds / 2))
