"""Gradient descent for small models fitted on bounded samples."""

from collections.abc import Callable

import numpy as np

# Adam's moment decay factor. Kept low, as gradients shrink by orders of magnitude on separable data.
MEMORY = 0.9


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Minimise an objective with Adam (Kingma and Ba, ICLR 2015) and linear learning rate decay."""
    params = initial_params.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment = MEMORY * first_moment + (1 - MEMORY) * gradient
        second_moment = MEMORY * second_moment + (1 - MEMORY) * gradient**2
        direction = first_moment / (np.sqrt(second_moment * (1 - MEMORY**step)) + 1e-8)
        params -= rate * (1 - step / (steps + 1)) * direction
    return params


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
