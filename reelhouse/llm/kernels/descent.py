"""The gradient descent optimizer shared by the two classifiers."""

from collections.abc import Callable, Sequence

import numpy as np


def optimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update parameters in place with Adam (Kingma and Ba, 2015) and linear learning rate decay."""
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad * grad - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
