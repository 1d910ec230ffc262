"""Gradient descent for small models trained on size-limited samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

_MEAN_DECAY, _TINY = 0.9, 1e-8


def adam(
    initial_params: Sequence[np.ndarray],
    grad_fn: Callable[..., Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
    beta2: float = 0.999,
) -> list[np.ndarray]:
    """Minimize with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    params = [np.array(param, np.float64) for param in initial_params]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        bias_correction = np.sqrt(1 - beta2**step) / (1 - _MEAN_DECAY**step)
        step_size = learning_rate * (1 - step / (steps + 1)) * bias_correction
        for param, m, v, grad in zip(
            params, first_moments, second_moments, grad_fn(*params)
        ):
            m += (1 - _MEAN_DECAY) * (grad - m)
            v += (1 - beta2) * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + _TINY)
    return params
