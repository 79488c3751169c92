"""Gradient descent optimizer shared by the classifiers."""

from __future__ import annotations

import numpy as np


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    _DECAY, _SQUARE_DECAY = 0.9, 0.99

    def __init__(self, parameters: np.ndarray, rate: float, floor: float = 1e-12):
        """Set the learning rate and epsilon: gradients well above ``floor`` step by about ``rate``, others by less."""
        self._parameters = parameters
        self._rate = rate
        self._floor = floor
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._n_steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Apply one descent step for the given gradient."""
        self._n_steps += 1
        self._mean += (1 - self._DECAY) * (gradient - self._mean)
        self._square += (1 - self._SQUARE_DECAY) * (gradient**2 - self._square)
        corrected_mean = self._mean / (1 - self._DECAY**self._n_steps)
        corrected_rms = np.sqrt(self._square / (1 - self._SQUARE_DECAY**self._n_steps))
        self._parameters -= self._rate * corrected_mean / (corrected_rms + self._floor)
