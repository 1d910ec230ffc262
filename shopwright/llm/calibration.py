"""Probability calibration for classifier logits using temperature scaling."""

from __future__ import annotations

import numpy as np

_TEMPERATURES = np.geomspace(0.25, 16, 121)
_HOLDOUT_STRIDE = 5


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def calibration_mask(labels: np.ndarray) -> np.ndarray:
    """Return a stratified holdout mask that selects every fifth row of each class."""
    mask = np.zeros(len(labels), bool)
    for label in np.unique(labels):
        mask[
            np.flatnonzero(labels == label)[_HOLDOUT_STRIDE - 1 :: _HOLDOUT_STRIDE]
        ] = True
    return mask


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy, or 1 for empty input.

    As in Platt scaling, labels are smoothed as if one extra row had been misclassified. Otherwise
    a perfectly classified sample would push the probabilities to 0 and 1.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (1 - smoothing) * np.eye(logits.shape[1])[
        labels
    ] + smoothing / logits.shape[1]

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return (np.logaddexp.reduce(scaled, 1) - np.vecdot(targets, scaled)).sum()

    return float(min(_TEMPERATURES, key=loss))
