"""Logistic regression for fitting classifiers on small, bounded samples."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_STEPS = 50
_TOLERANCE = 1e-5


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class LogisticModel(NamedTuple):
    """The weights and bias of a logistic regression model."""

    weights: Sequence[float]
    bias: float = 0.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of ``features``."""
        return features @ np.asarray(self.weights) + self.bias


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior: LogisticModel,
    strength: float,
    sample_weight: np.ndarray | float = 1.0,
) -> LogisticModel:
    """Fit the MAP estimate under a Gaussian prior with mean ``prior`` and precision ``strength``.

    Weights that the data does not constrain keep their prior values, so an empty or single-class
    sample still yields a usable model.
    """
    design_matrix = np.column_stack([features, np.ones(len(features))])
    prior_mean = np.array([*prior.weights, prior.bias], float)

    def loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2.0 * labels) * (design_matrix @ weights))
        return np.sum(sample_weight * log_loss) + strength / 2 * np.sum(
            (weights - prior_mean) ** 2
        )

    weights = prior_mean
    for _ in range(_MAX_STEPS):
        probs = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (sample_weight * (probs - labels)) + strength * (
            weights - prior_mean
        )
        hessian = (
            design_matrix.T * (sample_weight * probs * (1 - probs))
        ) @ design_matrix
        step = np.linalg.solve(hessian + strength * np.eye(len(prior_mean)), gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return LogisticModel(weights[:-1], float(weights[-1]))
