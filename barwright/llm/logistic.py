"""Logistic regression for the small, bounded datasets used to calibrate classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior_mean: np.ndarray, strength: float
) -> np.ndarray:
    """Return the MAP coefficients under a Gaussian prior, or ``prior_mean`` for empty input."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.logaddexp(0, logits) - labels * logits
        return log_loss.sum() + strength * np.square(weights - prior_mean).sum() / 2

    weights = prior_mean.astype(float)
    for _ in range(100):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probabilities - labels) + strength * (
            weights - prior_mean
        )
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        step = np.linalg.solve(hessian + strength * np.eye(len(prior_mean)), gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    return weights
