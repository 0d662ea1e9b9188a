"""Calibrates classifier scores into probabilities by logistic regression on the training sample."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

_MAX_PASSES = 100


class SparseFeature(NamedTuple):
    """A sparse feature column: row indices, their values, and the prior for its weight."""

    rows: np.ndarray
    values: np.ndarray
    prior: float = 0.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic_regression(
    features: Sequence[SparseFeature],
    labels: np.ndarray,
    population: dict[int, int],
    ridge: float,
) -> tuple[float, np.ndarray]:
    """Fit an intercept and non-negative weights by coordinate descent with Newton steps.

    The sample must contain both labels, 0 and 1. Examples are reweighted to match the class
    proportions in ``population``. ``ridge`` is the L2 penalty shrinking weights to their priors.
    """
    proportions = np.array([population[0], population[1]]) / (
        population[0] + population[1]
    )
    sample_weights = (proportions * len(labels) / np.bincount(labels))[labels]
    columns = [SparseFeature(np.arange(len(labels)), np.ones(len(labels))), *features]
    weights = np.zeros(len(columns))
    log_odds = np.zeros(len(labels))
    for _ in range(_MAX_PASSES):
        prev_weights = weights.copy()
        for j, (rows, values, prior) in enumerate(columns):
            p = sigmoid(log_odds[rows])
            weighted_values = sample_weights[rows] * values
            gradient = weighted_values @ (p - labels[rows]) + ridge * (
                weights[j] - prior
            )
            hessian = weighted_values @ (values * p * (1 - p)) + ridge
            step = min(max(-gradient / hessian, -0.5, -weights[j] if j else -0.5), 0.5)
            weights[j] += step
            log_odds[rows] += step * values
        if np.abs(weights - prev_weights).max() < 0.01:
            break
    else:
        log.warning("The log-odds have not converged after %d passes", _MAX_PASSES)
    return float(weights[0]), weights[1:]
