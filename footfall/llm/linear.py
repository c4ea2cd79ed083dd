"""Newton solvers for the small, dense problems that remain after Spark has reduced the data."""

from __future__ import annotations

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a weighted, L2-regularized logistic regression and return its coefficients. Targets may be probabilities."""
    coefficients = np.zeros(features.shape[1])
    ridge = penalty * np.eye(features.shape[1])
    for _ in range(100):
        predicted = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (predicted - targets)) + penalty * coefficients
        )
        step = np.linalg.solve(
            (features.T * (weights * predicted * (1 - predicted))) @ features + ridge,
            gradient,
        )
        coefficients -= step
        if np.abs(step).max() < 1e-8:
            break
    return coefficients


def fit_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss to labels of -1 or +1 and return its weights.

    The decision function is ``features @ weights - 1``. The fixed bias puts an all-zero example on the negative margin.
    """

    def slack(weights: np.ndarray) -> np.ndarray:
        return (1 - labels * (features @ weights.astype(features.dtype) - 1)).clip(
            min=0
        )

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + cost * np.square(slack(weights)).sum()

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        violates_margin = slack(weights) > 0
        support = features[violates_margin]
        targets = (labels[violates_margin] + 1).astype(features.dtype)
        step = (
            np.linalg.solve(
                support.T @ support + np.eye(len(weights)) / cost, support.T @ targets
            )
            - weights
        )
        previous_loss = objective(weights)
        while objective(weights + step) > previous_loss and np.abs(step).max() > 1e-9:
            step /= 2
        weights += step
        if objective(weights) > previous_loss * (1 - 1e-4):
            break
    return weights
