"""Logistic regression on a bounded sample."""

import numpy as np

_MAX_ITERATIONS = 50


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights by Newton's method, minimizing total logistic loss plus the L2 term `penalty / 2 * ||w||^2`."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + penalty / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probabilities = sigmoid(features @ weights)
        gradient = (probabilities - targets) @ features + penalty * weights
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
