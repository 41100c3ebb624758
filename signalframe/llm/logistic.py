"""Logistic regression on a bounded sample."""

import numpy as np

MAX_NEWTON_ITERATIONS = 50
MAX_MARGIN_CHANGE = 4.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit L2-regularized logistic regression with a damped Newton method.

    Minimizes the weighted log loss plus half the squared distance from ``prior_weights``.
    """
    weights = prior_weights.astype(float)
    for _ in range(MAX_NEWTON_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = (
            (sample_weights * (probs - labels)) @ features + weights - prior_weights
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        margin_change = np.abs(features @ step).max(initial=0)
        weights -= step / max(margin_change / MAX_MARGIN_CHANGE, 1)
        if margin_change < 1e-9:
            break
    return weights
