"""Logistic regression on a bounded sample."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    l2_penalty: float = 1.0,
    tolerance: float = 1e-8,
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights, taking damped Newton steps until the loss converges."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + l2_penalty * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + l2_penalty * weights
        step = np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features
            + l2_penalty * np.eye(len(weights)),
            gradient,
        )
        prev_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights - step)) > prev_loss:
            step /= 2
        weights = weights - step
        if not prev_loss - new_loss > tolerance * (1 + new_loss):
            return weights
