"""Logistic regression on a small table of counts pre-aggregated by Spark."""

import numpy as np

MAX_STEPS = 200


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    positives: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit weights to predict `positives` out of `counts`, with L2 regularization towards `prior`.

    Uses Newton's method with a backtracking line search, so it converges from any starting point.
    """

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        penalty = ridge / 2 * ((weights - prior) ** 2).sum()
        return counts @ np.logaddexp(0, log_odds) - positives @ log_odds + penalty

    weights = prior.astype(float)
    for _ in range(MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * probs - positives) + ridge * (weights - prior)
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(prior)), gradient)
        prev_loss = compute_loss(weights)
        while compute_loss(weights - step) > prev_loss:
            step /= 2
        weights = weights - step
        if prev_loss - compute_loss(weights) <= 1e-10 * (1 + prev_loss):
            return weights
    raise RuntimeError(f"Logistic regression did not converge in {MAX_STEPS} steps")
