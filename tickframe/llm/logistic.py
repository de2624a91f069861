"""Logistic regression on a bounded sample, used to fit the classifiers' feature views and calibrate their scores."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_indicators(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    n_features: int,
    steps: int = 200,
) -> np.ndarray:
    """Fit L2-regularised weights for binary features with Adagrad. Each row of ``features`` lists active indices."""
    weights = np.zeros(n_features)
    grad_sq_sums = np.ones(n_features)
    for _ in range(steps):
        errors = sample_weights * (sigmoid(weights[features].sum(axis=1)) - labels)
        gradient = (
            np.bincount(
                features.ravel(), np.repeat(errors, features.shape[1]), n_features
            )
            + weights
        )
        grad_sq_sums += gradient**2
        weights -= 0.5 * gradient / np.sqrt(grad_sq_sums)
    return weights


def fit_calibration(
    logits: np.ndarray, labels: np.ndarray, steps: int = 200
) -> np.ndarray:
    """Fit Platt scaling and return an intercept followed by one slope per column of ``logits``.

    On small samples, the prior keeps the slopes close to an unweighted average of the columns. Each step uses an
    upper bound on the Hessian, so it cannot overshoot.
    """
    design = np.column_stack([np.ones(len(logits)), logits])
    prior = np.append(0, np.full(logits.shape[1], 1 / logits.shape[1]))
    coefficients = prior.copy()
    for _ in range(steps):
        scores = design @ coefficients
        abs_scores = np.abs(scores) + 1e-9
        hessian_bound = design.T * (
            np.tanh(abs_scores / 2) / (2 * abs_scores)
        ) @ design + np.eye(len(prior))
        coefficients -= np.linalg.solve(
            hessian_bound, design.T @ (sigmoid(scores) - labels) + coefficients - prior
        )
    return coefficients
