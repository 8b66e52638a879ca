"""Regularized logistic regression for datasets that fit in memory."""

import numpy as np


def logit(prob):
    return np.log(prob) - np.log1p(-prob)


def sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _minimize_loss(
    features, targets, counts, weights, penalty, newton_step
) -> np.ndarray:
    """Minimize penalized log loss using `newton_step(weights, gradient, hessian)` and step halving."""

    def loss(w: np.ndarray) -> float:
        log_odds = features @ w
        return counts @ (np.logaddexp(0, log_odds) - targets * log_odds) + penalty(w)

    for _ in range(50):
        probs = sigmoid(features @ weights)
        scaled = features * np.sqrt(counts * probs * (1 - probs))[:, None]
        step = newton_step(
            weights, features.T @ (counts * (probs - targets)), scaled.T @ scaled
        )
        prev_loss = loss(weights)
        while loss(weights + step) > prev_loss:
            step /= 2
        weights = weights + step
        if prev_loss - loss(weights) < 1e-3:
            break
    return weights


def fit_ridge(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit weights to soft targets, with a unit L2 penalty on the distance from `prior_weights`."""

    def newton_step(weights, gradient, hessian):
        return np.linalg.solve(
            hessian + np.eye(len(prior_weights)), prior_weights - weights - gradient
        )

    def penalty(weights):
        return ((weights - prior_weights) ** 2).sum() / 2

    return _minimize_loss(
        features, targets, counts, prior_weights, penalty, newton_step
    )


def fit_lasso(
    features: np.ndarray, labels: np.ndarray, l1_strength: float
) -> np.ndarray:
    """Fit weights for Boolean features by coordinate descent, L1-penalizing all but the first."""
    packed = np.packbits(features, axis=1)
    row_keys = np.ascontiguousarray(packed).view(f"V{packed.shape[1]}").ravel()
    _, unique_indices, inverse, counts = np.unique(row_keys, True, True, True)
    penalties = np.append(0, np.full(features.shape[1] - 1, l1_strength))

    def newton_step(weights, gradient, hessian):
        new_weights = weights.copy()
        diagonal = hessian.diagonal() + 1e-9
        for _ in range(50):
            prev_weights = new_weights.copy()
            for j in np.flatnonzero(
                (new_weights != 0) | (np.abs(gradient) > penalties)
            ):
                rho = new_weights[j] * diagonal[j] - gradient[j]
                thresholded = (
                    np.sign(rho) * max(abs(rho) - penalties[j], 0) / diagonal[j]
                )
                gradient += (thresholded - new_weights[j]) * hessian[j]
                new_weights[j] = thresholded
            if np.abs(new_weights - prev_weights).max() < 1e-4:
                break
        return new_weights - weights

    unique_rows = features[unique_indices].astype(float)
    mean_labels = np.bincount(inverse, labels) / counts
    initial_weights = np.zeros(features.shape[1])
    return _minimize_loss(
        unique_rows,
        mean_labels,
        counts,
        initial_weights,
        lambda w: penalties @ np.abs(w),
        newton_step,
    )
