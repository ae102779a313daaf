"""Fit small convex models to samples of bounded size."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression of boolean ``labels`` on ``features`` and return its coefficients."""

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.einsum("ij,j", features, coefficients)
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + penalty * dot(
            coefficients, coefficients
        ) / 2
        return (
            loss,
            np.einsum("ij,i", features, sigmoid(logits) - labels)
            + penalty * coefficients,
        )

    return minimise(loss_and_gradient, np.zeros(features.shape[1]), iterations=200)


def minimise(objective: Objective, point: np.ndarray, iterations: int) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a convex objective that returns its value and gradient."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    value, gradient = objective(point)
    for _ in range(iterations):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(point + step))[0] > value + 1e-4 * dot(
            gradient, step
        ) + 1e-9:
            step /= 2
        if value - trial[0] <= 1e-6 * value:
            break
        history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.abs(gradient).max(), 1.0)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(dot(step, direction) / dot(step, gradient_delta))
        direction -= alphas[-1] * gradient_delta
    direction *= dot(*history[-1]) / dot(history[-1][1], history[-1][1])
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - dot(gradient_delta, direction) / dot(step, gradient_delta)
        ) * step
    return direction


def dot(left: np.ndarray, right: np.ndarray) -> float:
    # Unlike a threaded BLAS product, this sums in the same order on every machine.
    return float(np.einsum("i,i", left, right))
