"""Logistic regression on a small sparse matrix, with soft labels (probabilities) as targets."""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

_NEWTON_STEPS = 12
_SOLVER_STEPS = 15


@dataclass(frozen=True)
class SparseMatrix:
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _dot(x: np.ndarray, y: np.ndarray) -> float:
    """Compute a dot product without ``@``, whose threading overhead far outweighs the gain on vectors this small."""
    return (x * y).sum()


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system using Jacobi-preconditioned conjugate gradients."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = _dot(residual, direction)
    for _ in range(_SOLVER_STEPS):
        if error <= 1e-3 * initial_error:
            break
        product = matvec(direction)
        step_size = error / _dot(direction, product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = _dot(residual, residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return solution


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: np.ndarray,
) -> np.ndarray:
    """Fit weights by Newton's method, minimising weighted cross-entropy plus ``sum(l2_penalty * weights**2) / 2``."""
    squared_features = replace(features, values=features.values**2)

    def loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return (
            _dot(sample_weights, np.logaddexp(0, logits) - targets * logits)
            + _dot(l2_penalty, weights**2) / 2
        )

    def newton_step(weights: np.ndarray) -> np.ndarray:
        predicted = sigmoid(features.times(weights))
        curvature = sample_weights * predicted * (1 - predicted)
        return _solve_conjugate_gradient(
            lambda vector: features.transposed_times(curvature * features.times(vector))
            + l2_penalty * vector,
            squared_features.transposed_times(curvature) + l2_penalty,
            features.transposed_times(sample_weights * (targets - predicted))
            - l2_penalty * weights,
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        step = newton_step(weights)
        current_loss = loss(weights)
        while loss(weights + step) > current_loss and np.abs(step).max() > 1e-9:
            step /= 2
        weights += step
    return weights
