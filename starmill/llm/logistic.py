"""Logistic regression on a bounded sample of labelled rows."""

from dataclasses import dataclass

import numpy as np

NEWTON_STEPS = 50
TOLERANCE = 1e-3


@dataclass(frozen=True)
class Features:
    """A sparse feature matrix in coordinate (COO) format, with one row per example."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def dense(cls, matrix: np.ndarray) -> "Features":
        return cls(matrix.shape, *np.nonzero(matrix), matrix[matrix != 0])

    def with_column(self, values: np.ndarray) -> "Features":
        n_rows, n_cols = self.shape
        rows = np.append(self.rows, np.arange(n_rows))
        columns = np.append(self.columns, np.full(n_rows, n_cols))
        return Features(
            (n_rows, n_cols + 1), rows, columns, np.append(self.values, values)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def predict(features: Features, weights: np.ndarray) -> np.ndarray:
    """Return the probability of label 1 for each row. The last weight is the intercept."""
    return _sigmoid(features.times(weights) + weights[-1])


def fit_logistic(
    features: Features, labels: np.ndarray, sample_weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit a weighted logistic regression with an L2 penalty, using Newton's method with step halving."""
    features = features.with_column(np.ones(len(labels)))
    weights = np.zeros(features.shape[1])

    def loss(candidate: np.ndarray) -> float:
        margins = features.times(candidate)
        return (
            sample_weights * (np.logaddexp(0, margins) - labels * margins)
        ).sum() + ridge * candidate @ candidate / 2

    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(features.times(weights))
        gradient = (
            features.transposed_times(sample_weights * (probs - labels))
            + ridge * weights
        )
        if np.abs(gradient).max() < TOLERANCE:
            break
        step = _newton_step(
            features, sample_weights * probs * (1 - probs), ridge, gradient
        )
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _newton_step(
    features: Features, curvatures: np.ndarray, ridge: float, gradient: np.ndarray
) -> np.ndarray:
    """Approximate the Newton step with the conjugate gradient method, without forming the Hessian."""
    step = np.zeros(len(gradient))
    residual = gradient
    direction = gradient
    while (residual_norm_sq := residual @ residual) > gradient @ gradient / 100:
        hessian_product = (
            features.transposed_times(curvatures * features.times(direction))
            + ridge * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return step


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
