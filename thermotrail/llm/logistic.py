"""In-memory logistic regression and Platt scaling."""

from collections import deque
from collections.abc import Callable

import numpy as np

from thermotrail.llm.arrays import segment_sums

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY = 8
_TOLERANCE = 1e-6
_SUFFICIENT_DECREASE = 1e-4


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    columns: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit L2-regularized logistic regression to a sparse matrix in CSR format and return one weight per column."""
    num_features = columns.max() + 1

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _log_loss(
            segment_sums(weights[columns] * values, offsets), labels
        )
        gradient = np.bincount(
            columns, values * np.repeat(residuals, np.diff(offsets)), num_features
        )
        return (
            loss + l2_penalty * (weights @ weights) / 2,
            gradient + l2_penalty * weights,
        )

    return _minimize(objective, np.zeros(num_features))


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out labels and return the slope and shift that map margins to calibrated log odds.

    Platt's smoothed targets and weak regularization towards the identity mapping limit overfitting on small samples.
    """
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    if not num_positive or not num_negative:
        return 1.0, 0.0
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])

    def objective(delta: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _log_loss(margins + design_matrix @ delta, targets)
        return loss + delta @ delta / 2, residuals @ design_matrix + delta

    slope_delta, shift = _minimize(objective, np.zeros(2)).tolist()
    return 1 + slope_delta, shift


def _log_loss(log_odds: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    return (np.logaddexp(0, log_odds) - targets * log_odds).sum(), sigmoid(
        log_odds
    ) - targets


def _minimize(objective: Objective, params: np.ndarray) -> np.ndarray:
    """Run L-BFGS with backtracking on a positive, strongly convex objective until the expected decrease is negligible."""
    (value, gradient), history = objective(params), deque(maxlen=_HISTORY)
    while True:
        step = -_apply_inverse_curvature(gradient, history)
        while (expected_decrease := -(gradient @ step)) > _TOLERANCE * value:
            new_value, new_gradient = objective(params + step)
            if value - new_value >= _SUFFICIENT_DECREASE * expected_decrease:
                break
            step /= 2
        else:
            return params
        history.append((step, new_gradient - gradient))
        params = params + step
        value = new_value
        gradient = new_gradient


def _apply_inverse_curvature(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ result) / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        result += (alpha - (grad_delta @ result) / (step @ grad_delta)) * step
    return result
