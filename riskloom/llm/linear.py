"""Fit sparse linear models to a bounded set of training examples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from riskloom.llm.ragged import RaggedArray

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

LBFGS_HISTORY_SIZE = 8
MAX_LINE_SEARCH_STEPS = 40


@dataclass(frozen=True)
class SparseRowMatrix:
    """A sparse matrix stored as the column indices and values of each row's non-zero entries."""

    columns: RaggedArray
    width: int
    values: np.ndarray | float = 1.0

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.columns.holding(
            weights.take(self.columns.values) * self.values
        ).reduce(np.add, np.float64)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns.values,
            np.repeat(row_weights, self.columns.sizes) * self.values,
            self.width,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def logistic_loss(
    features: SparseRowMatrix, targets: np.ndarray, l2: float
) -> Objective:
    """Build the summed log loss objective for targets in [0, 1]. Its parameters are the weights, then the bias.

    The bias is smoothed with a pseudo-count of 0.5 per class, which keeps it finite if a class is absent.
    """

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = parameters[:-1], parameters[-1]
        logits = np.append(features.times(weights), 0) + bias
        augmented_targets = np.append(targets, 0.5)
        errors = sigmoid(logits) - augmented_targets
        value = (
            np.sum(np.logaddexp(0, logits) - augmented_targets * logits)
            + l2 / 2 * weights @ weights
        )
        return value, np.append(
            features.transposed_times(errors[:-1]) + l2 * weights, errors.sum()
        )

    return loss


def minimise(
    objective: Objective,
    initial_point: np.ndarray,
    floor: np.ndarray | float = -np.inf,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a smooth function with L-BFGS, using ``floor`` as a lower bound on the parameters.

    Stops when a step reduces the objective by less than the relative ``tolerance``.
    """
    point, (value, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    while True:
        free_mask = (point > floor) | (gradient < 0)
        direction = _lbfgs_direction(gradient * free_mask, history) * free_mask
        for n_backtracks in range(MAX_LINE_SEARCH_STEPS):
            trial = np.maximum(point + direction / 2**n_backtracks, floor)
            trial_value, trial_gradient = objective(trial)
            if trial_value < value + min(1e-4 * gradient @ (trial - point), 0):
                break
        else:
            return point
        if value - trial_value < tolerance * max(abs(value), 1):
            return trial
        step = trial - point
        grad_diff = (trial_gradient - gradient) * free_mask
        if step @ grad_diff > 0:
            history.append((step, grad_diff, step @ grad_diff))
        point = trial
        value = trial_value
        gradient = trial_gradient


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton search direction using the two-loop recursion over ``history``."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    direction *= curvature / (grad_diff @ grad_diff)
    for step, grad_diff, curvature in history:
        direction += (alphas.pop() - grad_diff @ direction / curvature) * step
    return direction
