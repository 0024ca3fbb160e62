"""Logistic regression on sparse features, fitted with L-BFGS (Nocedal, 1980)."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from reelbook.llm.workers.ragged import segment_sums

_MAX_ITERATIONS = 300
_HISTORY_SIZE = 20
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        return segment_sums(
            self.values * weights[self.columns], self.offsets, np.float64
        )

    def total(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the sum of the rows, weighted by `row_weights`."""
        scaled = self.values * row_weights.repeat(np.diff(self.offsets))
        return np.bincount(self.columns, scaled, n_columns)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit(
    features: SparseRows, labels: np.ndarray, n_columns: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize log-loss plus the L2 term `penalty / 2 * ||w||^2`.
    Samples are weighted so that classes 0 and 1 have equal total weight."""
    sample_weights = len(labels) / 2 / np.bincount(labels, minlength=2)[labels]

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = features.times(weights) + params[-1]
        loss = np.sum(sample_weights * (np.logaddexp(0, logits) - labels * logits))
        errors = sample_weights * (sigmoid(logits) - labels)
        weight_grad = features.total(errors, n_columns) + penalty * weights
        return loss + penalty / 2 * weights @ weights, np.append(
            weight_grad, errors.sum()
        )

    solution = _minimize(compute_loss_and_gradient, np.zeros(n_columns + 1))
    return solution[:-1], float(solution[-1])


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a convex `objective` that returns its value and gradient, starting at `params`."""
    loss, gradient = objective(params)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (expected_decrease := -gradient @ step) > _TOLERANCE * (1 + loss):
            next_loss, next_gradient = objective(params + step)
            if next_loss <= loss - 1e-4 * expected_decrease:
                break
            step /= 2
        else:
            break
        history.append((step, next_gradient - gradient))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply `gradient` by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - grad_diff @ result / (step @ grad_diff)) * step
    return result
