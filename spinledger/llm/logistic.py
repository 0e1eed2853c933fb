"""Ridge logistic regression on a training sample that fits in memory."""

from collections import deque
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-8
_LBFGS_HISTORY_SIZE = 20


def bounded_sample(df: DataFrame, keys: list[str], max_rows: int) -> DataFrame:
    """Sample ``max_rows`` rows deterministically by hashing ``keys``, or all rows if fewer exist."""
    key_hash = xxhash64(*keys)
    # Pre-filter so that each task does not send ``max_rows`` candidates to the final merge.
    fraction = (2 * max_rows + 100) / (df.count() + 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *keys)
        .limit(max_rows)
    )


@dataclass(frozen=True)
class Sparse:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transpose(self) -> "Sparse":
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])

    def only(self, column_mask: np.ndarray) -> "Sparse":
        """Return a copy with all columns outside ``column_mask`` set to zero."""
        mask = column_mask[self.columns]
        return Sparse(
            self.rows[mask], self.columns[mask], self.values[mask], self.shape
        )

    def beside(self, *new_columns: np.ndarray) -> "Sparse":
        """Return a copy with dense columns appended on the right."""
        n_rows, n_cols = self.shape
        return Sparse(
            np.append(self.rows, np.tile(np.arange(n_rows), len(new_columns))),
            np.append(
                self.columns, np.repeat(n_cols + np.arange(len(new_columns)), n_rows)
            ),
            np.concatenate([self.values, *new_columns]),
            (n_rows, n_cols + len(new_columns)),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logits, 700)))


def fit_logistic(
    features: np.ndarray | Sparse,
    labels: np.ndarray | float,
    ridge: np.ndarray | float,
    sample_weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit weights that minimise the total logistic loss plus ``sum(ridge / 2 * weights**2)``.

    Uses L-BFGS with backtracking line search. To fit an intercept, include a column of ones in
    ``features``.
    """

    def compute_loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        losses = sample_weights * (np.logaddexp(0, logits) - labels * logits)
        errors = sample_weights * (sigmoid(logits) - labels)
        penalty_grad = ridge * weights
        return (
            losses.sum() + penalty_grad @ weights / 2,
            features.transpose() @ errors + penalty_grad,
        )

    weights, history = np.zeros(features.shape[1]), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, grad = compute_loss_and_grad(weights)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(grad, history)
        if -(step @ grad) <= _TOLERANCE * (1 + loss):
            break
        while (trial := compute_loss_and_grad(weights + step))[0] > loss + 1e-4 * (
            step @ grad
        ):
            step /= 2
        if step @ (grad_diff := trial[1] - grad) > 0:
            history.append((step, grad_diff))
        weights, (loss, grad) = weights + step, trial
    return weights


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over recent steps and their gradient differences."""
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += step * (alphas.pop() - grad_diff @ direction / (step @ grad_diff))
    return direction
