"""Sparse matrix and L-BFGS optimizer for linear models over hashed text features."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np

from jamflow.llm.tasks import block_slices

HASH_BITS = 22

_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with one row per text and entries in row order."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    n_rows: int

    @classmethod
    def of_counts(cls, tokens: Sequence[tuple[np.ndarray, np.ndarray]], n_rows: int):
        """Build a token count matrix from (row indices, 64-bit hashes) array pairs."""
        rows, hashes = (np.concatenate(parts) for parts in zip(*tokens))
        flat_indices = rows << HASH_BITS | (hashes >> np.uint64(64 - HASH_BITS)).view(
            np.int64
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        return cls(
            flat_indices >> HASH_BITS,
            flat_indices & ((1 << HASH_BITS) - 1),
            counts,
            n_rows,
        )

    @classmethod
    def of_texts(
        cls, texts: Sequence[str], featurize: Callable[[Sequence[str]], "SparseRows"]
    ):
        """Build a feature matrix by applying ``featurize`` to one block of texts at a time."""
        blocks = block_slices([len(text) for text in texts]) or [slice(0, 0)]
        parts = [featurize(texts[block]) for block in blocks]
        row = np.concatenate(
            [part.row + block.start for part, block in zip(parts, blocks)]
        )
        column = np.concatenate([part.column for part in parts])
        return cls(
            row, column, np.concatenate([part.value for part in parts]), len(texts)
        )

    def restricted_to(self, columns: np.ndarray) -> "SparseRows":
        """Select the given columns and reindex them from 0."""
        index_map = np.full(1 << HASH_BITS, -1, dtype=np.int32)
        index_map[columns] = np.arange(len(columns))
        is_selected = index_map[self.column] >= 0
        column = index_map[self.column[is_selected]].astype(np.intp)
        return replace(
            self,
            row=self.row[is_selected],
            column=column,
            value=self.value[is_selected],
        )

    def shared_columns(self) -> np.ndarray:
        """Return the columns used by at least two rows. The rest could only overfit a single row."""
        return np.flatnonzero(np.bincount(self.column) > 1)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return _sum_by_index(self.row, self.value * weights[self.column], self.n_rows)

    def transposed_times(self, row_values: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per row."""
        return _sum_by_index(self.column, self.value * row_values[self.row], n_columns)


def to_dense_weights(columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a dense vector with one weight per hash bucket: 16 MB for any vocabulary size."""
    dense_weights = np.zeros(1 << HASH_BITS, dtype=np.float32)
    dense_weights[columns] = weights
    return dense_weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimize a smooth function using L-BFGS with a backtracking line search.

    ``objective`` must return the function's value and gradient.
    """
    point, (value, gradient) = initial_point, objective(initial_point)
    if not (np.isfinite(value) and np.isfinite(gradient).all()):
        raise ValueError(
            "The objective must be finite at the start, or no step could improve it"
        )
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient @ step) <= 1e-6 * max(value, 1e-6):
            break
        while not (trial := objective(point + step))[0] <= value + 1e-4 * (
            gradient @ step
        ):
            step = step / 2
        if step @ (gradient_delta := trial[1] - gradient) > 0:
            history.append((step, gradient_delta))
        point, (value, gradient) = point + step, trial
    return point


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(float, copy=False)


def _apply_inverse_hessian(gradient: np.ndarray, history: Sequence) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the history of (step, gradient delta) pairs."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - gradient_delta @ result / (step @ gradient_delta)) * step
    return result
