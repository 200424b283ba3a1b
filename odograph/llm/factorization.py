"""A factorization machine for binary classification (Rendle, 2010).

Each feature has a weight and a small latent factor vector, and pairwise interactions are dot products of these vectors.
The sum over all pairs equals half of (the square of the sum minus the sum of the squares), so it takes linear time.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from odograph.llm.arrays import section_indices, concat_ranges

_STEPS, _STEP_ROWS = 600, 64
_LEARNING_RATE, _DECAY = 0.2, 2e-3
_INIT_SCALE = 0.02

# Prevents large updates for rarely seen features.
_INITIAL_ACCUMULATOR = 1e-2


class SparseRows(NamedTuple):
    """CSR matrix. Row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``features`` and ``values`` and must not be empty."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> Self:
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], sizes)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            np.r_[0, np.cumsum(sizes)],
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """Binary classifier. ``table`` has one row per feature: its linear weight followed by its latent factors."""

    bias: float
    table: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        num_features: int,
        rank: int,
        prior: float,
        seed: int,
    ) -> Self:
        """Minimize logistic loss with AdaGrad, starting from ``prior``. With no rows, every prediction is ``prior``."""
        rng = np.random.default_rng(seed)
        model = cls(
            float(np.log(prior / (1 - prior))), np.zeros((num_features, 1 + rank))
        )
        if not len(labels):
            return model
        model.table[:, 1:] = rng.normal(0, _INIT_SCALE, (num_features, rank))
        squared_grad_sums = np.full_like(model.table, _INITIAL_ACCUMULATOR)
        for batch_indices in rng.integers(len(labels), size=(_STEPS, _STEP_ROWS)):
            gradient = (
                model.gradient(rows.take(batch_indices), labels[batch_indices])
                + _DECAY * model.table
            )
            squared_grad_sums += gradient**2
            model.table[:] -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean logistic loss with respect to ``table``."""
        probabilities, terms, sums = self._forward(rows)
        row_indices = section_indices(rows.bounds)
        entry_grads = sums[row_indices] - terms
        entry_grads[:, 0] = 1
        entry_grads *= (
            (probabilities - labels)[row_indices] * rows.values / len(labels)
        )[:, None]
        return np.column_stack(
            [
                np.bincount(rows.features, grad, len(self.table))
                for grad in entry_grads.T
            ]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.table[rows.features] * rows.values[:, None]
        sums = np.add.reduceat(terms, rows.bounds[:-1])
        sum_of_squares = np.add.reduceat(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.bounds[:-1]
        )
        logits = (
            self.bias
            + sums[:, 0]
            + ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, terms, sums
