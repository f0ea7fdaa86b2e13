"""A second-order factorisation machine (Rendle, 2010) for binary classification of sparse rows.

Each feature has a weight and a latent vector, and each pairwise interaction is the dot product of two such vectors.
The sum over all pairs equals (squared sum - sum of squares) / 2, so scoring a row is linear in its number of features.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from crowdtide.llm.words import lengths_to_offsets, concat_ranges, segment_sums


class SparseRows(NamedTuple):
    """Sparse rows in CSR format. Row ``i`` is the slice ``edges[i]:edges[i + 1]`` of ``features`` and ``values``."""

    edges: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        lengths = self.edges[row_indices + 1] - self.edges[row_indices]
        entries = concat_ranges(self.edges[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.features[entries], self.values[entries]
        )

    def extend(self, features: np.ndarray, values: np.ndarray) -> "SparseRows":
        """Return a copy with each row extended by the matching row of the ``features`` and ``values`` matrices."""
        insert_positions = np.repeat(self.edges[1:], features.shape[1])
        return SparseRows(
            self.edges + features.shape[1] * np.arange(len(self.edges)),
            np.insert(self.features, insert_positions, features.ravel()),
            np.insert(self.values, insert_positions, values.ravel()),
        )


@dataclass
class FactorizationMachine:
    """Binary classifier with a bias, and a linear weight and a row of latent ``factors`` per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        *,
        rank: int = 8,
        epochs: int = 3,
        min_steps: int = 400,
        batch_size: int = 64,
        learning_rate: float = 0.1,
        l2_penalty: float = 1e-3,
        seed: int = 0,
    ) -> "FactorizationMachine":
        """Fit the model by minimising log loss with AdaGrad over shuffled minibatches.

        Trains for ``epochs`` epochs, or more if a small dataset needs them to reach ``min_steps`` batches. Features
        not seen in training have no effect on predictions.
        """
        rng = np.random.default_rng(seed)
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        parameters = np.zeros((n_features, 1 + rank), np.float32)
        seen_features = np.flatnonzero(np.bincount(rows.features, minlength=n_features))
        parameters[seen_features, 1:] = rng.normal(0, 0.01, (len(seen_features), rank))
        model = cls(prior, parameters[:, 0], parameters[:, 1:])

        # Initialise the AdaGrad accumulators above zero so that a rare word's first update is not a full step.
        grad_sq_sums = np.full_like(parameters, 1e-3)
        bias_grad_sq_sum = 1e-3
        for batch_indices in _iter_minibatches(
            len(labels), batch_size, epochs, min_steps, rng
        ):
            bias_grad, active_features, grads = model._gradient(
                rows.take(batch_indices), labels[batch_indices]
            )
            grads += l2_penalty * parameters[active_features]
            grad_sq_sums[active_features] = active_sq_sums = (
                grad_sq_sums[active_features] + grads**2
            )
            parameters[active_features] -= (
                learning_rate * grads / np.sqrt(active_sq_sums)
            )
            bias_grad_sq_sum += bias_grad**2
            model.bias -= learning_rate * bias_grad / bias_grad_sq_sum**0.5
        return cls(model.bias, model.weights.copy(), model.factors.copy())

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of the positive class for each row."""
        return _sigmoid(self.logits(rows).astype(float))

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = self.factors[rows.features] * rows.values[:, None]
        sums = segment_sums(scaled, rows.edges)
        feature_terms = self.weights[rows.features] * rows.values - 0.5 * np.einsum(
            "ij,ij->i", scaled, scaled
        )
        return (
            self.bias
            + segment_sums(feature_terms, rows.edges)
            + 0.5 * (sums**2).sum(axis=1),
            scaled,
            sums,
        )

    def _gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss's bias gradient, the active features, and their weight and factor gradients."""
        logits, scaled, sums = self._forward(rows)
        errors = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        row_indices = np.repeat(np.arange(len(labels)), np.diff(rows.edges))
        weight_grads = (errors[row_indices] * rows.values)[:, None]
        order = np.argsort(rows.features)
        group_starts = np.flatnonzero(np.diff(rows.features[order], prepend=-1))
        grads = np.hstack([weight_grads, weight_grads * (sums[row_indices] - scaled)])[
            order
        ]
        return (
            float(errors.sum()),
            rows.features[order[group_starts]],
            np.add.reduceat(grads, group_starts),
        )


def _iter_minibatches(
    n_rows: int, batch_size: int, epochs: int, min_steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield shuffled row indices in evenly sized batches of up to ``batch_size``. Each epoch covers every row once."""
    steps_per_epoch = math.ceil(n_rows / batch_size)
    for _ in range(
        max(epochs, math.ceil(min_steps / steps_per_epoch)) if n_rows else 0
    ):
        yield from np.array_split(rng.permutation(n_rows), steps_per_epoch)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
