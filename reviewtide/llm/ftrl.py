"""Multinomial logistic regression by follow-the-regularised-leader (FTRL-Proximal; McMahan et al., 2013).

For each feature and class, the optimiser accumulates the adjusted gradient sum and the sum of squared gradients.
The weight is derived from these in closed form, and is exactly 0 while the gradient sum is within the L1 threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reviewtide.llm.character_grams import SparseRows
from reviewtide.llm.words import (
    offsets,
    ragged_indices,
    run_start_mask,
    sort_with_indices,
)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with learning rate ``alpha / (beta + sqrt(grad_sq_sum))`` and elastic net regularisation."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss.

        ``state`` holds the adjusted gradient sums followed by the sums of squared gradients.
        """
        grad_sum, grad_sq_sum = state
        thresholded = np.sign(grad_sum) * np.maximum(np.abs(grad_sum) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def learn(self, state: np.ndarray, batch: SparseRows, labels: np.ndarray) -> None:
        """Update ``state`` in place from one mini-batch. Only features present in the batch are updated."""
        features, order = sort_with_indices(batch.features.astype(np.int64))
        is_run_start = run_start_mask(features)
        active_features = features[is_run_start]
        inverse = np.empty_like(order)
        inverse[order] = np.cumsum(is_run_start) - 1

        prev_state = state[:, active_features]
        weights = self.weights(prev_state)
        errors = np.exp(
            log_softmax(batch.sums(weights[inverse] * batch.values[:, None]))
        )
        errors[np.arange(len(batch)), labels] -= 1
        grad = np.add.reduceat(
            errors[batch.owners[order]] * batch.values[order, None],
            np.flatnonzero(is_run_start),
        )

        grad_sq_sum = prev_state[1] + grad**2
        state[0, active_features] = (
            prev_state[0]
            + grad
            - (np.sqrt(grad_sq_sum) - np.sqrt(prev_state[1])) / self.alpha * weights
        )
        state[1, active_features] = grad_sq_sum


class SparseWeights:
    """Sparse weight matrix that stores only the non-zero weights, indexed by feature."""

    def __init__(self, weights: np.ndarray):
        features, self._classes = (
            indices.astype(np.int32) for indices in np.nonzero(weights)
        )
        self._values = weights[features, self._classes]
        self._counts = np.count_nonzero(weights, axis=1).astype(np.int32)
        self._first = offsets(self._counts)
        self.n_classes = weights.shape[1]

    def __len__(self) -> int:
        return len(self._values)

    def logits(self, batch: SparseRows) -> np.ndarray:
        entry_indices, local_indices = ragged_indices(self._counts[batch.features])
        weight_indices = self._first[batch.features][entry_indices] + local_indices
        logit_indices = (batch.owners * self.n_classes)[entry_indices] + self._classes[
            weight_indices
        ]
        sums = np.bincount(
            logit_indices,
            batch.values[entry_indices] * self._values[weight_indices],
            len(batch) * self.n_classes,
        )
        return sums.reshape(len(batch), self.n_classes)
