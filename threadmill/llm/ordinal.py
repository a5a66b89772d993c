"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features, implemented in NumPy.

A single weight vector scores each row, and ordered thresholds map the scores to grades:
``P(grade > k) = sigmoid(score - threshold[k])``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from threadmill.llm.buffers import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)


class SparseRowMatrix(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRowMatrix:
        """Select rows by index, in the given order."""
        lengths = np.diff(self.offsets)[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRowMatrix(
            self.features[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            offsets_to_segment_ids(self.offsets),
            weights[self.features] * self.values,
            len(self.offsets) - 1,
        )


@dataclass(frozen=True)
class FitConfig:
    """Hyperparameters. ``sparsity`` is the L1 penalty; features in fewer than ``least_rows`` rows get zero weight."""

    steps: int = 800
    batch_rows: int = 128
    learning_rate: float = 50.0
    sparsity: float = 3.0
    least_rows: int = 3


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model. ``grades`` are the distinct ratings in ascending order; ``thresholds`` separate adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def probabilities(self, matrix: SparseRowMatrix) -> np.ndarray:
        """Return the probability of each grade, with one output row per input row."""
        return -np.diff(
            _compute_tail_probabilities(matrix.times(self.weights), self.thresholds),
            axis=1,
        )


def fit_ordinal(
    matrix: SparseRowMatrix,
    ratings: np.ndarray,
    num_features: int,
    config: FitConfig = FitConfig(),
) -> OrdinalModel:
    """Maximize the penalized likelihood with FTRL-Proximal (McMahan et al., 2013) on deterministic mini-batches.

    Thresholds are parameterized as the first threshold followed by the log of each gap, which keeps them ordered.
    """
    grades, labels = np.unique(ratings, return_inverse=True)
    all_weights = np.zeros(num_features, np.float32)
    if len(grades) < 2:
        return OrdinalModel(all_weights, np.empty(0), grades)

    feature_mask = (
        np.bincount(matrix.features, minlength=num_features) >= config.least_rows
    )
    entry_mask = feature_mask[matrix.features]
    reindexed_features = (np.cumsum(feature_mask, dtype=np.int32) - 1)[
        matrix.features[entry_mask]
    ]
    matrix = SparseRowMatrix(
        reindexed_features,
        matrix.values[entry_mask],
        lengths_to_offsets(entry_mask)[matrix.offsets],
    )
    weight_optimizer = _FtrlOptimizer(
        int(feature_mask.sum()), config.learning_rate, config.sparsity
    )
    threshold_optimizer = _FtrlOptimizer(len(grades) - 1, 0.5, 0.0)

    rng = np.random.default_rng(0)
    for _ in range(config.steps):
        batch_indices = rng.choice(
            len(labels), min(len(labels), config.batch_rows), replace=False
        )
        batch = matrix.take(batch_indices)
        batch_labels = labels[batch_indices]
        tails = _compute_tail_probabilities(
            batch.times(weight_optimizer.values),
            _decode_thresholds(threshold_optimizer.values),
        )
        p_at_least = tails[np.arange(len(batch_labels)), batch_labels]
        p_above = tails[np.arange(len(batch_labels)), batch_labels + 1]
        entry_gradients = (
            np.repeat(p_at_least + p_above - 1, np.diff(batch.offsets)) * batch.values
        )
        weight_optimizer.step(
            np.bincount(batch.features, entry_gradients, len(weight_optimizer.values))
        )

        likelihood = np.maximum(p_at_least - p_above, 1e-12)
        threshold_gradients = np.bincount(
            batch_labels, p_at_least * (1 - p_at_least) / likelihood, len(grades)
        )[1:]
        threshold_gradients -= np.bincount(
            batch_labels, p_above * (1 - p_above) / likelihood, len(grades)
        )[:-1]
        threshold_optimizer.step(
            np.cumsum(threshold_gradients[::-1])[::-1]
            * np.append(1, np.exp(threshold_optimizer.values[1:]))
        )

    all_weights[feature_mask] = weight_optimizer.values
    return OrdinalModel(
        all_weights, _decode_thresholds(threshold_optimizer.values), grades
    )


class _FtrlOptimizer:
    """Follow-the-regularized-leader (FTRL) optimizer for a parameter vector, with per-coordinate learning rates."""

    def __init__(self, size: int, learning_rate: float, l1_penalty: float) -> None:
        self.values, self._sums, self._norms = np.zeros((3, size))
        self._learning_rate = learning_rate
        self._sparsity = l1_penalty

    def step(self, gradient: np.ndarray) -> None:
        active = np.flatnonzero(gradient)
        norms = np.hypot(self._norms[active], gradient[active])
        proximal_term = (
            (norms - self._norms[active]) / self._learning_rate * self.values[active]
        )
        sums = self._sums[active] + gradient[active] - proximal_term
        self._sums[active], self._norms[active] = sums, norms
        self.values[active] = (
            (sums.clip(-self._sparsity, self._sparsity) - sums)
            * self._learning_rate
            / (1 + norms)
        )


def _decode_thresholds(params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(params[0], np.exp(params[1:])))


def _compute_tail_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return ``P(label >= k)`` for k from 0 (probability 1) through the number of grades (probability 0)."""
    return 0.5 + 0.5 * np.tanh(
        (scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]])) / 2
    )
