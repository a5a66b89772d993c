"""A causal self-attention language model and its gradients, implemented in NumPy.

The model has one layer and one head, so it can be trained on and score a whole corpus on CPUs. With
one head the key matrix folds into the query matrix and the value matrix into the output matrix, and
the embeddings serve as both keys and values. Positions are encoded as a learned relative position bias.

The output is a class-factored softmax (Goodman, 2001): the network predicts the class of the next token,
and the token's probability within its class is estimated from counts. This gives a normalized distribution
over the whole vocabulary at the cost of a softmax over the classes. Scores use base 2, since ``exp2`` is
the cheapest exponential to compute.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import accumulate, pairwise
from math import log, prod
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from threadmill.llm.buffers import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

_WINDOWS_PER_BATCH = 256

_SOFTMAX_SUM_LIMIT = 2.0**70
_MIN_PROBABILITY = 2.0**-120


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Each window scores ``stride`` tokens, preceded by ``overlap`` tokens of context."""

    width: int = 16
    classes: int = 32
    overlap: int = 8
    stride: int = 24

    @property
    def window(self) -> int:
        """The number of input tokens per window."""
        return self.overlap + self.stride


class _Layers(NamedTuple):
    embedding: np.ndarray
    query: np.ndarray
    output: np.ndarray  # rows: current-token weights, context weights, then the bias
    distance_bias: np.ndarray


class _Activations(NamedTuple):
    """Forward-pass activations, with one matrix per window. ``odds`` holds unnormalized class probabilities."""

    inputs: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    features: np.ndarray
    odds: np.ndarray
    odds_sums: np.ndarray


class Windows:
    """Sliding windows over sequences, in which every token and every end of sequence is a target exactly once.

    The sequences are packed into one buffer. Each is left-padded with enough ``boundary`` tokens to
    cover the overlap, so no window spans two sequences.
    """

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, boundary: int, arch: Architecture
    ) -> None:
        lengths = np.diff(offsets)
        window_counts = lengths // arch.stride + 1
        padded_offsets = lengths_to_offsets(
            arch.overlap + 1 + window_counts * arch.stride
        )
        padded_ids = np.full(padded_offsets[-1], boundary, np.int32)
        padded_ids[concat_ranges(padded_offsets[:-1] + arch.overlap + 1, lengths)] = ids
        relative_starts = (
            concat_ranges(np.zeros_like(window_counts), window_counts) * arch.stride
        )
        self.sequence = offsets_to_segment_ids(lengths_to_offsets(window_counts))
        self._shape = arch
        self._views = sliding_window_view(padded_ids, arch.window + 1)
        self._starts = padded_offsets[self.sequence] + relative_starts
        self._targets_left = lengths[self.sequence] + 1 - relative_starts

    def __len__(self) -> int:
        return len(self.sequence)

    def batch(
        self, window_indices: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the input tokens, targets and non-padding target mask of the selected windows."""
        tokens = self._views[self._starts[window_indices]].astype(np.intp)
        target_mask = (
            np.arange(self._shape.stride) < self._targets_left[window_indices, None]
        )
        return tokens[:, :-1], tokens[:, self._shape.overlap + 1 :], target_mask


@dataclass(frozen=True)
class AttentionModel:
    """A language model whose parameters are packed into ``weights``, embeddings first, so models are easy to sum."""

    shape: Architecture
    token_class: np.ndarray
    log_share_of_class: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, arch: Architecture, seed: int = 0
    ) -> AttentionModel:
        """Initialize to the add-one smoothed unigram model of ``counts``, whose last entry counts sequence ends."""
        smoothed = counts + 1.0
        token_class = _bin_tokens_by_frequency(smoothed, arch.classes)
        class_mass = np.bincount(token_class, smoothed)
        arch = replace(arch, classes=len(class_mass))
        n_params = sum(map(prod, _layer_shapes(arch, len(counts))))
        weights = np.zeros((-(-n_params // arch.width), arch.width), np.float32)
        model = cls(
            arch, token_class, np.log2(smoothed / class_mass[token_class]), weights
        )
        layers = model._layers(weights)
        layers.embedding[:] = np.random.default_rng(seed).normal(
            0, arch.width**-0.5, layers.embedding.shape
        )
        layers.output[-1] = np.log2(class_mass / class_mass.mean())
        layers.distance_bias[:] = -np.log2(1 + np.arange(arch.window))
        return model

    @property
    def boundary(self) -> int:
        """The id of the token that marks the start and end of every sequence."""
        return len(self.token_class) - 1

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the base-2 log probability of each sequence, including its end-of-sequence token."""
        windows = Windows(ids, offsets, self.boundary, self.shape)
        layers = self._layers(self.weights)
        attention_mask = self._mask(layers)
        window_log_probs = np.empty(len(windows))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            tokens, targets, target_mask = windows.batch(batch_slice)
            activations = self._forward(layers, attention_mask, tokens)
            class_probs = np.maximum(
                activations.odds.take(self._target_cells(targets))
                / activations.odds_sums[..., 0],
                _MIN_PROBABILITY,
            )
            token_log_probs = np.log2(class_probs) + self.log_share_of_class.take(
                targets
            )
            window_log_probs[batch_slice] = (token_log_probs * target_mask).sum(axis=1)
        return np.bincount(windows.sequence, window_log_probs)

    def trained(
        self, ids: np.ndarray, offsets: np.ndarray, learning_rate: float
    ) -> AttentionModel:
        """Return a copy trained for one epoch with row-wise Adagrad, shuffling the windows with a fixed seed."""
        model = replace(self, weights=self.weights.copy())
        windows = Windows(ids, offsets, self.boundary, self.shape)
        order = np.random.default_rng(0).permutation(len(windows))
        squared_grad_sums = np.ones(len(self.weights), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            rows, gradient = model.gradient(
                *windows.batch(order[start : start + _WINDOWS_PER_BATCH])
            )
            squared_grad_sums[rows] += (
                np.einsum("ij,ij->i", gradient, gradient) / self.shape.width
            )
            model.weights[rows] -= (
                gradient * (learning_rate / np.sqrt(squared_grad_sums[rows]))[:, None]
            )
        return model

    def gradient(
        self, tokens: np.ndarray, targets: np.ndarray, target_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of a batch's negative log-likelihood, as ``weights`` row indices and values."""
        layers = self._layers(self.weights)
        is_used = np.zeros(len(self.weights), bool)
        is_used[tokens] = is_used[len(layers.embedding) :] = True
        rows = np.flatnonzero(is_used)
        row_lookup = np.empty(len(is_used), np.intp)
        row_lookup[rows] = np.arange(len(rows))
        gradient = np.zeros((len(rows), self.shape.width), self.weights.dtype)
        layer_grads = self._layers(gradient, absent_tokens=len(is_used) - len(rows))
        d_inputs = self._backward(
            layers,
            self._forward(layers, self._mask(layers), tokens),
            targets,
            target_mask,
            layer_grads,
        )
        _scatter_add_rows(gradient, row_lookup.take(tokens), d_inputs)
        return rows, gradient

    def _forward(
        self, layers: _Layers, attention_mask: np.ndarray, tokens: np.ndarray
    ) -> _Activations:
        width = self.shape.width
        inputs = layers.embedding.take(tokens, axis=0)
        keys = _contiguous_transpose(inputs)
        query_inputs = inputs[:, self.shape.overlap :]
        queries = query_inputs @ layers.query
        attention, sums = _softmax_terms(queries, keys, attention_mask)
        attention *= 1 / sums
        features = np.empty((*queries.shape[:2], 2 * width + 1), inputs.dtype)
        features[..., :width], features[..., -1] = query_inputs, 1
        context = np.matmul(attention, inputs, out=features[..., width:-1])
        return _Activations(
            inputs,
            keys,
            queries,
            attention,
            context,
            features,
            *_softmax_terms(features, layers.output),
        )

    def _backward(
        self,
        layers: _Layers,
        activations: _Activations,
        targets: np.ndarray,
        target_mask: np.ndarray,
        layer_grads: _Layers,
    ) -> np.ndarray:
        """Write the gradients of all non-embedding layers to ``layer_grads``, and return the input gradients."""
        width = self.shape.width
        overlap = self.shape.overlap
        d_logits = np.multiply(
            activations.odds,
            target_mask[..., None] / activations.odds_sums,
            out=activations.odds,
        )
        d_logits.ravel()[self._target_cells(targets)] -= target_mask
        layer_grads.output[:] = _sum_over_windows(
            activations.features.swapaxes(1, 2) @ d_logits
        )

        d_context = d_logits @ _contiguous_transpose(layers.output[width:-1])
        d_context_scaled = d_context * log(2)
        d_scores = d_context_scaled @ activations.keys
        d_scores -= np.einsum("wsd,wsd->ws", d_context_scaled, activations.context)[
            ..., None
        ]
        d_scores *= activations.attention
        layer_grads.distance_bias[:] = np.bincount(
            self._distances().clip(0).ravel(), _sum_over_windows(d_scores).ravel()
        )

        d_queries = d_scores @ activations.inputs
        layer_grads.query[:] = _sum_over_windows(
            activations.keys[..., overlap:] @ d_queries
        )
        d_inputs = activations.attention.swapaxes(1, 2) @ d_context
        d_inputs += d_scores.swapaxes(1, 2) @ activations.queries
        d_inputs[:, overlap:] += d_logits @ _contiguous_transpose(
            layers.output[:width]
        ) + d_queries @ _contiguous_transpose(layers.query)
        return d_inputs

    def _target_cells(self, targets: np.ndarray) -> np.ndarray:
        return np.arange(targets.size).reshape(
            targets.shape
        ) * self.shape.classes + self.token_class.take(targets)

    def _distances(self) -> np.ndarray:
        """Return each query position minus each key position, which is negative for future tokens."""
        return np.arange(self.shape.overlap, self.shape.window)[:, None] - np.arange(
            self.shape.window
        )

    def _mask(self, layers: _Layers) -> np.ndarray:
        """Return the multiplicative causal mask: the exponentiated position bias, or zero for future tokens."""
        distances = self._distances()
        return np.exp2(layers.distance_bias[distances.clip(0)]) * (distances >= 0)

    def _layers(self, matrix: np.ndarray, absent_tokens: int = 0) -> _Layers:
        """Return per-layer views of a matrix laid out like ``weights``, with ``absent_tokens`` fewer embedding rows."""
        shapes = _layer_shapes(self.shape, len(self.token_class) - absent_tokens)
        flat = matrix.ravel()
        bounds = pairwise(accumulate(map(prod, shapes), initial=0))
        return _Layers(
            *(
                flat[start:end].reshape(shape)
                for (start, end), shape in zip(bounds, shapes)
            )
        )


def _layer_shapes(arch: Architecture, vocab_size: int) -> list[tuple[int, ...]]:
    return [
        (vocab_size, arch.width),
        (arch.width, arch.width),
        (2 * arch.width + 1, arch.classes),
        (arch.window,),
    ]


def _bin_tokens_by_frequency(mass: np.ndarray, n_classes: int) -> np.ndarray:
    """Bin tokens by descending frequency. Each class gets an equal share of the remaining mass and at least one token."""
    order = np.argsort(-mass, kind="stable")
    cumulative_mass = np.concatenate([[0], np.cumsum(mass[order])])
    token_class = np.zeros(len(mass), np.intp)
    start = 0
    for class_id in range(n_classes):
        token_class[order[start:]] = class_id
        threshold = cumulative_mass[start] + (
            cumulative_mass[-1] - cumulative_mass[start]
        ) / (n_classes - class_id)
        start = min(
            len(mass), max(start + 1, np.searchsorted(cumulative_mass, threshold))
        )
    return token_class


def _contiguous_transpose(matrices: np.ndarray) -> np.ndarray:
    """Return a contiguous transposed copy. Small matmuls are several times slower with a transposed view on the right."""
    return np.ascontiguousarray(matrices.swapaxes(-1, -2))


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis, keeping the dimension. For short rows a matmul is several times faster than ``sum``."""
    sums = values.reshape(-1, values.shape[-1]) @ np.ones(
        values.shape[-1], values.dtype
    )
    return sums.reshape(*values.shape[:-1], 1)


def _sum_over_windows(matrices: np.ndarray) -> np.ndarray:
    return (
        np.ones(len(matrices), matrices.dtype) @ matrices.reshape(len(matrices), -1)
    ).reshape(matrices.shape[1:])


def _scatter_add_rows(
    matrix: np.ndarray, rows: np.ndarray, updates: np.ndarray
) -> None:
    """Apply ``matrix[rows] += updates``, accumulating duplicate rows. Flattens because ``np.add.at`` is only fast in 1-D."""
    flat_indices = np.arange(matrix.size).reshape(matrix.shape).take(rows, axis=0)
    np.add.at(matrix.ravel(), flat_indices.ravel(), updates.ravel())


def _softmax_terms(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the numerators and denominators of the base-2 softmax of ``left @ right``.

    Row maxima are subtracted only when needed for numerical stability.
    """
    with np.errstate(all="ignore"):
        exp_scores = left @ right
        np.exp2(exp_scores, out=exp_scores)
        if mask is not None:
            exp_scores *= mask
        sums = _row_sums(exp_scores)
        if not 1 / _SOFTMAX_SUM_LIMIT < sums.min() <= sums.max() < _SOFTMAX_SUM_LIMIT:
            scores = left @ right + (0 if mask is None else np.log2(mask))
            exp_scores = np.exp2(scores - scores.max(axis=-1, keepdims=True))
            sums = _row_sums(exp_scores)
    return exp_scores, sums
