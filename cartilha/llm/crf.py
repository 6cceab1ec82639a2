"""A batched linear-chain conditional random field (CRF) over hashed features.

Chains are processed in time-major order, longest first, so each time step is one array operation
over all chains that are still active. Every chain starts with an implicit transition from label 0.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cartilha.llm.arrays import lengths_to_offsets, expand_ranges


class ChainLayout:
    """Time-major token order for consecutive chains of the given positive lengths."""

    def __init__(self, lengths: np.ndarray):
        time_steps = expand_ranges(0, lengths)
        step_offsets = lengths_to_offsets(np.bincount(time_steps))
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        self.place = step_offsets[time_steps] + np.repeat(rank, lengths)
        self.order = np.empty_like(self.place)
        self.order[self.place] = np.arange(len(time_steps))
        self.steps = [slice(*bounds) for bounds in pairwise(step_offsets.tolist())]

    def links(self) -> list[tuple[slice, slice]]:
        """Return the active chains' (previous, current) slices for each step after the first."""
        return [
            (slice(prev.start, prev.start + curr.stop - curr.start), curr)
            for prev, curr in pairwise(self.steps)
        ]


class Crf(NamedTuple):
    """A CRF with ``weights[feature, label]`` and ``transitions[label, next_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def _scores(self, features: np.ndarray, layout: ChainLayout) -> np.ndarray:
        """Return unary scores with a row per label and a column per token, in time-major order."""
        scores = (
            sum(self.weights.take(row, 0) for row in features)
            .take(layout.order, 0)
            .T.copy()
        )
        scores[:, layout.steps[0]] += self.transitions[0][:, None]
        return scores

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Find the most likely labels by Viterbi decoding. ``features`` has a column per token."""
        if not len(lengths):
            return np.zeros(0, np.int64)
        layout = ChainLayout(lengths)
        scores = self._scores(features, layout)
        step_pairs = layout.links()
        for prev, curr in step_pairs:
            scores[:, curr] += (
                scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
            scores[:, curr] -= scores[0, curr].copy()
        labels = np.empty(scores.shape[1], np.int64)
        for prev, curr in reversed(step_pairs):
            labels[curr] = scores[:, curr].argmax(axis=0)
            scores[:, prev] += self.transitions.take(labels[curr], 1)
        labels[layout.steps[0]] = scores[:, layout.steps[0]].argmax(axis=0)
        return labels[layout.place]

    def expectations(
        self, features: np.ndarray, layout: ChainLayout
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label marginals and expected transition counts by forward-backward."""
        scores = self._scores(features, layout)
        factors = np.exp(scores - scores.max(axis=0))
        transition_factors = np.exp(self.transitions)
        forward = factors / factors.sum(axis=0)
        backward = np.ones_like(factors)
        for prev, curr in layout.links():
            unnormalised = transition_factors.T @ forward[:, prev] * factors[:, curr]
            factors[:, curr] /= unnormalised.sum(axis=0)
            forward[:, curr] = unnormalised / unnormalised.sum(axis=0)
        counts = np.zeros_like(transition_factors)
        for prev, curr in reversed(layout.links()):
            weighted_backward = factors[:, curr] * backward[:, curr]
            backward[:, prev] = transition_factors @ weighted_backward
            counts += forward[:, prev] @ weighted_backward.T * transition_factors
        marginals = forward * backward
        counts[0] += marginals[:, layout.steps[0]].sum(axis=1)
        return marginals[:, layout.place], counts


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    shape: tuple[int, int],
    l2_penalty: float = 0.05,
    n_steps: int = 60,
) -> Crf:
    """Maximise the L2-penalised likelihood with Adagrad. ``shape`` is the weight matrix shape."""
    weights = np.zeros(shape, np.float32)
    n_labels = shape[1]
    if not len(labels):
        return Crf(weights, np.zeros((n_labels, n_labels), np.float32))
    active_features, feature_indices = np.unique(features, return_inverse=True)
    layout, feature_indices = ChainLayout(lengths), feature_indices.reshape(
        features.shape
    )
    prev_labels = np.where(expand_ranges(0, lengths) > 0, np.roll(labels, 1), 0)
    observed_counts = np.bincount(
        prev_labels * n_labels + labels, minlength=n_labels**2
    ).reshape(n_labels, -1)
    one_hot = np.eye(n_labels)[:, labels]

    model = Crf(
        np.zeros((len(active_features), n_labels)), np.zeros((n_labels, n_labels))
    )
    squared_grad_sums = [np.ones_like(param) for param in model]
    for _ in range(n_steps):
        marginals, expected_counts = model.expectations(feature_indices, layout)
        weight_grads = [
            sum(
                np.bincount(row, residual, len(active_features))
                for row in feature_indices
            )
            for residual in one_hot - marginals
        ]
        for param, squared_grad_sum, likelihood_grad in zip(
            model,
            squared_grad_sums,
            (np.array(weight_grads).T, observed_counts - expected_counts),
            strict=True,
        ):
            grad = likelihood_grad - l2_penalty * param
            squared_grad_sum += grad**2
            param += grad / np.sqrt(squared_grad_sum)
    weights[active_features] = model.weights
    return Crf(weights, model.transitions.astype(np.float32))
