"""A linear-chain conditional random field (CRF) for BIO span tagging.

Each token has a fixed number of features, given as row indices into a weight matrix. Only score
differences between tags matter, so ``BEGIN`` and ``INSIDE`` are scored relative to ``OUTSIDE``.
Every sequence is implicitly padded with an ``OUTSIDE`` tag at both ends.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tillflow.llm import arrays

OUTSIDE, BEGIN, INSIDE = range(3)

_BATCH_SIZE = 64
_LEARNING_RATE = 0.5
_REGULARIZATION = 1e-3


@dataclass(frozen=True)
class Crf:
    """CRF parameters, indexed as ``weights[feature, tag - 1]`` and ``transitions[tag, next_tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Compute each token's ``BEGIN`` and ``INSIDE`` scores from one array per feature."""
        return sum(self.weights.take(feature, axis=0) for feature in features)

    def decode(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi-decoded tags for the sequences delimited by ``offsets``.

        Most tokens score too low for any transition to compensate, so they are ``OUTSIDE`` on every
        optimal path. Pruning them leaves short runs, which are decoded as one vectorized batch.
        """
        two_step_scores = self.transitions[:, :, None] + self.transitions
        max_gain = (two_step_scores - two_step_scores[:, [OUTSIDE]]).max(axis=(0, 2))
        is_candidate = (emissions[:, 0] > -max_gain[BEGIN]) | (
            emissions[:, 1] > -max_gain[INSIDE]
        )
        tokens = np.flatnonzero(is_candidate)
        sequence_ids = offsets.searchsorted(tokens, "right")
        run_offsets = arrays.run_offsets(tokens - np.arange(len(tokens)), sequence_ids)
        tags = np.zeros(len(emissions), np.int8)
        tags[tokens] = _viterbi(
            _add_outside_tag(emissions[tokens]), run_offsets, self.transitions
        )
        return tags


def spans(
    tags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sequence index and the first and last token indices of each tagged span."""
    tokens = np.flatnonzero(tags)
    sequence_ids = offsets.searchsorted(tokens, "right") - 1
    run_offsets = arrays.run_offsets(
        tokens - np.arange(len(tokens)), sequence_ids, np.cumsum(tags[tokens] == BEGIN)
    )
    return (
        sequence_ids[run_offsets[:-1]],
        tokens[run_offsets[:-1]],
        tokens[run_offsets[1:] - 1],
    )


def fit(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    num_features: int,
    epochs: int = 6,
) -> Crf:
    """Fit a CRF with ``num_features`` weight rows, maximizing regularized likelihood with AdaGrad.

    ``features`` has one row per token. Training is deterministic.
    """
    model = Crf(np.zeros((num_features, 2), np.float32), np.zeros((3, 3)))
    weight_grad_sq = np.ones_like(model.weights)
    transition_grad_sq = np.ones((3, 3))
    lengths = np.diff(offsets)
    by_length = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
    batches = [
        by_length[start : start + _BATCH_SIZE]
        for start in range(0, len(by_length), _BATCH_SIZE)
    ]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch in (batches[index] for index in rng.permutation(len(batches))):
            tokens = arrays.concat_ranges(offsets[batch], lengths[batch])
            emissions = model.emissions(features[tokens].T)
            emission_grad, transition_grad = compute_gradients(
                emissions, tags[tokens], lengths[batch], model.transitions
            )
            feature_ids, inverse = np.unique(
                features[tokens].ravel(), return_inverse=True
            )
            grad_sums = [
                np.bincount(inverse, column.repeat(features.shape[1]))
                for column in emission_grad.T
            ]
            weight_grad = (
                np.transpose(grad_sums) - _REGULARIZATION * model.weights[feature_ids]
            )
            weight_grad_sq[feature_ids] += weight_grad**2
            transition_grad_sq += transition_grad**2
            model.weights[feature_ids] += (
                _LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq[feature_ids])
            )
            model.transitions[:] += (
                _LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq)
            )
    return model


def compute_gradients(
    emissions: np.ndarray,
    tags: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute log-likelihood gradients for emissions and transitions using forward-backward."""
    steps = np.arange(lengths.max() + 2)
    is_token = (steps >= 1) & (steps <= lengths[:, None])
    targets = np.zeros(is_token.shape, int)
    targets[is_token] = tags
    targets = np.eye(3)[targets]
    scores = _add_outside_tag(emissions)
    factors = targets.copy()
    factors[is_token] = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)

    forward, backward = factors.copy(), factors.copy()
    for step in steps[1:]:
        forward[:, step] = _normalize_rows(
            forward[:, step - 1] @ exp_transitions * factors[:, step]
        )
        backward[:, -1 - step] = _normalize_rows(
            backward[:, -step] @ exp_transitions.T * factors[:, -1 - step]
        )
    pair_marginals = (
        forward[:, :-1, :, None] * exp_transitions * backward[:, 1:, None, :]
    )
    pair_marginals /= pair_marginals.sum(axis=(2, 3), keepdims=True)
    residuals = targets[:, :-1, :, None] * targets[:, 1:, None, :] - pair_marginals
    return residuals.sum(axis=2)[is_token[:, 1:]][:, 1:], residuals.sum(axis=(0, 1))


def _viterbi(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    longest_first = np.argsort(-np.diff(offsets))
    starts = offsets[longest_first]
    lengths = np.diff(offsets)[longest_first]
    active_counts = (-lengths).searchsorted(-np.arange(lengths.max(initial=0)))
    best_scores = scores.copy()
    backpointers = np.zeros(scores.shape, np.int8)
    best_scores[starts] += transitions[OUTSIDE]
    for step in range(1, len(active_counts)):
        tokens = starts[: active_counts[step]] + step
        path_scores = best_scores[tokens - 1, :, None] + transitions
        backpointers[tokens] = path_scores.argmax(axis=1)
        best_scores[tokens] += path_scores.max(axis=1)
    tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for step in range(len(active_counts) - 1, 0, -1):
        tokens = starts[: active_counts[step]] + step
        tags[tokens - 1] = backpointers[tokens, tags[tokens]]
    return tags


def _add_outside_tag(emissions: np.ndarray) -> np.ndarray:
    return np.column_stack([np.zeros(len(emissions)), emissions])


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
