"""A linear-chain conditional random field (CRF) with tags 0 and 1, vectorized across sequences.

Sequences are concatenated, with a boolean mask marking the first token of each. Every token has one
feature index per template; index 0 is reserved for features with no weight.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np

_START_STATE = 2

# Transitions use a lower learning rate so they only capture what token features cannot explain.
_LEARNING_RATES = (1.0, 0.1)


class TaggedSequences(NamedTuple):
    """A batch of tagged sequences. ``first`` marks the first token of each sequence."""

    features: np.ndarray
    first: np.ndarray
    tags: np.ndarray


class Field(NamedTuple):
    """CRF model parameters.

    ``weights`` holds the feature weights for tag 1. ``moves`` holds the transition weights from
    tag 0, tag 1 and the start state to each tag.
    """

    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the marginal probability of tag 1 for each token, given its full sequence."""
        return np.minimum(self.pair_marginals(features, is_start)[:, 1].sum(axis=0), 1)

    def pair_marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return pairwise marginal probabilities, indexed by ``[previous tag, tag, token]``."""
        transitions = np.exp(self.moves)[..., None]
        potentials = np.where(
            is_start, transitions[_START_STATE], transitions[:_START_STATE]
        )
        potentials[:, 1] *= np.exp(np.clip(self.weights[features].sum(axis=0), -60, 60))
        forward, backward = _forward_backward(potentials)
        joint = forward[:, None] * potentials * backward
        return joint / joint.sum(axis=(0, 1))


def fit_crf(
    batches: Sequence[TaggedSequences],
    n_features: int,
    *,
    steps: int = 400,
    penalty: float = 0.05,
) -> Field:
    """Fit a CRF with AdaGrad, maximising conditional log-likelihood with an L2 ``penalty``."""
    n_positive = sum(int(batch.tags.sum()) for batch in batches)
    n_tokens = sum(len(batch.tags) for batch in batches)
    model = Field(np.zeros(n_features), np.zeros((3, 2)))
    model.moves[:, 1] = np.log((n_positive + 1e-9) / (n_tokens - n_positive + 1))

    accumulators = Field(np.ones(n_features), np.ones((3, 2)))
    for batch in islice(cycle(batches), max(steps, len(batches))):
        gradients = _compute_gradient(model, batch)
        gradients.weights[:] -= penalty / len(batches) * model.weights
        for params, grad, accumulator, learning_rate in zip(
            model, gradients, accumulators, _LEARNING_RATES
        ):
            accumulator += grad**2
            params += learning_rate * grad / np.sqrt(accumulator)
    return model


def _compute_gradient(model: Field, batch: TaggedSequences) -> Field:
    """Compute the gradient as observed minus expected counts for each feature and transition."""
    pair_probs = model.pair_marginals(batch.features, batch.first)
    residuals = batch.tags - pair_probs[:, 1].sum(axis=0)
    weight_grad = sum(
        np.bincount(row, residuals, len(model.weights)) for row in batch.features
    )
    weight_grad[0] = 0

    prev_tags = np.where(batch.first, _START_STATE, np.roll(batch.tags, 1))
    observed = np.bincount(2 * prev_tags + batch.tags, minlength=6).reshape(3, 2)
    start_counts = pair_probs[..., batch.first].sum(axis=2)
    expected = np.vstack(
        [pair_probs.sum(axis=2) - start_counts, start_counts.sum(axis=0)]
    )
    return Field(weight_grad, observed - expected)


def _forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward message before, and backward message after, each 2 x 2 potential matrix.

    Adjacent matrices are multiplied pairwise and the half-length chain is solved recursively, so
    exact inference takes O(log n) array operations. The matrix for a sequence's first token has
    identical rows, which prevents information from crossing sequence boundaries.
    """
    length = potentials.shape[2]
    if length <= 1:
        return np.ones((2, length)), np.ones((2, length))
    if length % 2:
        potentials = np.concatenate([potentials, np.eye(2)[..., None]], axis=2)
    left = potentials[..., 0::2]
    right = potentials[..., 1::2]
    products = left[:, :1] * right[0] + left[:, 1:] * right[1]
    pair_forward, pair_backward = _forward_backward(
        products / products.sum(axis=(0, 1))
    )

    forward = np.repeat(pair_forward, 2, axis=1)
    backward = np.repeat(pair_backward, 2, axis=1)
    mid_forward = pair_forward[0] * left[0] + pair_forward[1] * left[1]
    mid_backward = right[:, 0] * pair_backward[0] + right[:, 1] * pair_backward[1]
    forward[:, 1::2], backward[:, 0::2] = mid_forward / mid_forward.sum(
        axis=0
    ), mid_backward / mid_backward.sum(axis=0)
    return forward[:, :length], backward[:, :length]
