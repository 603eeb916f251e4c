"""Gradient-boosted decision trees for binary classification, with probability calibration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_SPLITS_PER_FEATURE = 64
_L2_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees stored in heap order.

    Node ``i`` branches to ``2 * i + 1`` if the feature exceeds its threshold in ``cuts``, and to
    ``2 * i`` otherwise.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's log odds, summed over all trees."""
        n_trees, n_leaves = self.leaves.shape
        tree = np.arange(n_trees)[:, None]
        row = np.arange(len(samples))
        node = np.ones((n_trees, len(samples)), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            node = 2 * node + (
                samples[row, self.features[tree, node]] > self.cuts[tree, node]
            )
        return self.leaves[tree, node - n_leaves].sum(axis=0)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    *,
    count: int = 60,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Minimise logistic loss with Newton boosting, growing each tree level-wise from histograms."""
    candidates = [_get_candidate_splits(column) for column in samples.T]
    bins = [
        np.searchsorted(splits, column) for splits, column in zip(candidates, samples.T)
    ]
    shape = (count, 2**depth)
    model = BoostedTrees(
        np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape)
    )

    margins = np.zeros(len(samples))
    for features, thresholds, leaves in zip(*model):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        node = np.zeros(len(samples), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            level = slice(n_nodes, 2 * n_nodes)
            best_gains = np.full(n_nodes, 1e-3)
            for feature, (splits, bin_ids) in enumerate(zip(candidates, bins)):
                gains = _compute_split_gains(
                    node * len(splits) + bin_ids,
                    (n_nodes, len(splits)),
                    residuals,
                    hessians,
                )
                improved = gains.max(axis=1) > best_gains
                best_gains[improved] = gains.max(axis=1)[improved]
                features[level][improved] = feature
                thresholds[level][improved] = splits[gains.argmax(axis=1)[improved]]
            values = samples[np.arange(len(samples)), features[level][node]]
            node = 2 * node + (values > thresholds[level][node])
        residual_sums, hessian_sums = (
            np.bincount(node, weights, len(leaves)) for weights in (residuals, hessians)
        )
        leaves[:] = learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
        margins += leaves[node]
    return model


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out margins and return the scale and shift for ``sigmoid``."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ weights)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(weights[0]), float(weights[1])


def find_threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest probability threshold, at least 0.5, that achieves ``precision``."""
    thresholds = np.linspace(0.5, 1, 51)
    predictions = probs > thresholds[:, None]
    return float(thresholds[np.argmax(predictions @ (labels - precision) >= 0)])


def _get_candidate_splits(column: np.ndarray) -> np.ndarray:
    """Return evenly subsampled midpoints between distinct feature values, followed by infinity."""
    distinct = np.unique(column)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    return np.append(midpoints[:: len(midpoints) // _SPLITS_PER_FEATURE + 1], np.inf)


def _compute_split_gains(
    histogram_idx: np.ndarray,
    shape: tuple[int, int],
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Compute the loss reduction at each node for every candidate split of one feature."""
    residual_sums, hessian_sums = (
        np.bincount(histogram_idx, weights, shape[0] * shape[1])
        .reshape(shape)
        .cumsum(axis=1)
        for weights in (residuals, hessians)
    )
    left_score = residual_sums**2 / (hessian_sums + _L2_PENALTY)
    right_score = (residual_sums[:, -1:] - residual_sums) ** 2 / (
        hessian_sums[:, -1:] - hessian_sums + _L2_PENALTY
    )
    return left_score + right_score - left_score[:, -1:]
