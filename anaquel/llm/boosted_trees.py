"""Gradient-boosted trees for binary classification, small enough for inference inside a task.

Spark ML's tree models score DataFrame rows. DOM nodes must be scored and decoded per page, so
using them would require exploding every page into rows and a shuffle to regroup those rows.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 32
_L2_PENALTY = 5.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order. Rows above a split's threshold go right."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        row_ids = np.arange(len(rows))
        node = np.zeros(len(rows), np.int64)
        for _ in range(len(self.features).bit_length()):
            node = (
                2 * node
                + 1
                + (rows[row_ids, self.features[node]] > self.thresholds[node])
            )
        return self.leaves[node - len(self.features)]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees whose outputs sum to log-odds."""

    trees: tuple[Tree, ...]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class log-odds for each row of features."""
        return sum((tree.apply(rows) for tree in self.trees), np.zeros(len(rows)))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.35,
    rows_per_tree: int = 6_000,
) -> BoostedTrees:
    """Minimise the logistic loss by deterministic Newton boosting; empty input yields no trees.

    Each tree is fitted on about ``rows_per_tree`` rows, sampled in proportion to their absolute
    gradient and weighted by inverse probability, so training focuses on poorly predicted rows.
    """
    if not len(rows):
        return BoostedTrees(())
    edges = np.array([_bin_edges(column) for column in rows.T])
    bins = np.array(
        [np.searchsorted(col_edges, col) for col_edges, col in zip(edges, rows.T)],
        np.uint8,
    )
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(rows))
    ensemble = []
    for _ in range(trees):
        predicted = (1 + np.tanh(log_odds / 2)) / 2
        gradient = predicted - labels
        sample_prob = np.minimum(
            rows_per_tree * np.abs(gradient) / np.abs(gradient).sum(), 1
        )
        sampled = np.flatnonzero(rng.random(len(rows)) < sample_prob)
        grad_hess = (
            np.array([gradient, predicted * (1 - predicted)])[:, sampled]
            / sample_prob[sampled]
        )
        ensemble.append(
            _fit_tree(bins[:, sampled], edges, grad_hess, depth, learning_rate)
        )
        log_odds += ensemble[-1].apply(rows)
    return BoostedTrees(tuple(ensemble))


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Space bin edges evenly over the distinct values, so a rare flag still gets its own bin."""
    values = np.unique(column)
    return values[np.arange(_BINS - 1) * len(values) // (_BINS - 1)]


def _fit_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    grad_hess: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Grow a tree level by level from histograms of the gradients and Hessians in ``grad_hess``."""
    feature_count, row_count = bins.shape
    flat_bins = bins + _BINS * np.arange(feature_count)[:, None]
    tiled_grad_hess = np.tile(grad_hess, feature_count)
    node, features, thresholds = np.zeros(row_count, np.int64), [], []
    for level in range(depth):
        shape = (2**level, feature_count, _BINS)
        index = (flat_bins + node * feature_count * _BINS).ravel()
        histograms = np.array(
            [np.bincount(index, weights, np.prod(shape)) for weights in tiled_grad_hess]
        )
        histograms = histograms.reshape(2, *shape)
        left = histograms.cumsum(axis=3)[..., :-1]
        right = histograms.sum(axis=3, keepdims=True) - left
        gain = left[0] ** 2 / (left[1] + _L2_PENALTY) + right[0] ** 2 / (
            right[1] + _L2_PENALTY
        )
        feature, split_bin = np.divmod(
            gain.reshape(2**level, -1).argmax(axis=1), _BINS - 1
        )
        features.append(feature)
        thresholds.append(edges[feature, split_bin])
        node = 2 * node + (bins[feature[node], np.arange(row_count)] > split_bin[node])
    gradient, hessian = (np.bincount(node, weights, 2**depth) for weights in grad_hess)
    leaves = -learning_rate * gradient / (hessian + _L2_PENALTY)
    return Tree(np.concatenate(features), np.concatenate(thresholds), leaves)
