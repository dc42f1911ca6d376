"""A single-symbol random forest, trained within one task and stored as three NumPy arrays.

As in MLlib, trees split on quantile bins by Gini impurity and consider sqrt(num_features) candidate
features at each node. Trees are trained in batches, one level at a time.
"""

import math
from typing import NamedTuple

import numpy as np

from tickloom.models.forest import ForestSettings

# Approximate cap on the total rows in a batch of trees. It does not affect random sampling.
_MAX_ROWS_IN_MEMORY = 500_000


class TreeEnsemble(NamedTuple):
    """Complete binary trees, one per array row, where node i has children 2i + 1 and 2i + 2.

    A sample goes to the right child if its feature value exceeds the node's threshold, which is
    infinite for unsplit nodes. `up_shares` holds the fraction of positive labels in each leaf.
    """

    features: np.ndarray
    thresholds: np.ndarray
    up_shares: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, averaged over all trees."""
        prob_sum = np.zeros(len(rows))
        row_indices = np.arange(len(rows))
        for features, thresholds, up_shares in zip(*self):
            node = np.zeros(len(rows), int)
            for _ in range(len(features).bit_length()):
                node = (
                    2 * node
                    + 1
                    + (rows[row_indices, features[node]] > thresholds[node])
                )
            prob_sum += up_shares[node - len(features)]
        return prob_sum / len(self.features)


def fit_trees(
    values: np.ndarray, labels: np.ndarray, settings: ForestSettings
) -> TreeEnsemble:
    """Fit a forest to feature matrix `values` and 0/1 `labels`, with a bootstrap sample per tree."""
    (num_rows, num_features), num_internal_nodes = (
        values.shape,
        2**settings.max_depth - 1,
    )
    edges = np.quantile(
        values, np.arange(1, settings.bins) / settings.bins, axis=0, method="lower"
    )
    binned = np.column_stack(
        [np.searchsorted(*feature) for feature in zip(edges.T, values.T)]
    )
    edges = np.vstack([edges, np.full(num_features, np.inf)])

    rng = np.random.default_rng(settings.seed)
    feature_subsets = rng.random(
        (settings.trees, num_internal_nodes, num_features)
    ).argsort()[..., : math.isqrt(num_features)]
    num_batches = min(
        settings.trees, math.ceil(settings.trees * num_rows / _MAX_ROWS_IN_MEMORY)
    )
    ensembles = []
    for batch_subsets in np.array_split(feature_subsets, num_batches):
        bootstrap_counts = rng.multinomial(
            num_rows, np.full(num_rows, 1 / num_rows), len(batch_subsets)
        )
        ensembles.append(
            _fit_tree_batch(binned, labels, bootstrap_counts, batch_subsets, settings)
        )
    features, split_bins, up_shares = map(np.concatenate, zip(*ensembles))
    return TreeEnsemble(features, edges[split_bins, features], up_shares)


def _fit_tree_batch(
    binned: np.ndarray,
    labels: np.ndarray,
    bootstrap_counts: np.ndarray,
    feature_subsets: np.ndarray,
    settings: ForestSettings,
) -> TreeEnsemble:
    """Fit one tree per row of `bootstrap_counts`, with bin indices as thresholds."""
    num_trees, num_internal_nodes, _ = feature_subsets.shape
    features = np.zeros((num_trees, num_internal_nodes), int)
    split_bins = np.full((num_trees, num_internal_nodes), settings.bins - 1)
    # One entry per (tree, sampled row). `node` indexes this level's non-empty nodes across trees.
    node, row = np.nonzero(bootstrap_counts)
    weight = bootstrap_counts[node, row].astype(float)
    positive_weight = weight * labels[row]
    tree = np.arange(num_trees)
    heap_index = np.zeros(num_trees, int)

    for _ in range(settings.max_depth):
        candidates = feature_subsets[tree, heap_index]
        gains = np.hstack(
            [
                _gini_gains(
                    node, binned[row, feature[node]], weight, positive_weight, settings
                )
                for feature in candidates.T
            ]
        )
        best_candidate, split_bin = np.divmod(gains.argmax(axis=1), settings.bins)
        split_bin[gains.max(axis=1) <= 0] = settings.bins - 1
        feature = candidates[np.arange(len(tree)), best_candidate]
        features[tree, heap_index], split_bins[tree, heap_index] = feature, split_bin

        child = 2 * node + (binned[row, feature[node]] > split_bin[node])
        is_nonempty = np.bincount(child) > 0
        parent, side = np.divmod(np.flatnonzero(is_nonempty), 2)
        node = np.cumsum(is_nonempty)[child] - 1
        tree = tree[parent]
        heap_index = 2 * heap_index[parent] + 1 + side

    up_shares = np.zeros((num_trees, num_internal_nodes + 1))
    up_shares[tree, heap_index - num_internal_nodes] = np.bincount(
        node, positive_weight
    ) / np.bincount(node, weight)
    return TreeEnsemble(features, split_bins, up_shares)


def _gini_gains(
    node: np.ndarray,
    bins: np.ndarray,
    weight: np.ndarray,
    positive_weight: np.ndarray,
    settings: ForestSettings,
) -> np.ndarray:
    """Return the unnormalized Gini impurity decrease for splitting each node after each bin."""
    num_nodes = node.max() + 1
    flat_indices = node * settings.bins + bins

    def sum_by_side(weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        left = (
            np.bincount(flat_indices, weights, num_nodes * settings.bins)
            .reshape(num_nodes, -1)
            .cumsum(axis=1)
        )
        return left, left[:, -1:] - left

    left, right = sum_by_side(weight)
    left_positives, right_positives = sum_by_side(positive_weight)
    is_valid_split = np.minimum(*sum_by_side(None)) >= settings.min_leaf
    numerator = (left_positives * right - right_positives * left) ** 2
    return np.divide(
        numerator, left * right, out=np.zeros_like(numerator), where=is_valid_split
    )
