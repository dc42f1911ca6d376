"""Tree-structured conditional random field (CRF) with exact, batched sum-product inference."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Per-node arrays of parent index (-1 for a root), depth and feature ids."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    @classmethod
    def join(cls, forests: Sequence["Forest"]) -> "Forest":
        """Concatenate the forests into one, preserving order."""
        parents, depths, features = map(np.concatenate, zip(*forests))
        sizes = np.array([len(forest.parents) for forest in forests])
        offsets = np.repeat(np.cumsum(sizes) - sizes, sizes)
        return cls(np.where(parents < 0, -1, parents + offsets), depths, features)


def edge_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return each node's joint distribution over its parent's state (rows) and its own (columns).

    The log potential between a node and its parent is the sum of `weights[feature]` over the
    node's features. Each root has a virtual parent fixed in state 0.
    """
    potentials = sum(weights[features] for features in forest.features.T)
    depth_order = np.argsort(forest.depths, kind="stable")
    levels = np.split(
        depth_order, np.flatnonzero(np.diff(forest.depths[depth_order])) + 1
    )
    # One row per node, plus a final row for the virtual parent of the roots.
    incoming, marginals = np.zeros((2, len(potentials) + 1, weights.shape[-1]))

    # Upward pass: each message is the subtree's log evidence for each state of the parent.
    for nodes in reversed(levels):
        joint = potentials[nodes] + incoming[nodes, None, :]
        messages = np.logaddexp.reduce(joint, axis=2)
        np.add.at(incoming, forest.parents[nodes], messages)
        potentials[nodes] = np.exp(joint - messages[:, :, None])

    # Downward pass: multiply by the parent's belief. The node's own message is already divided out.
    marginals[-1, 0] = 1
    for nodes in levels:
        potentials[nodes] *= marginals[forest.parents[nodes], :, None]
        marginals[nodes] = potentials[nodes].sum(axis=1)
    return potentials


def sum_by_feature(
    features: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature ids and, for each, the sum of `values` over nodes with it."""
    sorted_features = np.sort(features, axis=1)
    nodes, columns = np.nonzero(np.diff(sorted_features, axis=1, prepend=-1))
    feature_ids, inverse = np.unique(
        sorted_features[nodes, columns], return_inverse=True
    )
    sums = [
        np.bincount(inverse, component[nodes])
        for component in values.reshape(len(values), -1).T
    ]
    return feature_ids, np.stack(sums, axis=1).reshape(-1, *values.shape[1:])


def fit_weights(
    examples: Sequence[tuple[Forest, np.ndarray]],
    initial_weights: np.ndarray,
    steps: int = 400,
    batch_size: int = 24,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.003,
) -> np.ndarray:
    """Maximise the likelihood of the node states with AdaGrad, starting from `initial_weights`.

    Returns the weights averaged over the second half of training, so no single batch dominates.
    """
    weights = initial_weights.copy()
    avg_weights = initial_weights.copy()
    grad_sq_sum = np.full(initial_weights.shape, 0.1)
    rng = np.random.default_rng(0)
    for step in range(steps if examples else 0):
        batch = rng.integers(len(examples), size=batch_size)
        forests, labels = zip(*(examples[i] for i in batch))
        forest = Forest.join(forests)
        states = np.append(np.concatenate(labels), 0)
        # The gradient is the observed minus the expected state counts on each edge.
        residuals = -edge_marginals(forest, weights)
        residuals[np.arange(len(residuals)), states[forest.parents], states[:-1]] += 1
        feature_ids, totals = sum_by_feature(forest.features, residuals)
        gradient = totals - l2_penalty * (
            weights[feature_ids] - initial_weights[feature_ids]
        )
        grad_sq_sum[feature_ids] += gradient**2
        weights[feature_ids] += (
            learning_rate * gradient / np.sqrt(grad_sq_sum[feature_ids])
        )
        avg_weights += (weights - avg_weights) / max(1, step + 1 - steps // 2)
    return avg_weights
