"""Test the tree model's sparse gradient sums against a reference implementation."""

import numpy as np

from tickloom.llm.tree_field import sum_by_feature


def test_sum_by_feature_counts_each_node_once_per_feature():
    rng = np.random.default_rng(0)
    features = 7 * rng.integers(12, size=(40, 6))
    values = rng.normal(size=(40, 3, 3))
    unique_features, sums = sum_by_feature(features, values)
    assert unique_features.tolist() == sorted(set(features.flat))
    for feature, total in zip(unique_features, sums):
        assert np.allclose(
            total,
            sum(
                node_values
                for ids, node_values in zip(features, values)
                if feature in ids
            ),
        )
