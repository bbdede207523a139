import numpy as np
import pytest

from chequered.model.trees import MAX_DEPTH, Ensemble, children, root_node_indices


@pytest.mark.parametrize("depth", [1, 5, 7, 9, MAX_DEPTH])
def test_predictions_match_row_by_row_tree_traversal(depth):
    rng = np.random.default_rng(depth)
    n_nodes = 2**depth - 1
    features = rng.integers(4, size=(200, 6)) / 2
    split_features = rng.integers(6, size=(3, n_nodes))
    thresholds = rng.integers(3, size=(3, n_nodes)) / 2
    leaf_values = rng.normal(size=(3, n_nodes + 1))

    def predict_tree(row, tree):
        node = 0
        while node < n_nodes:
            node = (
                2 * node
                + 1
                + int(row[split_features[tree, node]] > thresholds[tree, node])
            )
        return leaf_values[tree, node - n_nodes]

    actual = Ensemble(
        1.5, 200, split_features, thresholds, np.zeros((3, n_nodes)), leaf_values
    ).predict(features)
    assert actual.tolist() == [
        1.5 + predict_tree(row, 0) + predict_tree(row, 1) + predict_tree(row, 2)
        for row in features
    ]


def test_node_indices_use_one_byte_per_row_at_shallow_levels():
    nodes = children(
        np.array([[1.0, 2.0, 3.0]]),
        root_node_indices(3),
        np.array([0]),
        np.array([2.0]),
    )
    assert nodes.tolist() == [0, 0, 1] and nodes.nbytes == 3
