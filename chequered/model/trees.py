"""Data structures for boosted regression trees: hyperparameters and the fitted ensemble."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from chequered.operators.shipping import by_value

SEED = 42

# Trees are stored as complete binary trees, so their size doubles with each level.
MAX_DEPTH = 12

# Up to this many nodes, evaluating every split on all rows is faster than a per-row split lookup.
_MAX_NARROW_LEVEL_WIDTH = 32


@by_value
@dataclass(frozen=True)
class Settings:
    """Hyperparameters. Each tree samples `row_share` of rows and `input_share` of features."""

    trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    row_share: float = 1.0
    input_share: float = 1.0

    @property
    def levels(self) -> int:
        """Number of stored levels. A single-leaf tree is stored as one level with no split."""
        return max(self.max_depth, 1)

    @property
    def is_valid(self) -> bool:
        rates = self.learning_rate, self.row_share, self.input_share
        has_valid_size = self.trees > 0 and 0 <= self.max_depth <= MAX_DEPTH
        return has_valid_size and all(0 < rate <= 1 for rate in rates)


class FitSpec(NamedTuple):
    """A model to train on all rows, excluding the `held_out` fold if one is set."""

    settings: Settings
    held_out: int | None = None


class FitResult(NamedTuple):
    """Result of a `FitSpec`: splits if trained on all rows, else total error after each tree."""

    trees: np.ndarray
    errors: list[float]


class Ensemble(NamedTuple):
    """An additive tree ensemble starting from `base`, the mean label of `n_rows` training rows.

    Each array has one row per tree. Node `i` has children `2i + 1` and `2i + 2`, and routes a row
    to the right child if feature `inputs[i]` exceeds `thresholds[i]`. `gains[i]` is that split's
    reduction in squared error. `leaves` holds the leaf values below the last level of nodes.
    """

    base: float
    n_rows: int
    inputs: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the prediction for each row of a feature matrix."""
        columns = np.ascontiguousarray(features.T)
        predictions = np.full(len(features), self.base)
        trees = zip(self.inputs, self.thresholds, self.leaves, strict=True)
        for inputs, thresholds, leaves in trees:
            nodes = root_node_indices(len(features))
            for depth in range(len(inputs).bit_length()):
                level = slice(2**depth - 1, 2 ** (depth + 1) - 1)
                nodes = children(columns, nodes, inputs[level], thresholds[level])
            predictions += leaves.take(nodes)
        return predictions

    def importances(self, n_inputs: int) -> np.ndarray:
        """Return each feature's fraction of the total gain, or all zeros if there are no splits."""
        gains = np.bincount(self.inputs.ravel(), self.gains.ravel(), n_inputs)
        return gains / (gains.sum() or 1)


def root_node_indices(n_rows: int) -> np.ndarray:
    """Return the root node index for every row. Node indices start at 0 within each level."""
    return np.zeros(n_rows, np.uint8)


def children(
    columns: np.ndarray, nodes: np.ndarray, inputs: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return each row's node index in the next level. `columns` has shape (features, rows)."""
    if len(inputs) > _MAX_NARROW_LEVEL_WIDTH:
        nodes, offsets = nodes.astype(np.intp, copy=False), inputs.astype(
            np.intp
        ) * len(nodes)
        feature_values = columns.take(offsets.take(nodes) + np.arange(len(nodes)))
        return nodes + nodes + (feature_values > thresholds.take(nodes))
    goes_right = np.empty((len(inputs), len(nodes)), bool)
    for node_mask, feature_idx, threshold in zip(
        goes_right, inputs, thresholds, strict=True
    ):
        np.greater(columns[feature_idx], threshold, out=node_mask)
    goes_right &= nodes == np.arange(len(inputs), dtype=np.uint8)[:, None]
    return nodes + nodes + goes_right.any(axis=0)
