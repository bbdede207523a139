"""Executor-side steps for each tree level: building histograms per block and finding splits.

A node's histogram holds the cumulative row count and residual sum for each input and bin.
Residuals are quantised to integers (Shi et al., 2022), so histograms merge exactly in any order
and the trees do not depend on partitioning. Only the smaller sibling's histogram is built from
rows; the other is derived by subtracting it from the parent's.
Splits and leaves minimise squared error with L2 regularisation (Chen and Guestrin, 2016).
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

import numpy as np

from chequered.model.trees import SEED, Settings, children, root_node_indices
from chequered.operators.shipping import by_value

NUM_BINS = 32
BLOCK_ROWS = 1 << 14

# Labels are scaled to span at most 2^LABEL_BITS, so a block's count and sum pack into one double.
LABEL_BITS = 21
_MAX_RESIDUAL = 2.0 ** (LABEL_BITS + 1)
_ONE_ROW = 2.0**38

# Held-out errors are summed in fixed point, in units of 1/ERROR_SCALE of a scaled label unit.
ERROR_SCALE = 1 << 16

_L2_REGULARIZATION = 1.0

# Minimum rows per node at which processing inputs in pairs saves more than the joint bins cost.
_MIN_ROWS_FOR_JOINT_BINS = NUM_BINS**2

# Rows whose bin for `input` exceeds `bin` go right. `left` and `right` are the children's leaf
# values, and `smaller` is the child with fewer sampled rows: 0 for left, 1 for right.
SPLIT_DTYPE = np.dtype(
    {
        "names": ["input", "bin", "gain", "left", "right", "smaller"],
        "formats": ["i4", "i4", "f8", "f8", "f8", "i8"],
    }
)


def row_dtype(n_inputs: int) -> np.dtype:
    """Return a binned row's dtype: scaled and centred label, sampling hash, held-out flag, bins."""
    bins_field = "bins", "u1", (n_inputs,)
    return np.dtype([("label", "f8"), ("draw", "u8"), ("held_out", "?"), bins_field])


@by_value
class Block:
    """A block of binned rows, built from records or columns. `bins` is stored column-wise."""

    def __init__(self, rows: np.ndarray | Mapping[str, np.ndarray]):
        self.draws = np.ascontiguousarray(rows["draw"])
        self.learning = ~rows["held_out"]
        self.bins = np.ascontiguousarray(rows["bins"].T)

    def explained(
        self, levels: Sequence[np.ndarray], learning_rate: float
    ) -> np.ndarray:
        """Return a completed tree's prediction for each row, to subtract from its residual."""
        return _predict_tree(self.bins, levels, learning_rate)

    def error(self, residuals: np.ndarray) -> int:
        """Sum the held-out rows' absolute errors, each scaled by `ERROR_SCALE` and rounded."""
        scaled_errors = np.rint(np.abs(residuals[~self.learning]) * ERROR_SCALE)
        return sum(int(chunk.sum()) for chunk in _chunk_for_exact_sums(scaled_errors))


class TreeTraversal:
    """Tracks the node of each row of a block in tree `tree_index`, starting below `levels`.

    `pending_trees` are completed trees not yet reflected in `residuals`. At each level, they are
    evaluated only for the rows that contribute to its histograms.
    """

    def __init__(
        self,
        block: Block,
        residuals: np.ndarray,
        settings: Settings,
        tree_index: int,
        levels: Sequence[np.ndarray] = (),
        pending_trees: Sequence[Sequence[np.ndarray]] = (),
    ):
        self._block = block
        self._residuals = residuals
        self._rate = settings.learning_rate
        self._sample = _sample_rows(block, settings, tree_index)
        self._pending = pending_trees
        self._nodes = root_node_indices(len(residuals))
        self._above = None
        self._inputs = _sample_inputs(len(block.bins), settings, tree_index)
        for splits in levels:
            self.follow(splits)

    def follow(self, splits: np.ndarray) -> None:
        """Route every row to its child node in the next level."""
        self._nodes, self._above = (
            _route_to_children(self._block.bins, self._nodes, splits),
            splits,
        )

    def histograms(self) -> np.ndarray:
        """Return count and residual-sum histograms for the root or each split's smaller child."""
        row_mask, width = self._sample, 1
        if self._above is not None:
            width = len(self._above)
            smaller_nodes = 2 * np.arange(width) + self._above["smaller"]
            row_mask = row_mask & _is_in_nodes(self._nodes, smaller_nodes)
        counts_and_sums = np.zeros((2, width, len(self._block.bins) * NUM_BINS))
        for rows in _chunk_for_exact_sums(np.flatnonzero(row_mask)):
            packed = self._packed_histograms(rows, width)
            counts = np.rint(packed * (1 / _ONE_ROW))
            counts_and_sums[0] += counts
            counts_and_sums[1] += packed - counts * _ONE_ROW
        return counts_and_sums

    def residuals(self) -> np.ndarray:
        """Return the updated residuals, treating the current nodes as leaves."""
        prior_residuals = self._after_pending(self._block.bins, self._residuals)
        return prior_residuals - leaf_values(self._above, self._rate).take(self._nodes)

    def _after_pending(self, bins: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        for tree in self._pending:
            residuals = residuals - _predict_tree(bins, tree, self._rate)
        return residuals

    def _packed_histograms(self, rows: np.ndarray, width: int) -> np.ndarray:
        """Build histograms with each cell's count and sum packed into one double.

        `rows` must hold at most `BLOCK_ROWS` indices, in ascending order.
        """
        bins = _take_rows(self._block.bins, rows)
        parents = _take_rows(self._nodes, rows) >> 1
        residuals = self._after_pending(bins, _take_rows(self._residuals, rows))
        quantised = np.rint(residuals).clip(-_MAX_RESIDUAL, _MAX_RESIDUAL)

        # Include the first input even if it was not sampled, since it provides each node's totals.
        inputs = sorted({0, *self._inputs.tolist()})
        packed = np.zeros((len(bins), width, NUM_BINS))
        packed[inputs] = _build_histograms(
            bins[inputs], parents, quantised + _ONE_ROW, width
        )
        return packed.cumsum(axis=2).swapaxes(0, 1).reshape(width, -1)


def derive_child_histograms(
    parents: np.ndarray, splits: np.ndarray, smaller: np.ndarray
) -> np.ndarray:
    """Return all child histograms, deriving each larger child as `parents` minus `smaller`."""
    smaller_nodes = 2 * np.arange(len(splits)) + splits["smaller"]
    histograms = np.empty((2, 2 * len(splits), parents.shape[2]), parents.dtype)
    histograms[:, smaller_nodes], histograms[:, smaller_nodes ^ 1] = (
        smaller,
        parents - smaller,
    )
    return histograms


def find_best_splits(
    histograms: np.ndarray, settings: Settings, tree_index: int
) -> np.ndarray:
    """Return each node's best split as a `SPLIT_DTYPE` record.

    Ties go to the first input and bin. A split with no gain routes all rows left.
    """
    counts, sums = histograms
    node_count = counts[:, NUM_BINS - 1]
    node_sum = sums[:, NUM_BINS - 1]
    scores = _split_score(counts, sums)
    scores += _split_score(node_count[:, None] - counts, node_sum[:, None] - sums)
    scores_by_input = scores.reshape(len(scores), -1, NUM_BINS)
    excluded = np.ones(scores_by_input.shape[1], bool)
    excluded[_sample_inputs(len(excluded), settings, tree_index)] = False
    scores_by_input[:, excluded] = 0

    nodes = np.arange(len(scores))
    best_cells = scores.argmax(axis=1)
    splits = np.empty(len(nodes), SPLIT_DTYPE)
    splits["gain"] = np.maximum(
        scores[nodes, best_cells] - _split_score(node_count, node_sum), 0
    )
    best_cells[splits["gain"] == 0] = NUM_BINS - 1
    splits["input"], splits["bin"] = np.divmod(best_cells, NUM_BINS)
    left_count = counts[nodes, best_cells]
    left_sum = sums[nodes, best_cells]
    splits["left"] = left_sum / (left_count + _L2_REGULARIZATION)
    splits["right"] = (node_sum - left_sum) / (
        node_count - left_count + _L2_REGULARIZATION
    )
    splits["smaller"] = 2 * left_count > node_count
    return splits


def leaf_values(last_level: np.ndarray, learning_rate: float) -> np.ndarray:
    return (
        np.column_stack([last_level["left"], last_level["right"]]).ravel()
        * learning_rate
    )


def _route_to_children(
    bins: np.ndarray, nodes: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Return each row's child node index after applying `splits` to the current `nodes`."""
    return children(bins, nodes, splits["input"], splits["bin"].astype(np.uint8))


def _predict_tree(
    bins: np.ndarray, levels: Sequence[np.ndarray], learning_rate: float
) -> np.ndarray:
    leaves = reduce(
        partial(_route_to_children, bins), levels, root_node_indices(bins.shape[1])
    )
    return leaf_values(levels[-1], learning_rate).take(leaves)


def _is_in_nodes(nodes: np.ndarray, target_nodes: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in `target_nodes`. For bytes, comparison is faster than lookup."""
    if nodes.itemsize > 1:
        return np.isin(nodes, target_nodes, kind="table")
    return (nodes == target_nodes.astype(np.uint8)[:, None]).any(axis=0)


def _chunk_for_exact_sums(values: np.ndarray) -> list[np.ndarray]:
    """Split `values` into chunks small enough to sum exactly in double precision."""
    return [
        values[start : start + BLOCK_ROWS]
        for start in range(0, len(values), BLOCK_ROWS)
    ]


def _take_rows(columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Select ascending row indices from one or more columns, slicing if they are contiguous."""
    if rows[-1] - rows[0] + 1 == len(rows):
        return np.ascontiguousarray(columns[..., rows[0] : rows[-1] + 1])
    return columns.take(rows, axis=-1)


def _build_histograms(
    bins: np.ndarray, nodes: np.ndarray, weights: np.ndarray, width: int
) -> np.ndarray:
    """Sum row `weights` by input, node and bin.

    With enough rows, inputs are paired into joint histograms, which halves the work per row. Each
    input's histogram is then a marginal of the joint histogram.
    """
    if len(weights) < width * _MIN_ROWS_FOR_JOINT_BINS:
        return _sum_by_cell(bins, nodes, weights, width, NUM_BINS)
    n_pairs = (len(bins) + 1) // 2
    joint_bins = bins[:n_pairs] * np.uint16(NUM_BINS) + bins[-n_pairs:]
    joint_sums = _sum_by_cell(joint_bins, nodes, weights, width, NUM_BINS**2).reshape(
        n_pairs, width, NUM_BINS, NUM_BINS
    )
    sums = np.empty((len(bins), width, NUM_BINS))
    sums[:n_pairs], sums[-n_pairs:] = np.einsum("pnab->pna", joint_sums), np.einsum(
        "pnab->pnb", joint_sums
    )
    return sums


def _sum_by_cell(
    columns: np.ndarray,
    nodes: np.ndarray,
    weights: np.ndarray,
    width: int,
    n_cells: int,
) -> np.ndarray:
    offsets = nodes.astype(np.min_scalar_type(width * n_cells)) * n_cells
    sums = [
        np.bincount(column, weights, width * n_cells) for column in columns + offsets
    ]
    return np.reshape(sums, (-1, width, n_cells))


def _split_score(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    scores = sums * sums
    scores /= counts + _L2_REGULARIZATION
    return scores


def _sample_rows(block: Block, settings: Settings, tree_index: int) -> np.ndarray:
    """Return a mask of the training rows sampled for a tree.

    Sampling uses the row hash times an odd per-tree multiplier, so task retries are deterministic.
    """
    if settings.row_share == 1:
        return block.learning
    multiplier = (
        np.random.SeedSequence([SEED, tree_index]).generate_state(1, np.uint64) | 1
    )
    return block.learning & (block.draws * multiplier < int(settings.row_share * 2**64))


def _sample_inputs(n_inputs: int, settings: Settings, tree_index: int) -> np.ndarray:
    n_sampled = (
        max(int(settings.input_share * n_inputs), 1) if settings.max_depth else 0
    )
    random_keys = np.random.SeedSequence([SEED, tree_index, n_inputs]).generate_state(
        n_inputs
    )
    return np.argsort(random_keys, kind="stable")[:n_sampled]
