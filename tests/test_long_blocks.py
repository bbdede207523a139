import numpy as np
import pytest
from pyspark.sql import Row

from chequered.model import histograms, shared_passes
from chequered.model.histograms import (
    NUM_BINS,
    BLOCK_ROWS,
    SPLIT_DTYPE,
    Block,
    TreeTraversal,
    row_dtype,
)
from chequered.model.trees import FitSpec, Settings


def make_binned_rows(size):
    rng = np.random.default_rng(size)
    rows = np.zeros(size, row_dtype(3))
    rows["bins"], rows["label"] = rng.integers(NUM_BINS, size=(size, 3)), rng.normal(
        0, 999, size
    )
    return rows


def make_tree_levels(depth):
    rng = np.random.default_rng(depth)
    levels = [np.zeros(2**n, SPLIT_DTYPE) for n in range(depth)]
    for splits in levels:
        for field, high in {
            "input": 3,
            "bin": NUM_BINS,
            "left": 99,
            "right": 99,
            "smaller": 2,
        }.items():
            splits[field] = rng.integers(high, size=len(splits))
    return levels


@pytest.mark.parametrize("depth", [1, 8])
def test_pending_trees_are_applied_only_to_histogram_rows(depth, monkeypatch):
    rows = make_binned_rows(2000)
    tree = make_tree_levels(3)
    levels = make_tree_levels(depth)
    settings = Settings()
    block = Block(rows)
    residuals = rows["label"] - block.explained(tree, settings.learning_rate)
    expected = TreeTraversal(block, residuals, settings, 1, levels).histograms()

    rows_per_call, children = [], histograms.children
    monkeypatch.setattr(
        histograms,
        "children",
        lambda *args: rows_per_call.append(len(args[1])) or children(*args),
    )
    progress = shared_passes.TrainingProgress(
        [FitSpec(settings)], 3, 1, {0: levels}, {0: [tree]}
    )
    np.testing.assert_equal(
        progress.descent(0, block, rows["label"]).histograms(), expected
    )
    n_histogram_rows = expected[0, :, NUM_BINS - 1].sum()
    assert (
        0 < n_histogram_rows < 2000
        and rows_per_call == [2000] * depth + [n_histogram_rows] * 3
    )


def test_histograms_are_exact_for_large_block_with_extreme_residuals():
    rows = make_binned_rows(5 * BLOCK_ROWS + 7)
    actual = TreeTraversal(
        Block(rows), np.full(len(rows), 2.0**22 - 1), Settings(), 0
    ).histograms()
    assert actual[:, 0, NUM_BINS - 1].tolist() == [len(rows), len(rows) * (2**22 - 1)]


def test_small_blocks_are_merged_into_separate_train_and_held_out_records():
    rows = make_binned_rows(3000)
    rows["held_out"][::3] = True
    blocks = [Row(team=0, block=chunk.tobytes()) for chunk in np.split(rows, 30)]
    records = shared_passes._build_initial_records(
        [FitSpec(Settings(), 0)], [[0]], 3, iter(blocks)
    )
    for (columns, residuals, _), held_out in zip(records, (False, True), strict=True):
        expected = rows[rows["held_out"] == held_out]
        np.testing.assert_equal(columns["held_out"], expected["held_out"])
        np.testing.assert_equal(
            (columns["bins"], residuals[0]), (expected["bins"], expected["label"])
        )
