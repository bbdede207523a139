from dataclasses import replace
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from chequered.errors import InputError
from chequered.model import shared_passes
from chequered.model.binning import BinnedRows
from chequered.model.boosting import fit_trees, held_out_errors, predict
from chequered.model.histograms import (
    NUM_BINS,
    BLOCK_ROWS,
    Block,
    TreeTraversal,
    find_best_splits,
    derive_child_histograms,
    row_dtype,
)
from chequered.model.trees import FitSpec, Settings
from chequered.session import BROADCAST_FIT_BYTES_KEY
from chequered.sources.scratch import pin

FEATURE_COLUMNS = ["a", "b", "c", "d", "constant"]
SUBSAMPLED_SETTINGS = Settings(
    trees=3, max_depth=3, learning_rate=0.5, row_share=0.7, input_share=0.6
)


def make_training_data(num_rows, distinct=12):
    rng = np.random.default_rng(num_rows)
    pdf = pd.DataFrame(
        rng.integers(-2, distinct, (num_rows, 4)) / 2, columns=FEATURE_COLUMNS[:4]
    )
    label = pdf.a + 8 * ((pdf.b > 2) & (pdf.c < 3)) + rng.normal(size=num_rows)
    return pdf.assign(
        constant=7.0, label=label.round(3), fold=pdf.index * 3 // num_rows
    )


def reference_boosting(features, labels, settings):
    """Run exact greedy boosting and return predictions and normalized gain per feature."""
    predictions = np.full(len(labels), labels.mean())
    gains = np.zeros(features.shape[1])

    def grow_tree(mask, residuals, depth):
        def score(node_mask):
            return residuals[node_mask].sum() ** 2 / (node_mask.sum() + 1)

        candidates = [
            (score(mask & left) + score(mask & ~left) - score(mask), feature_idx, left)
            for feature_idx, column in enumerate(features.T)
            for left in column <= np.unique(column)[:, None]
        ]
        gain, feature_idx, left = max(candidates, key=lambda candidate: candidate[0])
        if depth and gain > 0:
            gains[feature_idx] += gain
            return sum(
                grow_tree(mask & side, residuals, depth - 1) for side in (left, ~left)
            )
        return mask * residuals[mask].sum() / (mask.sum() + 1)

    for _ in range(settings.trees):
        update = grow_tree(
            np.ones(len(labels), bool), labels - predictions, settings.max_depth
        )
        predictions += settings.learning_rate * update
    return predictions, gains / gains.sum()


@pytest.fixture(params=["broadcast", "shared passes"])
def either_way(request, with_conf):
    with with_conf(
        {} if request.param == "broadcast" else {BROADCAST_FIT_BYTES_KEY: 0}
    ):
        yield


@pytest.fixture(scope="module")
def many_rows(spark):
    return pin(
        spark.createDataFrame(make_training_data(BLOCK_ROWS + 3000, distinct=900))
    )


def test_trees_match_reference_boosting(spark, either_way):
    pdf = make_training_data(400)
    settings = Settings(trees=3, max_depth=3, learning_rate=0.4)
    df = spark.createDataFrame(pdf)
    trees = fit_trees(df, FEATURE_COLUMNS, settings)
    expected, importances = reference_boosting(
        pdf[FEATURE_COLUMNS].to_numpy(), pdf.label.to_numpy(), settings
    )
    actual = predict(trees, df, FEATURE_COLUMNS).toPandas().prediction
    np.testing.assert_allclose(actual, expected, atol=1e-4)
    np.testing.assert_allclose(
        trees.importances(len(FEATURE_COLUMNS)), importances, atol=1e-5
    )
    assert trees.importances(len(FEATURE_COLUMNS))[-1] == 0


def test_shared_passes_match_broadcast_fit_exactly(many_rows, with_conf, monkeypatch):
    fits = [
        FitSpec(*fit)
        for fit in product(
            [SUBSAMPLED_SETTINGS, Settings(2, 2), Settings(1, 0)], range(3)
        )
    ]
    errors = held_out_errors(many_rows, FEATURE_COLUMNS, fits)
    trees = fit_trees(many_rows, FEATURE_COLUMNS, SUBSAMPLED_SETTINGS)

    passes, next_level = [], shared_passes._next_level
    monkeypatch.setattr(
        shared_passes, "_next_level", lambda *a: passes.append(1) or next_level(*a)
    )
    with with_conf({BROADCAST_FIT_BYTES_KEY: 0}):
        repartitioned_df = many_rows.repartition(5, "b")
        assert held_out_errors(repartitioned_df, FEATURE_COLUMNS, fits) == errors
        assert len(passes) == SUBSAMPLED_SETTINGS.trees * SUBSAMPLED_SETTINGS.max_depth
        np.testing.assert_equal(
            tuple(fit_trees(repartitioned_df, FEATURE_COLUMNS, SUBSAMPLED_SETTINGS)),
            tuple(trees),
        )
    assert [len(errors[fit]) for fit in fits] == [3, 3, 3, 2, 2, 2, 1, 1, 1]


def test_held_out_fold_does_not_leak_into_bins_or_trees(many_rows):
    (error_curve,) = held_out_errors(
        many_rows, FEATURE_COLUMNS, [FitSpec(SUBSAMPLED_SETTINGS, 2)]
    ).values()
    held_out = many_rows.where("fold = 2").toPandas()
    for num_trees, error in enumerate(error_curve, start=1):
        trees = fit_trees(
            many_rows.where("fold < 2"),
            FEATURE_COLUMNS,
            replace(SUBSAMPLED_SETTINGS, trees=num_trees),
        )
        residuals = held_out.label - trees.predict(held_out[FEATURE_COLUMNS].to_numpy())
        assert error == pytest.approx(residuals.abs().mean(), rel=1e-10)


def test_other_bins_stay_balanced_when_one_value_dominates(spark):
    df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, 0, pow(id, 3)) a", "id % 4 b", "1D label"
    )
    a_edges, b_edges = BinnedRows.of(df, ["a", "b"], {None}).binnings[None].edges
    zero_count, *other_counts = np.bincount(np.searchsorted(a_edges, df.toPandas().a))
    assert zero_count == 3000 and len(other_counts) > 28 and max(other_counts) < 250
    assert b_edges[:5].tolist() == [0, 1, 2, 3, np.inf]


def test_each_tree_subsamples_rows_independently():
    rows = np.zeros(BLOCK_ROWS, row_dtype(1))
    rows["draw"] = np.random.default_rng(0).integers(
        2**64, size=BLOCK_ROWS, dtype=np.uint64
    )
    block = Block(rows)
    extreme_residuals = np.full(BLOCK_ROWS, -(2.0**22))
    totals = [
        TreeTraversal(block, extreme_residuals, SUBSAMPLED_SETTINGS, n).histograms()[
            :, 0, NUM_BINS - 1
        ]
        for n in range(5)
    ]
    counts, sums = np.transpose(totals)
    assert len(set(counts)) == 5 and counts == pytest.approx(0.7 * BLOCK_ROWS, rel=0.02)
    assert list(sums) == list(counts * extreme_residuals[0])


def test_histogram_subtraction_is_exact_and_counts_at_most_half_the_rows():
    rng = np.random.default_rng(1)
    rows = np.zeros(500, row_dtype(3))
    settings = Settings()
    rows["bins"], rows["label"] = rng.integers(NUM_BINS, size=(500, 3)), rng.integers(
        -99, 99, 500
    )
    traversal = TreeTraversal(Block(rows), rows["label"], settings, 0)
    nodes = np.zeros(500, int)
    histograms = traversal.histograms()
    for _ in range(6):
        splits = find_best_splits(histograms, settings, 0)
        traversal.follow(splits)
        smaller_child_histograms = traversal.histograms()
        histograms = derive_child_histograms(
            histograms, splits, smaller_child_histograms
        )

        row_splits = splits[nodes]
        nodes = 2 * nodes + (
            rows["bins"][np.arange(500), row_splits["input"]] > row_splits["bin"]
        )
        expected = np.zeros((2, 2 * len(splits), 3, NUM_BINS))
        for node, row in zip(nodes, rows, strict=True):
            for feature_idx, bin_idx in enumerate(row["bins"]):
                expected[:, node, feature_idx, bin_idx:] += [[1], [row["label"]]]
        assert smaller_child_histograms[0, :, NUM_BINS - 1].sum() <= 250
        np.testing.assert_equal(histograms, expected.reshape(histograms.shape))


def test_edge_case_values_and_single_row_give_finite_predictions(spark, either_way):
    edge_cases = [None, float("nan"), float("inf"), -float("inf"), -0.0, 1e-300, 1e300]
    df = spark.createDataFrame(
        list(zip(edge_cases, range(7), strict=True)), "a double, label long"
    )
    trees = fit_trees(df, ["a"], Settings(2, 2, 1.0))
    actual = predict(trees, df, ["a"]).toPandas().prediction
    assert (
        np.isfinite(actual).all() and actual[0] == actual[1] == actual[4] != actual[6]
    )
    single_row_trees = fit_trees(
        df.where("label = 3"), ["a"], Settings(1, 2, row_share=1e-9)
    )
    assert set(predict(single_row_trees, df, ["a"]).toPandas().prediction) == {3}


def test_rejects_invalid_settings_and_empty_input(many_rows):
    for settings in (Settings(trees=0), Settings(max_depth=40), Settings(row_share=0)):
        with pytest.raises(InputError, match="no trees can be grown"):
            fit_trees(many_rows, FEATURE_COLUMNS, settings)
    with pytest.raises(InputError, match="no labelled rows"):
        fit_trees(many_rows.limit(0), FEATURE_COLUMNS, SUBSAMPLED_SETTINGS)


def test_long_fit_runs_one_job_per_level_and_cleans_up_checkpoints(
    spark, many_rows, with_conf
):
    sc = spark.sparkContext
    settings = replace(SUBSAMPLED_SETTINGS, trees=28, max_depth=2)
    expected = fit_trees(many_rows, FEATURE_COLUMNS, settings)
    checkpoint_dir = Path(sc.getCheckpointDir().removeprefix("file:"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    sc.setLocalProperty("spark.jobGroup.id", "long fit")
    try:
        with with_conf({BROADCAST_FIT_BYTES_KEY: 0}):
            actual = fit_trees(many_rows, FEATURE_COLUMNS, settings)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    np.testing.assert_equal(tuple(actual), tuple(expected))
    num_levels = settings.trees * settings.max_depth
    assert (
        num_levels
        <= len(sc.statusTracker().getJobIdsForGroup("long fit"))
        <= num_levels + 15
    )
    assert set(checkpoint_dir.iterdir()) <= checkpoints_before
