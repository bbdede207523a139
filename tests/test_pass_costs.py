from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD

from chequered.model.boosting import held_out_errors
from chequered.model.histograms import (
    NUM_BINS,
    BLOCK_ROWS,
    Block,
    TreeTraversal,
    row_dtype,
)
from chequered.model.trees import FitSpec, Settings
from chequered.session import BROADCAST_FIT_BYTES_KEY
from tests.test_boosting import FEATURE_COLUMNS, SUBSAMPLED_SETTINGS, make_training_data


def test_training_persists_rdd_only_every_few_trees(spark, with_conf, monkeypatch):
    training_df = spark.createDataFrame(make_training_data(600))
    fit_specs = [
        FitSpec(replace(SUBSAMPLED_SETTINGS, trees=n, max_depth=2), 1)
        for n in (3, 5, 7, 11)
    ]
    expected = held_out_errors(training_df, FEATURE_COLUMNS, fit_specs)

    persist_calls, persist = [], RDD.persist
    monkeypatch.setattr(
        RDD, "persist", lambda *args: persist_calls.append(1) or persist(*args)
    )
    with with_conf({BROADCAST_FIT_BYTES_KEY: 0}):
        assert held_out_errors(training_df, FEATURE_COLUMNS, fit_specs) == expected
    assert len(persist_calls) == 3


@pytest.mark.parametrize("n_inputs", [2, 5])
def test_large_block_histograms_process_two_features_per_pass(n_inputs, monkeypatch):
    rng = np.random.default_rng(2)
    rows = np.zeros(BLOCK_ROWS, row_dtype(n_inputs))
    rows["bins"] = rng.integers(NUM_BINS, size=(BLOCK_ROWS, n_inputs))
    rows["label"] = rng.integers(-(2**22), 2**22, BLOCK_ROWS)
    cumulative_mask = (rows["bins"][:, :, None] <= np.arange(NUM_BINS)).reshape(
        BLOCK_ROWS, -1
    )

    bincount_calls, bincount = [], np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: bincount_calls.append(1) or bincount(*args)
    )
    actual = TreeTraversal(Block(rows), rows["label"], Settings(), 0).histograms()[:, 0]
    np.testing.assert_equal(
        actual, np.array([cumulative_mask.sum(axis=0), rows["label"] @ cumulative_mask])
    )
    assert len(bincount_calls) == (n_inputs + 1) // 2
