import numpy as np
import pytest

from chequered.model import binning, boosting
from tests.test_boosting import FEATURE_COLUMNS, SUBSAMPLED_SETTINGS, make_training_data


@pytest.mark.parametrize("side_by_side", [True, False])
def test_expanding_window_reuses_value_counts_across_seasons(
    spark, monkeypatch, side_by_side
):
    df = spark.createDataFrame(make_training_data(900, distinct=200)).withColumnRenamed(
        "fold", "season"
    )
    expected = {
        n: boosting.fit_trees(
            df.filter(f"season < {n}"), FEATURE_COLUMNS, SUBSAMPLED_SETTINGS
        )
        for n in (1, 2)
    }

    calls, original = [], binning._value_counts
    monkeypatch.setattr(
        binning, "_value_counts", lambda data: calls.append(1) or original(data)
    )
    if not side_by_side:
        monkeypatch.setattr(boosting, "_BUSY_CORE_BYTES", 0)
    actual = boosting.fit_expanding_window(
        df, FEATURE_COLUMNS, SUBSAMPLED_SETTINGS, "season"
    )
    assert list(actual) == [1, 2] and len(calls) == 1
    for season, trees in actual.items():
        np.testing.assert_equal(tuple(trees), tuple(expected[season]))
