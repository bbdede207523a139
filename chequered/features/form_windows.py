"""Window length selection: compare how well form predicts finishing position at each length."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.features.definitions import form_windows
from chequered.features.standard import add_window_features
from chequered.functions.numbers import correlation
from chequered.functions.splits import DEFAULT_SPLIT, SplitSeasons

WINDOW_LENGTHS = (3, 5, 10)


def compare_form_windows(
    history_df: DataFrame,
    lengths: Sequence[int] = WINDOW_LENGTHS,
    split_seasons: SplitSeasons = DEFAULT_SPLIT,
) -> DataFrame:
    """Return each form feature's mean and correlation with the finish, by window length and split.

    Mean-position features are predictions in their own right, so they also get an `mae`. All
    lengths share one shuffle. Driver windows are adjacent, as are team windows, so that each group
    shares one sort.
    """
    windows, stack_rows = [], []
    for window_group in zip(*map(form_windows, dict.fromkeys(lengths)), strict=True):
        for window in window_group:
            length, measures = window.length, []
            for measure in window.measures:
                feature = measure.name.removesuffix("_last5")
                measures.append(replace(measure, name=f"{feature}_{length}"))
                stack_rows.append(f"{length}, '{feature}', {feature}_{length}")
            windows.append(replace(window, measures=measures))

    abs_error = F.when(
        F.col("feature").endswith("_position"), F.expr("abs(value - finish_position)")
    )
    return (
        add_window_features(history_df, *windows)
        .select("*", split_seasons.column().alias("split"))
        .dropna(subset=["split", "finish_position"])
        .selectExpr(
            "split",
            "finish_position",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (window_size, feature, value)",
        )
        .groupBy("window_size", "feature", "split")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("value").alias("mean_value"),
            correlation("value", "finish_position").alias("r"),
            F.avg(abs_error).alias("mae"),
        )
    )
