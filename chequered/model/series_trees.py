"""Boosted regression trees for all series at once, from aggregates by series, node, input and bin.

The trees of millions of small series cannot be gathered, so they stay in tables. A level of all of
them is one aggregate and one join, and a series of any size is treated like any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chequered.keys import SERIES_KEY
from chequered.model.trees import Settings
from chequered.operators.joins import attach, with_hash_join_hint
from chequered.operators.ranking import top_rows
from chequered.sources.scratch import stage, workspace

_NUM_BINS = 32
_NODE_KEYS = [*SERIES_KEY, "node"]

# Added to every node's row count, which pulls the value of a small leaf towards zero.
_SHRINKAGE_ROWS = 5


def predict_held_out(
    rows: DataFrame, inputs: Sequence[str], settings: Settings
) -> DataFrame:
    """Fit `label` on each series' rows marked `is_train`; give its others a `prediction`."""
    if (settings.row_share, settings.input_share) != (1, 1):
        raise ValueError("models per series use all their rows and inputs")
    goes_right = F.coalesce(F.expr("bins[input] > bin"), F.lit(False))
    leaf_value = F.coalesce(
        F.when(goes_right, F.col("right")).otherwise(F.col("left")), F.lit(0)
    )
    descend = {"node": 2 * F.col("node") + goes_right.cast("int")}
    finish = {
        "node": F.lit(0),
        "prediction": F.col("prediction") + settings.learning_rate * leaf_value,
    }
    with workspace(rows.sparkSession) as keep:
        state = keep(_bin_inputs(rows, inputs))
        for step in ([descend] * (settings.max_depth - 1) + [finish]) * settings.trees:
            split = attach(
                state,
                with_hash_join_hint(_find_best_splits(state.filter("is_train"))),
                _NODE_KEYS,
            )
            state = keep(split.withColumns(step).select(state.columns))
        return stage(
            state.filter("NOT is_train").select(*SERIES_KEY, "label", "prediction")
        )


def _bin_inputs(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Start from the train mean. Bins are even steps, and an input's least value has its own."""
    rows = rows.fillna(0, list(inputs))
    scales = (
        rows.filter("is_train")
        .groupBy(*SERIES_KEY)
        .agg(
            F.avg("label").alias("prediction"),
            F.array(*map(F.min, inputs)).alias("low"),
            F.array(
                *[(F.max(name) - F.min(name)) / _NUM_BINS for name in inputs]
            ).alias("step"),
        )
    )

    def bin_of(value: Column, at: Column) -> Column:
        steps = F.try_divide(value - F.col("low")[at], F.col("step")[at])
        return F.coalesce(F.ceil(steps), F.lit(0))

    bins = F.transform(F.array(*inputs), bin_of).alias("bins")
    columns = [
        *SERIES_KEY,
        "is_train",
        "label",
        "prediction",
        F.lit(0).alias("node"),
        bins,
    ]
    return attach(rows, with_hash_join_hint(scales), SERIES_KEY).select(*columns)


def _find_best_splits(train: DataFrame) -> DataFrame:
    """For each node, the cut that lowers the squared error most, and the values on its sides."""
    # Whole millionths add up to the same total in any order, which doubles would not.
    residual = F.expr("bigint((label - prediction) * 1e6) AS residual")
    histogram = (
        train.select(*_NODE_KEYS, residual, F.posexplode("bins").alias("input", "bin"))
        .groupBy(*_NODE_KEYS, "input", "bin")
        .agg(F.count("*").alias("n"), F.sum("residual").alias("total"))
    )
    whole = Window.partitionBy(*_NODE_KEYS, "input")
    n_left, sum_left = (
        F.sum(name).over(whole.orderBy("bin")) for name in ("n", "total")
    )
    n_right = F.sum("n").over(whole) - n_left
    sum_right = F.sum("total").over(whole) - sum_left
    left = sum_left / 1e6 / (n_left + _SHRINKAGE_ROWS)
    right = sum_right / 1e6 / (n_right + _SHRINKAGE_ROWS)
    cuts = histogram.withColumns(
        {"left": left, "right": right, "gain": left * sum_left + right * sum_right}
    )
    best = top_rows(cuts, _NODE_KEYS, [F.desc("gain"), "input", "bin"], 1, "choice")
    return best.select(*_NODE_KEYS, "input", "bin", "left", "right")
