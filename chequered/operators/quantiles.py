"""Approximate quantiles for a small number of very large groups.

Spark's quantile sketches barely compress when merged, so the single task that merges all sketches
of a group needs memory linear in the table size and time quadratic in it. This module only merges
sketches within a *merge group* of a few tasks. Each merged sketch is evaluated at fixed
probabilities, and the resulting points are ranked together, weighted by the rows they represent.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TASKS_PER_MERGE_GROUP = 16
_SUMMARY_POINTS = 500

# Probabilities are scaled to integer millionths so that weights sum exactly.
_QUANTILE_SCALE = 1_000_000


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the non-null count `n_values` and the `quantiles` for each group and column `name`.

    Each quantile is an observed value, or null if there are none. The relative rank error is at
    most 1 / `accuracy`, plus 1 / 500 if the group spans multiple merge groups.
    """
    grid = {
        scaled: scaled / _QUANTILE_SCALE
        for scaled in range(_QUANTILE_SCALE, 0, -_QUANTILE_SCALE // _SUMMARY_POINTS)
    }
    grid |= {round(p * _QUANTILE_SCALE): p for p in probabilities}
    grid_probabilities = F.lit(np.array(sorted(grid.values()), float))
    interval_widths = F.lit(np.diff(sorted(grid), prepend=0))
    sketches = [
        F.struct(
            F.lit(name).alias("name"),
            F.count(name).alias("_rows"),
            F.percentile_approx(
                F.col(name).cast("double"), grid_probabilities, accuracy
            ).alias("_points"),
        )
        for name in value_cols
    ]
    weighted_df = (
        df.withColumn(
            "_lot", F.expr(f"spark_partition_id() div {_TASKS_PER_MERGE_GROUP}")
        )
        .groupBy(*keys, "_lot")
        .agg(F.array(*sketches).alias("_sketches"))
        .select(*keys, F.inline("_sketches"))
        .select(
            *keys, "name", "_rows", F.posexplode_outer("_points").alias("_at", "_value")
        )
        .groupBy(*keys, "name", "_value")
        .agg(
            F.zeroifnull(F.sum(F.col("_rows") * F.get(interval_widths, "_at"))).alias(
                "_weight"
            )
        )
    )
    group_window = Window.partitionBy(*keys, "name")
    weight_sum = F.sum("_weight")
    rank_conditions = [
        f"_up_to >= {round(p * _QUANTILE_SCALE)} * n_values" for p in probabilities
    ]
    quantiles = F.array(
        *[F.expr(f"min(_value) FILTER (WHERE {cond})") for cond in rank_conditions]
    )
    return (
        weighted_df.withColumn(
            "_up_to", weight_sum.over(group_window.orderBy("_value"))
        )
        .withColumn("_total", weight_sum.over(group_window))
        .withColumn("n_values", F.expr(f"_total div {_QUANTILE_SCALE}"))
        .groupBy(*keys, "name", "n_values")
        .agg(quantiles.alias("quantiles"))
    )
