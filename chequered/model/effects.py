"""Estimate driver skill and team strength as separate effects.

Finishing position is modelled as the series mean plus a driver effect plus a team-season effect.
The effects are solved by backfitting: each is the shrunken mean of the residuals after subtracting
the other. Each iteration multiplies the error by the squared shrinkage, from any initial values.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.keys import DRIVER_KEY, SERIES_KEY, TEAM_SEASON_KEY
from chequered.model.task_effects import settle
from chequered.operators.joins import attach
from chequered.operators.shipping import by_value
from chequered.operators.slicing import LargeSeries, compute_series_sizes
from chequered.session import max_group_rows, shuffle_partitions
from chequered.sources.scratch import pin, stage, workspace

SHRINKAGE = 0.8


def fit_effects(
    history_df: DataFrame, shrinkage: float = SHRINKAGE, tolerance: float = 1e-14
) -> DataFrame:
    """Return the mean finish of each driver and team-season, adjusted for the other's effect."""
    n_iterations = math.ceil(math.log(tolerance) / math.log(shrinkage**2))
    pairings_df = pin(_aggregate_pairings(history_df))
    if large_series := LargeSeries.among(compute_series_sizes(pairings_df)):
        regular_df, large_df = large_series.split(pairings_df)
        effects_df = _solve_in_tasks(regular_df, shrinkage, n_iterations)
        effects_df = effects_df.unionByName(
            _solve_with_joins(large_df, shrinkage, n_iterations)
        )
    else:
        effects_df = _solve_in_tasks(pairings_df, shrinkage, n_iterations)

    unpivot_expr = """stack(2,
        'driver', driver, 0, series_mean + driver_effect,
        'team', team, season, series_mean + team_effect
    ) AS (kind, entrant, season, adjusted_finish)"""
    return (
        effects_df.selectExpr(*SERIES_KEY, "n_rows", unpivot_expr)
        .groupBy(*SERIES_KEY, "kind", "entrant", "season")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max("adjusted_finish").alias("adjusted_finish"),
        )
    )


def _aggregate_pairings(history_df: DataFrame) -> DataFrame:
    """Aggregate results to the fit's sufficient statistics: one row per driver, team and season."""
    finishes_df = history_df.where("dnf = 0").dropna(
        subset=["driver", "team", "finish_position"]
    )
    pairings_df = finishes_df.groupBy(*TEAM_SEASON_KEY, "driver").agg(
        F.count("*").alias("n_rows"), F.sum("finish_position").alias("places")
    )
    means_df = pairings_df.groupBy(*SERIES_KEY).agg(
        F.expr("sum(places) / sum(n_rows) AS series_mean")
    )
    return attach(pairings_df, means_df, SERIES_KEY).withColumns(
        {
            "excess": F.expr("places - n_rows * series_mean"),
            "driver_effect": F.lit(0.0),
            "team_effect": F.lit(0.0),
        }
    )


def assign_series_buckets(pairings_df: DataFrame) -> DataFrame:
    """Hash each series into a bucket, stored in the `bundle` column.

    The bucket count is chosen to use all tasks and keep each bucket small enough for one task.
    """
    spark = pairings_df.sparkSession
    n_buckets = max(
        pairings_df.count() // max_group_rows(spark) + 1, shuffle_partitions(spark)
    )
    return pairings_df.withColumn(
        "bundle", F.pmod(F.xxhash64(*SERIES_KEY), F.lit(n_buckets))
    )


def _solve_in_tasks(
    pairings_df: DataFrame, shrinkage: float, n_iterations: int
) -> DataFrame:
    """Solve each bucket in pandas. Series are independent, so one shuffle covers all iterations."""
    bucketed_df = assign_series_buckets(pairings_df)
    solve = by_value(settle)
    return (
        bucketed_df.groupBy("bundle")
        .applyInPandas(
            lambda pdf: solve(pdf, shrinkage, n_iterations), bucketed_df.schema
        )
        .drop("bundle")
    )


def _solve_with_joins(
    pairings_df: DataFrame, shrinkage: float, n_iterations: int
) -> DataFrame:
    """Run the same iterations as aggregations and joins, for series too large for one task."""

    def update_effect(
        df: DataFrame, keys: Sequence[str], effect_col: str, other_effect_col: str
    ) -> DataFrame:
        effect = shrinkage * F.expr(
            f"sum(excess - n_rows * {other_effect_col}) / sum(n_rows)"
        )
        return attach(
            df.drop(effect_col), df.groupBy(*keys).agg(effect.alias(effect_col)), keys
        )

    with workspace(pairings_df.sparkSession) as stage_fn:
        for _ in range(n_iterations):
            pairings_df = update_effect(
                pairings_df, DRIVER_KEY, "driver_effect", "team_effect"
            )
            pairings_df = stage_fn(
                update_effect(
                    pairings_df, TEAM_SEASON_KEY, "team_effect", "driver_effect"
                )
            )
        return stage(pairings_df)
