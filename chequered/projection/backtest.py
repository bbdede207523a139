"""Backtest the projection against completed seasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.functions.points import POINTS_POSITIONS, race_points
from chequered.keys import DRIVER_SEASON_KEY, RACE_KEY, SEASON_KEY
from chequered.operators.joins import attach
from chequered.operators.ranking import top_rows
from chequered.quality.master import RUNNING_SEASON


def backtest(
    history_df: DataFrame, holdout_races: int = 4, before_season: int = RUNNING_SEASON
) -> DataFrame:
    """Project each season's last `holdout_races` from the ranks at the cutoff and compare with actuals."""
    completed_df = history_df.filter(F.col("season") < before_season)
    results_df = completed_df.filter(F.isnotnull("driver")).fillna({"points": 0})
    races_df = results_df.select(*RACE_KEY).distinct()
    cutoffs_df = (
        top_rows(
            races_df, SEASON_KEY, [F.desc("round_no")], holdout_races + 1, "from_end"
        )
        .filter(F.col("from_end") > holdout_races)
        .select(*SEASON_KEY, F.col("round_no").alias("cut_round"))
    )
    totals_df = (
        attach(results_df, cutoffs_df, SEASON_KEY, "inner")
        .groupBy(*DRIVER_SEASON_KEY, "cut_round")
        .agg(
            F.sum("points").alias("real"),
            F.expr("sum(points) FILTER (WHERE round_no <= cut_round) AS at_cut"),
        )
    )
    order = [F.desc("at_cut"), "driver"]
    scorers_df = top_rows(
        totals_df, SEASON_KEY, order, POINTS_POSITIONS, "rank"
    ).select(*DRIVER_SEASON_KEY, "rank")
    projected_points = F.col("at_cut") + holdout_races * race_points(F.col("rank"))
    return (
        totals_df.join(scorers_df, DRIVER_SEASON_KEY, "left")
        .groupBy(*SEASON_KEY, "cut_round")
        .agg(
            F.min_by("driver", "rank").alias("leader"),
            F.expr("min(struct(-real, driver)).driver AS champion"),
            F.avg(F.abs(projected_points - F.col("real"))).alias("points_mae"),
        )
        .selectExpr(
            *SEASON_KEY,
            "cut_round",
            "leader",
            "champion",
            "leader = champion AS leader_won",
            "points_mae",
        )
    )
