"""Driver or team championship standings before each race.

Entrants who miss a race remain in the standings, so ranking only the participants would be wrong.
Instead of re-aggregating the season for every race, each result's running total is forward-filled
over the races its entrant then misses. The cost is proportional to the size of the standings.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chequered.keys import RACE_KEY, SEASON_KEY, SERIES_KEY
from chequered.operators.slicing import (
    SLICE_COL,
    SLICES_COL,
    repartition_by_size,
    num_tasks_for_rows,
)
from chequered.operators.timeline import SlicedTimeline, Timeline
from chequered.session import shuffle_partitions


def estimate_standings_sizes(df: DataFrame, entrant_col: str) -> DataFrame:
    """Estimate each series' standings row count as rounds times entrants, summed over seasons."""
    estimated_rows = F.approx_count_distinct("round_no", 0.1) * F.approx_count_distinct(
        entrant_col, 0.1
    )
    season_sizes_df = df.groupBy(*SEASON_KEY).agg(
        F.greatest(F.count("*"), estimated_rows).alias("size")
    )
    return season_sizes_df.groupBy(*SERIES_KEY).agg(F.sum("size").alias("size"))


def with_standing(timeline: Timeline, entrant_col: str) -> Timeline:
    """Add `standing`, the entrant's rank before the race, or null if they have no earlier round."""
    if isinstance(timeline, SlicedTimeline):
        entries_df = _rank_standings_by_slice(timeline, entrant_col).filter(
            "entered AND round_no IS NOT NULL"
        )
        join_keys = [*RACE_KEY, entrant_col]
        slice_ids = F.sequence("_first_slice", "_last_slice").alias(SLICES_COL)
        return timeline.joined(
            entries_df.select(*join_keys, slice_ids, "standing"), join_keys
        )
    entries_df = _rank_standings_in_scope(
        timeline.rows, entrant_col, SEASON_KEY
    ).filter("entered")
    return replace(timeline, rows=entries_df.select(*timeline.rows.columns, "standing"))


def pre_race_standings(timeline: Timeline, entrant_col: str) -> DataFrame:
    """Return the full pre-race standings from a timeline with one row per race and entrant."""
    if isinstance(timeline, SlicedTimeline):
        standings_df = _rank_standings_by_slice(timeline, entrant_col)
        scope_keys = [*SEASON_KEY, SLICE_COL]
    else:
        standings_df = _rank_standings_in_scope(timeline.rows, entrant_col, SEASON_KEY)
        scope_keys = SEASON_KEY
    # Forward-filled rows still have the round number of their source row.
    current_round = F.max("round_no").over(Window.partitionBy("_table", *scope_keys))
    return (
        standings_df.withColumn("round_no", current_round)
        .filter(F.isnotnull("standing"))
        .select(*RACE_KEY, entrant_col, "points_before", "standing", "entered")
    )


def _rank_standings_in_scope(
    df: DataFrame, entrant_col: str, scope_keys: Sequence[str]
) -> DataFrame:
    """Rank entrants, including absent ones, per race. Each scope must contain complete races."""
    # Number races in reverse so that the last race of every scope is always 1.
    reverse_race_no = F.dense_rank().over(
        Window.partitionBy(*scope_keys).orderBy(F.desc("round_no"))
    )
    entrant_window = Window.partitionBy(entrant_col, *scope_keys).orderBy(
        F.desc("_race")
    )
    points_sum = F.expr(f"sum(IF({entrant_col} IS NULL, NULL, coalesce(points, 0)))")
    running_totals_df = df.withColumn("_race", reverse_race_no).withColumns(
        {
            "_before": points_sum.over(
                entrant_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
            "_after": points_sum.over(entrant_window),
            "_back_in": F.lead("_race", default=0).over(entrant_window),
        }
    )
    last_missed_race = f"IF({entrant_col} IS NULL, _race, least(_race, _back_in + 1))"
    filled_df = running_totals_df.selectExpr(
        "*", f"explode(sequence({last_missed_race}, _race)) AS _table"
    )
    standings_df = filled_df.selectExpr(
        *[f"`{name}`" for name in df.columns],
        "_table",
        "_table = _race AS entered",
        "IF(_table = _race, _before, _after) AS points_before",
    )
    rank_window = Window.partitionBy("_table", *scope_keys).orderBy(
        F.desc("points_before"), entrant_col
    )
    rank = F.when(F.isnotnull("points_before"), F.dense_rank().over(rank_window))
    return standings_df.withColumn("standing", rank)


def _rank_standings_by_slice(timeline: SlicedTimeline, entrant_col: str) -> DataFrame:
    """Rank each slice, adding points from earlier slices as a synthetic race with a null round."""
    sliced_df = timeline.source
    spark = timeline.source.sparkSession
    # Pre-aggregate within each slice so that heavily duplicated entries don't skew a race's task.
    partials_df = (
        timeline.by_slice()
        .groupBy(*RACE_KEY, entrant_col, SLICE_COL)
        .agg(F.sum("points").alias("points"))
    )
    slice_bounds = F.min(SLICE_COL).alias("_first_slice"), F.max(SLICE_COL).alias(
        "_last_slice"
    )
    entries_df = (
        repartition_by_size(partials_df, timeline.n_rows, *RACE_KEY)
        .groupBy(*RACE_KEY, entrant_col)
        .agg(F.sum("points").alias("points"), *slice_bounds)
        .withColumn(
            SLICE_COL, F.min("_first_slice").over(Window.partitionBy(*RACE_KEY))
        )
    )
    slice_totals_df = entries_df.groupBy(*SEASON_KEY, entrant_col, SLICE_COL).agg(
        F.sum("points").alias("points")
    )
    season_ends_df = sliced_df.groupBy(*SEASON_KEY).agg(
        F.max(SLICE_COL).alias("_until")
    )

    entrant_window = Window.partitionBy(*SEASON_KEY, entrant_col).orderBy(SLICE_COL)
    carryover_df = (
        slice_totals_df.join(season_ends_df, SEASON_KEY)
        .withColumns(
            {
                "points": F.sum("points").over(entrant_window),
                "_until": F.coalesce(F.lead(SLICE_COL).over(entrant_window), "_until"),
            }
        )
        .filter(F.col("_until") > F.col(SLICE_COL))
        .withColumn(SLICE_COL, F.explode(F.sequence(F.col(SLICE_COL) + 1, "_until")))
        .drop("_until")
    )
    # Use a fixed partition count, since AQE would size partitions before the rows are exploded.
    scope_keys = [*SEASON_KEY, SLICE_COL]
    n_tasks = max(shuffle_partitions(spark), num_tasks_for_rows(spark, timeline.size))
    combined_df = entries_df.unionByName(
        carryover_df, allowMissingColumns=True
    ).repartition(n_tasks, *scope_keys)
    return _rank_standings_in_scope(combined_df, entrant_col, scope_keys)
