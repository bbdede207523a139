"""Optional features beyond the standard 21: recent venue form and race start context."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.features.standard import apply_over_results
from chequered.keys import DRIVER_VENUE_KEY, RACE_KEY
from chequered.operators.joins import attach
from chequered.operators.measures import count_of, mean_of
from chequered.operators.timeline import Timeline
from chequered.operators.windows import TrailingWindow

RECENT_SEASONS = 3
FULL_SEASON_ROUNDS = 24


def add_recent_venue_form(
    history_df: DataFrame, num_seasons: int = RECENT_SEASONS
) -> DataFrame:
    """Add driver and team visit counts and mean finish at the venue over the preceding seasons."""

    def add_venue_windows(timeline: Timeline) -> Timeline:
        for entity_col in ("driver", "team"):
            measures = [
                count_of(
                    f"{entity_col}_visits", "finish_position IS NOT NULL", "bigint"
                ),
                mean_of(f"{entity_col}_avg_position", "finish_position"),
            ]
            partition_cols = ["series_id", "circuit_id", entity_col]
            timeline = timeline.look_back_by_season(
                TrailingWindow(partition_cols, measures, num_seasons)
            )
        return timeline

    return apply_over_results(history_df, add_venue_windows)


def add_start_context(
    history_df: DataFrame, season_rounds: int = FULL_SEASON_ROUNDS
) -> DataFrame:
    """Add grid group, season progress, time gap to pole and a previous-season venue win flag."""
    best_time = F.least("q1_time", "q2_time", "q3_time")
    pole_times_df = history_df.groupBy(*RACE_KEY).agg(
        F.min(best_time).alias("_pole_time")
    )
    previous_winners_df = (
        history_df.filter("finish_position = 1")
        .dropna(subset=DRIVER_VENUE_KEY)
        .selectExpr(
            *DRIVER_VENUE_KEY, "season + 1 AS season", "1 AS won_here_last_season"
        )
        .distinct()
    )
    grid_position = F.col("grid_position")
    start_group = (
        F.when(grid_position.between(1, 2), "front_row")
        .when(grid_position.between(3, 5), "top_5")
        .when(grid_position.between(6, 10), "top_10")
        .when(grid_position.isNotNull(), "back")
    )
    context_df = attach(history_df, pole_times_df, RACE_KEY).withColumns(
        {
            "start_group": start_group,
            "season_progress": F.col("round_no") / season_rounds,
            "pole_gap_seconds": best_time - F.col("_pole_time"),
        }
    )
    joined_df = attach(
        context_df.drop("_pole_time"),
        previous_winners_df,
        [*DRIVER_VENUE_KEY, "season"],
    )
    return joined_df.fillna({"won_here_last_season": 0})
