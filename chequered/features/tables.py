"""Driver and team championship standings before each race."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.keys import RACE_KEY, TEAM_SEASON_KEY
from chequered.operators.measures import mean_of, sum_of, measure_aggregates
from chequered.operators.slicing import SortOrder
from chequered.operators.standings import (
    estimate_standings_sizes,
    pre_race_standings,
    with_standing,
)
from chequered.operators.timeline import Timeline, apply_over_timeline
from chequered.operators.windows import CumulativeWindow

TEAM_SEASON_TO_DATE = CumulativeWindow(
    TEAM_SEASON_KEY,
    [
        sum_of("points_before", "points"),
        mean_of("avg_position_before", "finish_position"),
        mean_of("dnf_rate_before", "dnf"),
    ],
)


def build_driver_standings(history: DataFrame) -> DataFrame:
    """Return the full driver standings before each race, including drivers who miss that race."""
    entries = history.groupBy(*RACE_KEY, "driver").agg(F.sum("points").alias("points"))
    return apply_over_timeline(
        entries,
        lambda timeline: pre_race_standings(timeline, "driver"),
        SortOrder(["season", "round_no", "driver"]),
        estimate_standings_sizes(history, "driver"),
    )


def build_team_standings(history: DataFrame) -> DataFrame:
    """Return each team's season-to-date statistics and rank before every race it enters."""
    entries = (
        history.filter(F.isnotnull("team"))
        .groupBy(*RACE_KEY, "team")
        .agg(
            F.sum("points").alias("points"),
            *measure_aggregates(TEAM_SEASON_TO_DATE.measures)
        )
    )

    def compute_standings(timeline: Timeline) -> DataFrame:
        df = (
            with_standing(timeline, "team")
            .look_back(TEAM_SEASON_TO_DATE.on_totals())
            .rows
        )
        return df.select(*RACE_KEY, "team", *TEAM_SEASON_TO_DATE.names, "standing")

    order = SortOrder(["season", "round_no", "team"])
    return apply_over_timeline(
        entries, compute_standings, order, estimate_standings_sizes(history, "team")
    )
