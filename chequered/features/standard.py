"""Build the standard feature set."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.features.definitions import (
    FEATURES,
    FINISH_STREAK,
    FORM_WINDOW,
    SEASON_TO_DATE,
    TEAM_FORM,
    VENUE_HISTORY,
    form_windows,
)
from chequered.functions.numbers import null_to_zero
from chequered.keys import DRIVER_SEASON_KEY, RACE_KEY
from chequered.operators.keywords import flag_keywords
from chequered.operators.slicing import limit_partition_size, compute_series_sizes
from chequered.operators.standings import estimate_standings_sizes, with_standing
from chequered.operators.timeline import Timeline, apply_over_timeline
from chequered.operators.windows import LookbackWindow, TrailingWindow
from chequered.sources.schemas import CORE_RESULT_COLUMNS

UNRANKED_POSITION = 20

# Input columns used to compute the features.
_SOURCE_COLUMNS = [name for name in CORE_RESULT_COLUMNS if name != "circuit"]


def build_features(
    history: DataFrame,
    keywords: DataFrame,
    leak_free: bool = False,
    form_window: int = FORM_WINDOW,
) -> DataFrame:
    """Add all 21 features to a results history.

    By default, the streak includes the current race, and team form includes a teammate's result
    in it. With `leak_free`, those four columns keep their names but use earlier races only.
    """
    driver_form, team_form = form_windows(form_window)

    def add_timeline_features(timeline: Timeline) -> Timeline:
        # Standings fan out rows, so compute them while there are few columns. The first three
        # driver windows are adjacent because they share a sort.
        timeline = add_championship_position(add_qualifying(timeline))
        driver_windows = driver_form, FINISH_STREAK, SEASON_TO_DATE, VENUE_HISTORY
        if leak_free:
            return add_leak_free_features(
                timeline.look_back(*driver_windows), team_form
            )
        return add_streak(timeline.look_back(*driver_windows, team_form))

    df = apply_over_results(
        history, add_timeline_features, estimate_standings_sizes(history, "driver")
    )
    return add_circuit_types(df, keywords).select(*history.columns, *FEATURES)


def apply_over_results(
    history: DataFrame,
    transform: Callable[[Timeline], Timeline],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply a timeline `transform` to a results history. For `sizes`, see `apply_over_timeline`.

    Columns that no feature reads are packed into a struct, which sorts can copy as a single value.
    """
    passthrough_cols = [name for name in history.columns if name not in _SOURCE_COLUMNS]
    sizes = compute_series_sizes(history) if sizes is None else sizes
    df = limit_partition_size(history, "row_id")
    packed = df.withColumn("_others", F.struct(*passthrough_cols)).drop(
        *passthrough_cols
    )
    result = apply_over_timeline(
        packed, lambda timeline: transform(timeline).rows, sizes=sizes
    )
    return result.select("_others.*", "*").drop("_others")


def add_window_features(history: DataFrame, *windows: LookbackWindow) -> DataFrame:
    """Add the features of the given standard or custom windows to a results history."""
    return apply_over_results(history, lambda timeline: timeline.look_back(*windows))


def add_streak(timeline: Timeline) -> Timeline:
    """Add the finish streak including the current row. Requires the `FINISH_STREAK` column."""
    streak = F.expr(f"IF(dnf = 1 OR driver IS NULL, 0, {FINISH_STREAK.name} + 1)")
    return timeline.with_columns({"races_since_dnf": streak})


def add_streak_before(timeline: Timeline, output_col: str) -> Timeline:
    """Add the finish streak going into each row's race. Requires the `FINISH_STREAK` column."""
    pre_race_streak = F.min_by(FINISH_STREAK.name, "row_id")
    return timeline.overall(
        [*DRIVER_SEASON_KEY, "round_no"], {output_col: pre_race_streak}
    )


def add_leak_free_features(
    timeline: Timeline, team_form: TrailingWindow = TEAM_FORM
) -> Timeline:
    """Add streak and team form from earlier races only, using the standard feature names."""
    return add_streak_before(timeline, "races_since_dnf").look_back_by_race(team_form)


def add_qualifying(timeline: Timeline) -> Timeline:
    """Add the position gap to the best qualifier and positions lost from qualifying to the grid."""
    columns = {
        "quali_delta_from_pole": F.expr("quali_position - _pole"),
        "grid_penalty": null_to_zero(F.expr("grid_position - quali_position")),
    }
    with_pole = timeline.overall(RACE_KEY, {"_pole": F.min("quali_position")})
    return with_pole.with_columns(columns).drop("_pole")


def add_championship_position(timeline: Timeline) -> Timeline:
    """Add the driver's championship position going into the race."""
    position = F.coalesce("standing", F.lit(UNRANKED_POSITION))
    ranked = with_standing(timeline, "driver")
    return ranked.with_columns({"championship_position": position}).drop("standing")


def add_circuit_types(df: DataFrame, keywords: DataFrame) -> DataFrame:
    """Flag circuits as street and/or high-speed by keyword, or traditional if neither matches."""
    tagged_keywords = keywords.withColumnRenamed("circuit_type", "tag")
    flags = {"_street": "street", "_high_speed": "high_speed"}
    return (
        flag_keywords(df, "circuit_id", tagged_keywords, flags)
        .withColumns(
            {
                "circuit_type_street": F.expr("int(_street)"),
                "circuit_type_high_speed": F.expr("int(_high_speed)"),
                "circuit_type_traditional": F.expr("int(NOT (_street OR _high_speed))"),
            }
        )
        .drop(*flags)
    )
