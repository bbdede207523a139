"""Feature queries over the input tables. Most return one row per result, keyed by `row_id`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chequered.features import context, standard, tables, upcoming
from chequered.features.definitions import (
    CIRCUIT_TYPES,
    DRIVER_FORM,
    FEATURES,
    FINISH_STREAK,
    LEAK_FREE_NAMES,
    QUALIFYING_COLUMNS,
    SEASON_TO_DATE,
    TEAM_FORM,
    VENUE_HISTORY,
)
from chequered.features.form_windows import compare_form_windows
from chequered.features.loading import feature_rows, read_results
from chequered.keys import DRIVER_KEY, ENTRY_KEY, RACE_KEY
from chequered.operators.standings import estimate_standings_sizes
from chequered.operators.timeline import Timeline
from chequered.operators.windows import MeasureWindow
from chequered.sources.scratch import new_scratch_path, pin
from chequered.sources.tables import read_table


def form_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's recent form, season points and championship position before each race."""

    def add_features(timeline: Timeline) -> Timeline:
        return standard.add_championship_position(timeline).look_back(
            DRIVER_FORM, SEASON_TO_DATE
        )

    return _build_with_standings(spark, data_dir, add_features).select(
        "row_id",
        *ENTRY_KEY,
        *DRIVER_FORM.names,
        "season_points_total",
        "championship_position"
    )


def driver_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean finish, mean points and DNF rate over the driver's previous five entries."""
    return _compute_window_features(spark, data_dir, DRIVER_FORM)


def races_since_dnf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver's running count of consecutive races without a DNF."""
    df = _build_on_results(
        spark, data_dir, lambda t: standard.add_streak(t.look_back(FINISH_STREAK))
    )
    return df.select("row_id", "races_since_dnf")


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean finish, mean points and DNF rate over the team's previous five rows that season."""
    return _compute_window_features(spark, data_dir, TEAM_FORM)


def circuit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver's statistics over all previous visits to the venue."""
    return _compute_window_features(spark, data_dir, VENUE_HISTORY)


def circuit_type_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each result's venue as a street, high-speed or traditional circuit."""
    keywords_df = read_table(spark, data_dir, "circuit_keywords")
    df = standard.add_circuit_types(read_results(spark, data_dir), keywords_df)
    return df.select("row_id", *CIRCUIT_TYPES)


def season_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver's season-to-date statistics before each race."""
    return _compute_window_features(spark, data_dir, SEASON_TO_DATE)


def qualifying_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions behind the best qualifier and positions lost from qualifying to the grid."""
    return _build_on_results(spark, data_dir, standard.add_qualifying).select(
        "row_id", *QUALIFYING_COLUMNS
    )


def championship_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver's championship position before each race."""
    df = _build_with_standings(spark, data_dir, standard.add_championship_position)
    return df.select("row_id", "championship_position")


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finish streak and team form computed from earlier races only."""
    df = _build_on_results(
        spark,
        data_dir,
        lambda t: standard.add_leak_free_features(t.look_back(FINISH_STREAK)),
    )
    return df.select("row_id", *LEAK_FREE_NAMES).withColumnsRenamed(LEAK_FREE_NAMES)


def standings_before_each_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the full driver standings before each race."""
    return tables.build_driver_standings(read_results(spark, data_dir))


def team_season_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season-to-date statistics and standing before each race it enters."""
    return tables.build_team_standings(read_results(spark, data_dir))


def recent_circuit_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driver and team statistics at the venue over the previous three seasons."""
    return context.add_recent_venue_form(read_results(spark, data_dir)).select(
        "row_id",
        "driver_visits",
        "driver_avg_position",
        "team_visits",
        "team_avg_position",
    )


def race_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grid group, season progress, time gap to pole and a previous-season venue win flag."""
    return context.add_start_context(
        read_table(spark, data_dir, "results_history")
    ).select(
        "row_id",
        "start_group",
        "season_progress",
        "pole_gap_seconds",
        "won_here_last_season",
    )


def next_race_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features for the next race in each series, for every driver in the standings."""
    df = upcoming.build_upcoming_features(
        read_results(spark, data_dir),
        read_table(spark, data_dir, "driver_standings"),
        upcoming.get_next_races(read_table(spark, data_dir, "remaining_events")),
    )
    return df.select(*DRIVER_KEY, "season", "round_no", *upcoming.PRE_WEEKEND_FEATURES)


def form_window_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well driver and team form predict the finish over 3, 5 and 10 preceding rows."""
    return compare_form_windows(read_results(spark, data_dir))


def _build_on_results(
    spark: SparkSession, data_dir: str, transform: Callable[[Timeline], Timeline]
) -> DataFrame:
    return standard.apply_over_results(read_results(spark, data_dir), transform)


def _build_with_standings(
    spark: SparkSession, data_dir: str, transform: Callable[[Timeline], Timeline]
) -> DataFrame:
    history_df = read_results(spark, data_dir)
    return standard.apply_over_results(
        history_df, transform, estimate_standings_sizes(history_df, "driver")
    )


def _compute_window_features(
    spark: SparkSession, data_dir: str, window: MeasureWindow
) -> DataFrame:
    df = standard.add_window_features(read_results(spark, data_dir), window)
    return df.select("row_id", *window.names)
