"""Projection queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from chequered.features.loading import read_results
from chequered.keys import DRIVER_KEY, RACE_KEY, SERIES_KEY, TEAM_KEY
from chequered.projection import outlook
from chequered.projection.backtest import backtest
from chequered.projection.championship import Championship
from chequered.projection.input_check import check_inputs
from chequered.projection.learned import predict_scores
from chequered.projection.updates import update_stored_championship
from chequered.sources.scratch import new_scratch_path
from chequered.sources.tables import read_table


def projection_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records in the standings, calendar and offsets that would distort a forecast."""
    history_df, manual_df = (
        read_table(spark, data_dir, name).select(*RACE_KEY)
        for name in ("results_history", "manual_results")
    )
    return check_inputs(Championship.read(spark, data_dir), history_df.union(manual_df))


def current_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five drivers of each series by current list rank."""
    leaders_df = outlook.current_leaders(
        read_table(spark, data_dir, "driver_standings")
    )
    return leaders_df.select(
        *SERIES_KEY, "line_no", "driver", "full_name", "team", "points", "gap"
    )


def title_contention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each driver is still in contention and whether they have clinched the title."""
    return outlook.title_contention(Championship.read(spark, data_dir)).select(
        *DRIVER_KEY,
        "points_available",
        "max_points",
        "best_rival_points",
        "in_contention",
        "clinched"
    )


def paths_to_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contender's title-winning scenarios and the rival results they require."""
    return outlook.paths_to_title(Championship.read(spark, data_dir))


def projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the projection on past seasons, holding out the last four races of each."""
    return backtest(read_results(spark, data_dir))


def update_after_new_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual results, save the standings and calendar, and return the driver standings."""
    initial_state = Championship.read(spark, data_dir)
    manual_df = read_table(spark, data_dir, "manual_results")
    updated_state = update_stored_championship(
        initial_state, manual_df, new_scratch_path(spark, "championship")
    )
    return updated_state.with_races_left(updated_state.drivers).select(
        *DRIVER_KEY, "points_added", "points", "inserted", "list_rank", "races_left"
    )
