"""Forecast job that publishes projected standings and title odds under a single run ID."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.errors import InputError
from chequered.keys import DRIVER_KEY, SERIES_KEY
from chequered.plans.projection import new_stamp, play_once
from chequered.projection.championship import Championship
from chequered.projection.scenarios import (
    DEFAULT_SCENARIOS,
    Scenarios,
    driver_title_odds,
)
from chequered.projection.tables import OUTCOME
from chequered.session import run_concurrently
from chequered.sources import folders
from chequered.sources.csv_files import read_csv, write_csv
from chequered.sources.schemas import Schema
from chequered.sources.versions import current, new_version

_OUTCOME_SCHEMA = dict.fromkeys(OUTCOME, "DOUBLE") | {"final_position": "INT"}
_ODDS_SCHEMA = {"wins": "BIGINT", "probability": "DOUBLE"}


def publish_forecast(
    championship: Championship,
    output_dir: str,
    scenarios: Scenarios = DEFAULT_SCENARIOS,
    stamp: str | None = None,
    with_odds: bool = True,
) -> str:
    """Write a forecast run as CSV files with headers and return its run ID, `stamp`.

    All tables are committed atomically, replacing any run with the same ID. Other runs are unaffected.
    """
    spark = championship.spark
    stamp = stamp or new_stamp()
    with new_version(spark, _run_folder(output_dir, stamp)) as version_dir:
        tables = play_once(championship, scenarios.seed)
        if with_odds:
            tables["title_odds"] = driver_title_odds(championship, scenarios)
        write_tasks = [
            partial(write_csv, df, f"{version_dir}/{name}")
            for name, df in tables.items()
        ]
        run_concurrently(spark, *write_tasks)
    return stamp


def read_forecast(spark: SparkSession, output_dir: str, stamp: str) -> DataFrame:
    """Read a run's driver and team forecasts as one table. Odds are null for teams or if not published."""
    version_dir = current(spark, _run_folder(output_dir, stamp))

    def read_run_table(
        table: str, entrant_col: str, metrics_schema: Schema
    ) -> DataFrame:
        schema = {"series_id": "BIGINT", entrant_col: "STRING", **metrics_schema}
        # Entrant names are never null, so an empty CSV field must be an empty string.
        return read_csv(spark, f"{version_dir}/{table}", schema).fillna(
            {entrant_col: ""}
        )

    def select_output_columns(df: DataFrame, entrant_col: str) -> DataFrame:
        id_cols = F.lit(entrant_col).alias("kind"), F.col(entrant_col).alias("entrant")
        return df.select(
            F.lit(stamp).alias("run_stamp"),
            *SERIES_KEY,
            *id_cols,
            *_OUTCOME_SCHEMA,
            *_ODDS_SCHEMA,
        )

    null_odds = {name: F.lit(None).cast(dtype) for name, dtype in _ODDS_SCHEMA.items()}
    drivers_df = read_run_table("drivers", "driver", _OUTCOME_SCHEMA)
    teams_df = read_run_table("teams", "team", _OUTCOME_SCHEMA)
    if folders.exists(spark, f"{version_dir}/title_odds"):
        odds_df = read_run_table("title_odds", "driver", _ODDS_SCHEMA)
        drivers_df = drivers_df.join(odds_df, DRIVER_KEY, "left").fillna(
            0, list(_ODDS_SCHEMA)
        )
    else:
        drivers_df = drivers_df.withColumns(null_odds)
    return select_output_columns(drivers_df, "driver").union(
        select_output_columns(teams_df.withColumns(null_odds), "team")
    )


def _run_folder(output_dir: str, stamp: str) -> str:
    if not re.fullmatch(r"[\w.-]+", stamp):
        raise InputError(f"{stamp!r} cannot name a folder")
    return f"{output_dir}/run_id={stamp}"
