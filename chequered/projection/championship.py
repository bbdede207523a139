"""Immutable container for the state of all in-progress championships."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.functions.points import RACE_POINTS, SPRINT_POINTS
from chequered.keys import SERIES_KEY
from chequered.operators.joins import attach
from chequered.sources.schemas import Schema
from chequered.sources.tables import read_table, write_tables
from chequered.sources.versions import current


@dataclass(frozen=True)
class Championship:
    """Driver and team standings, remaining races, and manually configured team offsets."""

    drivers: DataFrame
    teams: DataFrame
    events: DataFrame
    offsets: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, extra_schema: Schema | None = None
    ) -> Self:
        """Read the four tables under `path`; `extra_schema` adds columns to both standings tables."""
        path = current(spark, path)
        return cls(
            drivers=read_table(spark, path, "driver_standings", extra_schema),
            teams=read_table(spark, path, "team_standings", extra_schema),
            events=read_table(spark, path, "remaining_events"),
            offsets=read_table(spark, path, "team_offsets"),
        )

    def write(self, path: str) -> None:
        tables = {
            "driver_standings": self.drivers,
            "team_standings": self.teams,
            "remaining_events": self.events,
            "team_offsets": self.offsets,
        }
        write_tables(self.spark, path, tables)

    @property
    def spark(self) -> SparkSession:
        return self.drivers.sparkSession

    def with_races_left(self, df: DataFrame) -> DataFrame:
        """Add each series' `races_left`, `sprints_left` and `points_available` (maximum per driver)."""
        remaining_df = self.events.groupBy(*SERIES_KEY).agg(
            F.count("*").alias("races_left"), F.count_if("sprint").alias("sprints_left")
        )
        max_points_sql = (
            f"double(races_left * {RACE_POINTS[0]} + sprints_left * {SPRINT_POINTS[0]})"
        )
        joined_df = attach(df, remaining_df, SERIES_KEY).fillna(
            0, ["races_left", "sprints_left"]
        )
        return joined_df.withColumn("points_available", F.expr(max_points_sql))
