"""A container for the raw results feed and its lookup tables."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.keys import RACE_KEY, SEASON_KEY
from chequered.operators.joins import (
    key_range_aggregates,
    semi_join,
    filter_by_key_ranges,
)
from chequered.operators.seasons import filter_seasons
from chequered.sources.schemas import TABLES
from chequered.sources.sessions import QUALI_SESSION, RACE_SESSION, read_sessions
from chequered.sources.tables import read_table

DEFAULT_EXPECTED_RACES = 20


@dataclass(frozen=True)
class Feed:
    """Raw race and qualifying rows, with the schedule, team aliases and expected race counts."""

    races: DataFrame
    qualifying: DataFrame
    schedule: DataFrame
    aliases: DataFrame
    expected: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str, landing: str | None = None) -> Self:
        """Read the tables in `folder`. If `landing` is set, read results from its session files."""

        def read_results(table: str, session: str) -> DataFrame:
            if landing is None:
                return read_table(spark, folder, table)
            session_results = read_sessions(spark, landing).filter(
                F.col("session") == session
            )
            return session_results.select(*TABLES[table])

        return cls(
            races=read_results("race_results", RACE_SESSION),
            qualifying=read_results("quali_results", QUALI_SESSION),
            schedule=read_table(spark, folder, "event_schedule"),
            aliases=read_table(spark, folder, "team_aliases"),
            expected=read_table(spark, folder, "expected_races"),
        )

    @property
    def spark(self) -> SparkSession:
        return self.races.sparkSession

    def within(self, first_season: int | None, last_season: int | None) -> Self:
        """Filter to the seasons from `first_season` through `last_season`."""
        return self._map(lambda df: filter_seasons(df, first_season, last_season))

    def only(self, seasons: DataFrame) -> Self:
        """Filter to the (series, season) pairs in `seasons`."""
        return self._map(lambda df: semi_join(df, seasons, SEASON_KEY))

    def of_races(self, races: DataFrame) -> Self:
        """Filter to the given races. Key ranges are pushed down to the scans for file skipping."""
        return self.around_races(races)._map(lambda df: semi_join(df, races, RACE_KEY))

    def around_races(self, races: DataFrame) -> Self:
        """Filter to the key ranges of `races` without a join. Other races in range are included."""
        key_ranges = races.agg(*key_range_aggregates(races, RACE_KEY)).first().asDict()
        return self._map(lambda df: filter_by_key_ranges(df, key_ranges))

    def results_where(self, condition: Column) -> Self:
        """Filter race and qualifying rows by `condition`, leaving the schedule unchanged."""
        return replace(
            self,
            races=self.races.filter(condition),
            qualifying=self.qualifying.filter(condition),
        )

    def without_qualifying(self) -> Self:
        """Drop all qualifying rows to avoid scanning them when only race results are needed."""
        return replace(self, qualifying=self.qualifying.limit(0))

    def scheduled_seasons(self) -> DataFrame:
        """Return each scheduled series and season with its `expected` race count."""
        race_count = F.col("expected").cast("bigint")
        return (
            self.schedule.select(*SEASON_KEY)
            .distinct()
            .join(self.expected, SEASON_KEY, "left")
            .withColumn(
                "expected",
                F.when(race_count > 0, race_count).otherwise(DEFAULT_EXPECTED_RACES),
            )
        )

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        return replace(
            self,
            races=transform(self.races),
            qualifying=transform(self.qualifying),
            schedule=transform(self.schedule),
        )
