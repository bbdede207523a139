"""Ingestion queries over a folder of input tables. Queries that write use a new shared folder."""

from pyspark.sql import DataFrame, SparkSession

from chequered.functions.numbers import null_to_zero
from chequered.ingest import cleaning, lineage
from chequered.ingest.feed import Feed
from chequered.ingest.retries import collect_with_retries
from chequered.keys import ENTRY_KEY, RACE_KEY, SEASON_KEY
from chequered.sources.scratch import new_scratch_path, pin
from chequered.sources.sessions import append_sessions, read_sessions
from chequered.sources.tables import read_table


def race_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first schedule row for each race to ingest, excluding testing events."""
    calendar = cleaning.build_race_calendar(
        read_table(spark, data_dir, "event_schedule")
    )
    return calendar.select(
        *RACE_KEY, "event_name", "event_location", "country", "event_date"
    )


def clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per driver and scheduled race."""
    return cleaning.clean_results(Feed.read(spark, data_dir))


def team_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each team name in the feed through its full chain of renames."""
    feed = Feed.read(spark, data_dir)
    return lineage.build_team_lineage(feed.races, feed.aliases)
