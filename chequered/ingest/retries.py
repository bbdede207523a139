"""Retry ingestion of failed seasons to pick up late-arriving data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chequered.functions.times import utc_date
from chequered.ingest.cleaning import clean_results
from chequered.ingest.feed import Feed
from chequered.ingest.season_store import SeasonStore
from chequered.keys import SEASON_KEY
from chequered.operators.dedup import keep_last
from chequered.quality.seasons import DEFAULT_LIMITS, SeasonLimits, verify_seasons
from chequered.sources.scratch import pin, stage

# Cutoff for each attempt, in months after the end of the season's year. None means no cutoff.
ATTEMPT_CUTOFF_MONTHS = (0, 6, None)


def collect_with_retries(
    feed: Feed,
    store: SeasonStore,
    cutoff_months: Sequence[int | None] = ATTEMPT_CUTOFF_MONTHS,
    limits: SeasonLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Clean, verify and store every season, retrying those that fail verification.

    Returns the scorecard of each season's final attempt, numbered in the `attempts` column.
    """
    scorecards, pending = [], feed
    for attempt, months in enumerate(cutoff_months, start=1):
        available = (
            pending if months is None else pending.results_where(landed_within(months))
        )
        results = pin(clean_results(available))
        scorecard = verify_seasons(
            results, pending.scheduled_seasons(), limits
        ).verdicts
        store.save(results, scorecard)
        scorecards.append(scorecard.withColumn("attempts", F.lit(attempt)))

        failed_seasons = scorecard.filter("NOT passed").select(*SEASON_KEY)
        if failed_seasons.isEmpty():
            break
        pending = feed.only(stage(failed_seasons))
    return keep_last(reduce(DataFrame.unionByName, scorecards), SEASON_KEY, "attempts")


def landed_within(months: int) -> Column:
    """Return whether a row was fetched at most `months` months after its season's UTC year end."""
    fetch_date = utc_date("fetched_at")
    return (F.year(fetch_date) - F.col("season").cast("bigint") - 1) * 12 + F.month(
        fetch_date
    ) <= months
