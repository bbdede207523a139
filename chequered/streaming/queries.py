"""Streaming jobs exposed as queries, each backfilled from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.features.loading import feature_rows, read_results
from chequered.functions.splits import DEFAULT_SPLIT
from chequered.ingest.feed import Feed
from chequered.model.boosting import QUICK_SETTINGS, FinishModel
from chequered.projection.championship import Championship
from chequered.sources.scratch import new_scratch_path, pin
from chequered.sources.tables import read_table
from chequered.streaming import feed_jobs, result_jobs


def stream_clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned results table incrementally from the race stream."""
    feed = Feed.read(spark, data_dir)
    return feed_jobs.CleanResultsJob(
        feed, new_scratch_path(spark, "clean-results")
    ).backfill(feed.races)


def stream_race_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag races with a short field or a high DNF rate as race rows arrive."""
    feed = Feed.read(spark, data_dir)
    return feed_jobs.RaceHealthJob(
        feed, new_scratch_path(spark, "race-health")
    ).backfill(feed.races)


def stream_race_quali_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the race and qualifying result streams."""
    feed = Feed.read(spark, data_dir)
    job = feed_jobs.RaceQualiPairsJob(spark, new_scratch_path(spark, "pairs"))
    return job.backfill(feed.races, feed.qualifying)


def stream_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count race rows per arrival date, and how many arrived more than a week late."""
    feed = Feed.read(spark, data_dir)
    job = feed_jobs.DailyArrivalsJob(feed.schedule, new_scratch_path(spark, "arrivals"))
    return job.backfill(feed.races)


def stream_live_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each season's driver standings as results and corrections arrive."""
    job = result_jobs.LiveStandingsJob(spark, new_scratch_path(spark, "standings"))
    return job.backfill(read_results(spark, data_dir))


def stream_driver_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each driver's latest form and streak, handling out-of-order results."""
    job = result_jobs.DriverForm(spark, new_scratch_path(spark, "form"))
    return job.backfill(read_results(spark, data_dir))


def stream_projection_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the projected final standings as new race results are entered."""
    baseline = Championship.read(spark, data_dir)
    job = result_jobs.ProjectionUpdatesJob(
        baseline, new_scratch_path(spark, "projection")
    )
    return job.backfill(read_table(spark, data_dir, "manual_results"))


def stream_score_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then score a stream of feature rows from after the training seasons."""
    features = pin(feature_rows(spark, data_dir))
    model_dir = new_scratch_path(spark, "model")
    FinishModel.fit_features(features, QUICK_SETTINGS).save(spark, model_dir)
    job = result_jobs.ScoreEntries(spark, model_dir, new_scratch_path(spark, "scores"))
    return job.backfill(features.filter(F.col("season") > DEFAULT_SPLIT.last_train))
