"""Query wrappers that run each job in a new shared directory and return its main result."""

from pyspark.sql import DataFrame, SparkSession

from chequered.features.definitions import FEATURES
from chequered.features.loading import feature_rows, read_results
from chequered.functions.splits import DEFAULT_SPLIT
from chequered.ingest.feed import Feed
from chequered.keys import RACE_KEY, SERIES_KEY
from chequered.model.boosting import QUICK_SETTINGS
from chequered.plans.forecast import publish_forecast, read_forecast
from chequered.projection.championship import Championship
from chequered.sources.scratch import new_scratch_path, stage
from chequered.sources.tables import read_table, table_path


def publish_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish projected standings and title odds under one run ID, and read that run back."""
    output_dir = new_scratch_path(spark, "forecast")
    stamp = publish_forecast(
        Championship.read(spark, data_dir), output_dir, stamp="20251101_120000"
    )
    return read_forecast(spark, output_dir, stamp)
