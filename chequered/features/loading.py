"""Load results and compute features directly from the input tables, without persisting them."""

from pyspark.sql import DataFrame, SparkSession

from chequered.features.standard import build_features
from chequered.sources.schemas import CORE_RESULT_COLUMNS
from chequered.sources.tables import read_table


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the results history, selecting only the columns needed to build features."""
    return read_table(spark, data_dir, "results_history").select(*CORE_RESULT_COLUMNS)


def feature_rows(
    spark: SparkSession, data_dir: str, leak_free: bool = False
) -> DataFrame:
    """Return every result with all 21 features."""
    keywords_df = read_table(spark, data_dir, "circuit_keywords")
    return build_features(read_results(spark, data_dir), keywords_df, leak_free)
