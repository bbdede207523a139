"""Data quality queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from chequered.ingest.cleaning import clean_results
from chequered.ingest.feed import Feed
from chequered.sources.schemas import CORE_RESULT_COLUMNS
from chequered.sources.tables import read_validated_parquet, read_table, table_path
