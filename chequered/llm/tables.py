"""Input tables for the corpus queries."""

from pyspark.sql import DataFrame, SparkSession

from chequered.errors import opening, require_columns
from chequered.sources.tables import table_path

REQUIRED_COLUMNS = {
    "documents": ["doc_id", "text", "source"],
    "labels": ["doc_id", "quality", "toxic"],
    "benchmark": ["item_id", "text"],
    "embeddings": ["vec_id", "embedding"],
    "conversations": ["conv_id", "turn", "role", "text"],
    "pages": ["page_id", "url", "html"],
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from `folder`; raise `InputError` if unreadable or missing required columns."""
    path = table_path(folder, name)
    with opening(path):
        df = spark.read.parquet(path)
    require_columns(df.columns, REQUIRED_COLUMNS[name], path)
    return df
