"""Season filters. Tables are partitioned by season, so these benefit from partition pruning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def list_seasons(df: DataFrame) -> list[int]:
    """Return the distinct seasons in ascending order. The list is small for any table size."""
    return sorted(row.season for row in df.select("season").distinct().collect())


def filter_seasons(
    df: DataFrame, first_season: int | None, last_season: int | None
) -> DataFrame:
    """Filter to an inclusive range of seasons. A bound of None leaves that end unbounded."""
    if first_season is not None:
        df = df.filter(F.col("season") >= first_season)
    if last_season is not None:
        df = df.filter(F.col("season") <= last_season)
    return df
