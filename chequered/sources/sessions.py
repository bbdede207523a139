"""Raw session results, stored as JSON Lines partitioned by `season=<year>/session=<R or Q>`.

JSON distinguishes nulls from empty strings and escapes newlines, which keeps files splittable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.operators.seasons import filter_seasons
from chequered.sources.schemas import QUALI_RESULTS, RACE_RESULTS, to_ddl

RACE_SESSION = "R"
QUALI_SESSION = "Q"

_SCHEMA = {**RACE_RESULTS, **QUALI_RESULTS, "session": "STRING"}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def append_sessions(races: DataFrame, qualifying: DataFrame, path: str) -> None:
    """Append raw race and qualifying rows to the landing directory."""
    df = races.withColumn("session", F.lit(RACE_SESSION)).unionByName(
        qualifying.withColumn("session", F.lit(QUALI_SESSION)), allowMissingColumns=True
    )
    writer = df.hint("rebalance", "season", "session").write.partitionBy(
        "season", "session"
    )
    writer.json(path, mode="append", timestampFormat=_TIMESTAMP_FORMAT)


def read_sessions(
    spark: SparkSession, path: str, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Read race and qualifying sessions as one DataFrame, with nulls in inapplicable columns.

    Season partitions outside `first` to `last` are pruned. A season may lack either session type.
    """
    df = spark.read.json(
        path, to_ddl(_SCHEMA), mode="FAILFAST", timestampFormat=_TIMESTAMP_FORMAT
    )
    return filter_seasons(df, first, last)
