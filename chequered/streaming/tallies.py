"""Driver season totals stored as tallies: race and win counts per points value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.keys import SEASON_KEY

_KEYS = [*SEASON_KEY, "driver"]


def results_to_deltas(results: DataFrame, sign: int = 1) -> DataFrame:
    """Convert each result to a tally delta. A `sign` of -1 produces retractions."""
    return results.selectExpr(
        *_KEYS,
        "coalesce(points, 0) AS points",
        f"{sign}L AS races",
        f"IF(finish_position = 1, {sign}L, 0) AS wins",
    )


def extract_tallies(totals: DataFrame) -> DataFrame:
    """Explode the `tally` column produced by `aggregate_totals` into rows."""
    return totals.select(*_KEYS, F.inline("tally"))


def aggregate_totals(deltas: DataFrame) -> DataFrame:
    """Aggregate deltas into each driver's season `tally` and total `races`, `points` and `wins`."""
    return (
        deltas.groupBy(*_KEYS, "points")
        .agg(F.sum("races").alias("races"), F.sum("wins").alias("wins"))
        .filter("races > 0")
        .groupBy(*_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("points", "races", "wins"))).alias(
                "tally"
            )
        )
        .selectExpr(
            *_KEYS,
            "aggregate(tally, 0L, (total, line) -> total + line.races) AS races",
            "aggregate(tally, 0D, (total, line) -> total + line.races * line.points) AS points",
            "aggregate(tally, 0L, (total, line) -> total + line.wins) AS wins",
            "tally",
        )
    )
