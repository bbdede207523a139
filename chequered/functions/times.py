"""Column expressions for lap times, ingestion dates and race ordering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def micros_to_seconds(col_name: str) -> Column:
    return F.col(col_name) / MICROS_PER_SECOND


def utc_date(col_name: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(col_name)
    midnight = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((midnight / MICROS_PER_DAY).cast("int"))


def race_ordinal() -> Column:
    """Return a numeric sort key that orders a series' races by season, then round."""
    return F.expr("shiftleft(CAST(season AS BIGINT), 32) + round_no")
