"""Parse numeric values from the feed's string columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal with optional sign, fraction, exponent and surrounding spaces. A plain cast would
# also accept "NaN", "Infinity", "1d", hexadecimal floats and tabs.
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def text_to_double(col_name: str) -> Column:
    """Parse a string column as a finite double, returning null for invalid values."""
    text = F.col(col_name)
    number = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def text_to_int(col_name: str) -> Column:
    """Parse a string column as an int, truncating fractions; null if invalid or out of range."""
    text = F.col(col_name)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double").try_cast("int"))


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def is_true(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def correlation(a: str, b: str) -> Column:
    """Compute Pearson's r as an aggregate. Unlike `corr`, return null if a column is constant."""
    return F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))


def join_distinct_values(value: Column | str) -> Column:
    """Aggregate the distinct non-null values into a string in ascending order, e.g. `1,2,10`."""
    return F.concat_ws(",", F.sort_array(F.collect_set(value)).cast("array<string>"))
