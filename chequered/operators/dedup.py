"""Deduplicate by key using an ordinal. Rows with the same key and ordinal must be identical.

Each task emits only its top row per key, so heavily duplicated keys are reduced before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.operators.ranking import top_rows


def keep_first(rows: DataFrame, keys: Sequence[str], ordinal: str) -> DataFrame:
    """Return the row with the lowest `ordinal` for each key."""
    return top_rows(rows, keys, [F.asc(ordinal)], 1, "_choice").drop("_choice")


def keep_last(rows: DataFrame, keys: Sequence[str], ordinal: str) -> DataFrame:
    """Return the row with the highest `ordinal` for each key."""
    return top_rows(rows, keys, [F.desc(ordinal)], 1, "_choice").drop("_choice")
