"""Joins between a large table and per-key aggregates that allow skew join optimization.

Adaptive query execution (AQE) splits a skewed join key only if both sides come directly from a
shuffle and no downstream step relies on the join's partitioning. An aggregate already partitioned
by the keys violates the first condition, and a window or aggregate after the join violates the
second. Null-safe keys are hashed differently from plain keys, so they always satisfy both.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def attach(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per key, using null-safe equality."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*key_aliases.values())


def with_hash_join_hint(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join that builds on `lookup_df`, to avoid sorting the larger side."""
    return lookup_df.hint("shuffle_hash")


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose keys occur in `other_df`."""
    return attach(df, other_df.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose keys do not occur in `other_df`."""
    return attach(df, other_df.select(*keys), keys, "left_anti")


def key_range_aggregates(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Build (min, max, has null) aggregates of integer and date keys for `filter_by_key_ranges`."""
    return [
        F.struct(F.min(key), F.max(key), F.bool_or(F.isnull(key))).alias(key)
        for key, dtype in df.dtypes
        if key in keys and dtype in ("int", "bigint", "date")
    ]


def filter_by_key_ranges(df: DataFrame, ranges: Mapping[str, Row]) -> DataFrame:
    """Filter by ranges from `key_range_aggregates`, so predicate pushdown skips files and pages."""
    for key, (min_value, max_value, has_null) in ranges.items():
        in_range = F.col(key).between(min_value, max_value)
        df = df.filter(in_range | F.isnull(key) if has_null else in_range)
    return df


def semi_join_with_pruning(
    df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a stored table to a small batch, pruning the scan by the batch's key ranges."""
    ranges = batch_df.agg(*key_range_aggregates(batch_df, keys)).first().asDict()
    return semi_join(
        filter_by_key_ranges(df, ranges), batch_df.select(*keys).distinct(), keys
    )
