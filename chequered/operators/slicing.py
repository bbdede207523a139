"""Detect series that are too large for one task and range-partition them into ordered slices."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from chequered.keys import SERIES_KEY
from chequered.operators.joins import semi_join, anti_join
from chequered.session import max_group_rows, shuffle_partitions, task_rows
from chequered.sources.scratch import pin, stage

SLICE_COL = "_slice"
SLICES_COL = "_slices"

# Slices are hash-partitioned across tasks, so several per task are needed to balance the load.
_SLICES_PER_TASK = 4

# A shuffle map task holds only one narrow copy of its rows, so it can feed many downstream tasks.
_MAP_TASK_ROWS_FACTOR = 10


@dataclass(frozen=True)
class SortOrder:
    """Sort order within a series by `names`: ascending with nulls first, unless overridden."""

    names: Sequence[str]
    descending: Sequence[str] = ()
    nulls_last: Sequence[str] = ()

    def columns(
        self, without: Sequence[str] = (), backwards: bool = False
    ) -> list[Column]:
        def build_sort_expr(name: str) -> Column:
            nulls_last = (name in self.nulls_last) != backwards
            if (name in self.descending) != backwards:
                return (
                    F.desc_nulls_last(name) if nulls_last else F.desc_nulls_first(name)
                )
            return F.asc_nulls_last(name) if nulls_last else F.asc_nulls_first(name)

        return [build_sort_expr(name) for name in self.names if name not in without]

    def window(self, keys: Sequence[str], backwards: bool = False) -> WindowSpec:
        """Partition by `keys`, omitting them from the ordering so nested groups share one sort."""
        return Window.partitionBy(*keys).orderBy(*self.columns(keys, backwards))


@dataclass(frozen=True)
class LargeSeries:
    """The series whose size exceeds `spark.chequered.maxGroupRows`, and their total `size`."""

    ids: DataFrame
    size: int

    @classmethod
    def among(cls, sizes_df: DataFrame) -> Self | None:
        """Find any number of large series from a per-series `size`; None if there are none."""
        return cls.with_rest(sizes_df)[0]

    @classmethod
    def with_rest(cls, sizes_df: DataFrame) -> tuple[Self | None, int]:
        """Return the result of `among` and, from the same pass, the other series' total size."""
        size = F.col("size")
        is_large = size > max_group_rows(sizes_df.sparkSession)
        size_aggs = F.sum(F.when(is_large, size)), F.sum(F.when(~is_large, size))
        large_size, regular_size = sizes_df.agg(*size_aggs).first()
        large_series = (
            cls(stage(sizes_df.filter(is_large).select(*SERIES_KEY)), large_size)
            if large_size
            else None
        )
        return large_series, regular_size or 0

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into the rows of regular series and the rows of large series."""
        return anti_join(df, self.ids, SERIES_KEY), semi_join(df, self.ids, SERIES_KEY)


def compute_series_sizes(df: DataFrame, row_weight: int = 1) -> DataFrame:
    return df.groupBy(*SERIES_KEY).agg((F.count("*") * row_weight).alias("size"))


def num_tasks_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed for `n_rows` at `spark.chequered.taskRows` rows each."""
    return math.ceil(n_rows / task_rows(spark))


def repartition_by_size(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the estimated row count `n_rows`.

    Each downstream window buffers its own sorted copy of a partition. AQE sees only compressed
    bytes and never adds partitions, so it chooses the partition count only for small tables.
    """
    spark = df.sparkSession
    n_tasks = num_tasks_for_rows(spark, n_rows)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(max(n_tasks, n_cores), *keys)
        if n_tasks > 1
        else df.repartition(*keys)
    )


def limit_partition_size(df: DataFrame, row_key: str) -> DataFrame:
    """Return the same rows in partitions of at most about ten times `spark.chequered.taskRows`.

    A map task feeding a wide shuffle buffers all its rows, and scans are split by compressed bytes,
    never within a row group. If a partition is too large, each input split is read by several tasks
    that divide its rows by the hash of `row_key`, so `df` should be cheap to rescan.
    """
    partition_sizes_df = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    (max_rows,) = partition_sizes_df.agg(F.max("count")).first()
    n_buckets = math.ceil(
        num_tasks_for_rows(df.sparkSession, max_rows or 0) / _MAP_TASK_ROWS_FACTOR
    )
    if n_buckets <= 1:
        return df
    bucket = F.pmod(F.xxhash64(row_key), F.lit(n_buckets))
    return reduce(DataFrame.union, [df.filter(bucket == i) for i in range(n_buckets)])


def sort_globally(df: DataFrame, n_rows: int, *order: Column | str) -> DataFrame:
    """Globally sort about `n_rows` rows, with the same partition count as `repartition_by_size`."""
    spark = df.sparkSession
    n_tasks = num_tasks_for_rows(spark, n_rows)
    n_cores = spark.sparkContext.defaultParallelism
    if n_tasks <= 1:
        return df.orderBy(*order)
    return df.repartitionByRange(max(n_tasks, n_cores), *order).sortWithinPartitions(
        *order
    )


def assign_slices(df: DataFrame, order: SortOrder, n_rows: int) -> DataFrame:
    """Range-partition by series and `order` into similarly sized slices, numbered in `SLICE_COL`.

    Boundaries can fall within a run of equal leading keys, so skew cannot produce an oversized
    slice. They are sampled, so the result is materialized to keep them stable for downstream steps.
    Many steps read the slices, so they are first coalesced to several per partition.
    """
    spark = df.sparkSession
    n_tasks = min(math.ceil(n_rows / max_group_rows(spark)), shuffle_partitions(spark))
    n_tasks = max(n_tasks, num_tasks_for_rows(spark, n_rows))
    partitioned_df = df.repartitionByRange(
        _SLICES_PER_TASK * n_tasks, "series_id", *order.columns()
    )
    return pin(
        partitioned_df.withColumn(SLICE_COL, F.spark_partition_id()).coalesce(n_tasks)
    )
