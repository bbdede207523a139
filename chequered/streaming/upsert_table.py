"""A keyed Parquet table that supports micro-batch upserts."""

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.errors import opening
from chequered.operators.dedup import keep_last
from chequered.operators.joins import (
    key_range_aggregates,
    semi_join,
    anti_join,
    filter_by_key_ranges,
)
from chequered.sources import folders
from chequered.sources.buckets import BUCKET_COL, BucketLayout
from chequered.sources.scratch import pin


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each batch appends to `batch=<id>`, and reads deduplicate by key.

    Write cost scales with batch size rather than table size, and a replay only adds duplicates.
    The latest batch wins by default; set `keep` and `ordinal` to override this. Rows are bucketed
    by the first key column, so group reads scan only the matching buckets. Every `fold_every`
    batches, the buckets modified since the last compaction are compacted into `snapshot=<id>`.
    Files are sorted by the keys, `ranged_by` first, so range filters can skip files and pages.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    keep: Callable[[DataFrame, Sequence[str], str], DataFrame] = keep_last
    ordinal: str = "_batch"
    ranged_by: str = "season"
    fold_every: int = 50

    def declare(self, df: DataFrame) -> None:
        """Initialize a new table with the schema of `df` so it is readable before any batch."""
        if not folders.is_complete(self.spark, self._no_rows):
            self._buckets.record()
            df.limit(0).withColumn("_batch", F.expr("0L")).write.parquet(
                self._no_rows, "append"
            )
            folders.mark_complete(self.spark, self._no_rows)

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return its rows, read back from the written files."""
        path = f"{self.folder}/batch={batch_id}"
        batch_df = df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        self.declare(df)
        sorted_df = self._buckets.assign(batch_df).sortWithinPartitions(
            BUCKET_COL, *self._order
        )
        sorted_df.write.parquet(path, "append", BUCKET_COL)
        if (batch_id + 1) % self.fold_every == 0:
            self._fold(f"{self.folder}/snapshot={batch_id}")
        return self.spark.read.schema(df.schema).parquet(path).drop(BUCKET_COL)

    def read(self) -> DataFrame:
        return self._current(self._stored()).drop("_batch")

    def read_groups(
        self, keys_df: DataFrame, group: Sequence[str], before: float = math.inf
    ) -> DataFrame:
        """Read the groups present in `keys_df`, optionally as they were prior to batch `before`."""
        aggs = F.collect_set(BUCKET_COL).alias(BUCKET_COL), *key_range_aggregates(
            keys_df, group
        )
        ranges = self._buckets.assign(keys_df).agg(*aggs).first().asDict()
        pruned_df = filter_by_key_ranges(
            self._stored(ranges.pop(BUCKET_COL), before), ranges
        )
        group_keys = keys_df.select(*group).distinct()
        return self._current(semi_join(pruned_df, group_keys, group)).drop("_batch")

    def insert_new(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Insert and return one row per key not seen in an earlier batch. Safe to replay."""
        self.declare(df)
        existing_df = self.read_groups(df, self.keys, before=batch_id)
        new_df = pin(
            anti_join(df.dropDuplicates(list(self.keys)), existing_df, self.keys)
        )
        self.upsert(new_df, batch_id)
        return new_df

    @property
    def _order(self) -> list[str]:
        return sorted(self.keys, key=lambda key: key != self.ranged_by)

    @property
    def _buckets(self) -> BucketLayout:
        return BucketLayout(self.spark, self.folder, self.keys[0])

    @property
    def _no_rows(self) -> str:
        """Path of the empty Parquet dataset that supplies the schema when no bucket has rows."""
        return f"{self.folder}/_layout/columns"

    def _current(self, df: DataFrame) -> DataFrame:
        return self.keep(df, self.keys, self.ordinal)

    def _stored(
        self, buckets: Collection[int] | None = None, before: float = math.inf
    ) -> DataFrame:
        snapshots, deltas = self._parts(before)
        paths = [
            path
            for bucket, path in snapshots + deltas
            if buckets is None or bucket in buckets
        ]
        with opening(self.folder):
            return self.spark.read.parquet(self._no_rows, *paths)

    def _parts(self, before: float = math.inf) -> tuple[list[tuple[int, str]], ...]:
        """Return (bucket, path) lists for each bucket's latest snapshot and for later batches."""

        def list_paths_by_id(prefix: str) -> dict[int, str]:
            batch_ids = folders.list_int_partition_values(
                self.spark, self.folder, prefix
            )
            return {n: f"{self.folder}/{prefix}={n}" for n in batch_ids if n < before}

        def list_buckets(path: str) -> list[tuple[int, str]]:
            buckets = folders.list_int_partition_values(self.spark, path, BUCKET_COL)
            return [(bucket, f"{path}/{BUCKET_COL}={bucket}") for bucket in buckets]

        last_snapshot_id, snapshots = -1, {}
        for batch_id, path in list_paths_by_id("snapshot").items():
            if folders.is_complete(self.spark, path):
                last_snapshot_id, snapshots = batch_id, snapshots | dict(
                    list_buckets(path)
                )
        delta_paths = [
            path
            for batch_id, path in list_paths_by_id("batch").items()
            if batch_id > last_snapshot_id
        ]
        return list(snapshots.items()), [
            part for path in delta_paths for part in list_buckets(path)
        ]

    def _fold(self, path: str) -> None:
        if not folders.is_complete(self.spark, path):
            _, deltas = self._parts()
            compacted_df = self._buckets.assign(
                self._current(self._stored(dict(deltas)))
            )
            compacted_df.orderBy(BUCKET_COL, *self._order).write.parquet(
                path, "append", BUCKET_COL
            )
            folders.mark_complete(self.spark, path)
