"""Atomic output replacement using numbered `version=<n>` directories.

An in-place overwrite deletes first, so a failed job leaves nothing to read. Instead, each version
is written alongside the previous one and becomes current once marked complete. Data from earlier
runs is never deleted; retention is up to the directory's owner. Only one run may write at a time.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.errors import InputError
from chequered.sources import folders
from chequered.sources.buckets import BUCKET_COL, BucketLayout
from chequered.sources.schemas import Schema
from chequered.sources.tables import read_partitions, write_partitioned

_REPLACES = "_REPLACES"


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path of a new version and commit it if the block exits without an error."""
    next_version = (
        max(folders.list_int_partition_values(spark, folder, "version"), default=0) + 1
    )
    path = f"{folder}/version={next_version}"
    yield path
    folders.mark_complete(spark, path)


def iter_committed_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Iterate over the paths of committed versions, latest first."""
    versions = reversed(folders.list_int_partition_values(spark, folder, "version"))
    paths = (f"{folder}/version={version}" for version in versions)
    return (path for path in paths if folders.is_complete(spark, path))


def current(spark: SparkSession, path: str) -> str:
    """Return the path of the latest committed version, or `path` itself if it is unversioned."""
    if not folders.list_int_partition_values(spark, path, "version"):
        return path
    if latest_path := next(iter_committed_versions(spark, path), None):
        return latest_path
    raise InputError(f"{path} has no complete version")


class PartitionedTable:
    """A versioned table with Hive-style partitions on the `by` columns.

    Each version stores only the rows it adds, plus markers for the partitions it overwrites.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: Schema, by: Sequence[str]
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._by = by
        self._own_versions: list[str] = []

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to `partitions` returned by `folders_of`."""
        return read_partitions(
            self._spark, self._folder, self.paths_in_use(partitions), self._schema
        )

    def paths_in_use(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the partition paths that hold the current rows."""
        paths, replaced = [], set()
        for version in iter_committed_versions(self._spark, self._folder):
            for partition in folders.list_partition_paths(
                self._spark, version, self._by
            ):
                if partition not in replaced and (
                    partitions is None or partition in partitions
                ):
                    paths.append(f"{version}/{partition}")
                    if folders.exists(self._spark, f"{paths[-1]}/{_REPLACES}"):
                        replaced.add(partition)
        return paths

    def superseded_paths(self) -> list[str]:
        """Return the partition paths replaced by later versions, which the owner may delete."""
        active_paths = set(self.paths_in_use())
        return [
            path
            for version in iter_committed_versions(self._spark, self._folder)
            for partition in folders.list_partition_paths(
                self._spark, version, self._by
            )
            if (path := f"{version}/{partition}") not in active_paths
        ]

    def folders_of(self, df: DataFrame) -> set[str]:
        """Return the relative partition paths for the rows in `df`."""
        pattern = "/".join(f"{column}=%s" for column in self._by)
        partitions_df = (
            df.select(*self._by).distinct().select(F.format_string(pattern, *self._by))
        )
        return {partition for (partition,) in partitions_df.collect()}

    def write(self, df: DataFrame, overwrite_partitions: Collection[str] = ()) -> None:
        """Atomically append `df` and drop the existing rows in `overwrite_partitions`.

        Superseded files are deleted only if this instance wrote them.
        """
        with new_version(self._spark, self._folder) as version:
            write_partitioned(df.select(*self._schema), version, self._by)
            for partition in overwrite_partitions:
                folders.write_marker(self._spark, f"{version}/{partition}/{_REPLACES}")
        for own_version, partition in product(self._own_versions, overwrite_partitions):
            folders.remove(self._spark, f"{own_version}/{partition}")
        self._own_versions.append(version)


class SeriesBucketedTable(PartitionedTable):
    """A `PartitionedTable` whose partitions are further hash-bucketed by series."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: Schema, by: Sequence[str]
    ) -> None:
        super().__init__(
            spark, folder, {**schema, BUCKET_COL: "INT"}, [*by, BUCKET_COL]
        )
        self._buckets = BucketLayout(spark, folder)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return super().read(partitions).drop(BUCKET_COL)

    def folders_of(self, df: DataFrame) -> set[str]:
        return super().folders_of(self._buckets.assign(df))

    def write(self, df: DataFrame, overwrite_partitions: Collection[str] = ()) -> None:
        self._buckets.record()
        super().write(self._buckets.assign(df), overwrite_partitions)
