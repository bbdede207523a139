"""A file-based registry that stores model versions and tracks which one is current.

    <folder>/version=<n>                         model artifacts, immutable once complete
    <folder>/comparisons/version=<n>             comparison of version n with the then-current one
    <folder>/comparisons/version=<n>/_current=   the current version after that comparison

A candidate (`on_trial`) version is promoted only through such a comparison, so a retraining run
that fails partway does not affect scoring jobs.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chequered.errors import InputError, opening
from chequered.sources import folders
from chequered.sources.versions import new_version

_ON_TRIAL = "_ON_TRIAL"


@dataclass(frozen=True)
class ModelRegistry:
    spark: SparkSession
    folder: str

    @contextmanager
    def add(self, on_trial: bool = False) -> Iterator[tuple[int, str]]:
        """Yield the number and path of a new version, committed only if the block succeeds."""
        with new_version(self.spark, self.folder) as path:
            yield int(path.rpartition("=")[2]), path
            if on_trial:
                folders.write_marker(self.spark, f"{path}/{_ON_TRIAL}")

    def current(self) -> int | None:
        """Return the version to use for scoring, or None if there is none yet."""
        for version in reversed(self._numbers()):
            path = self.path(version)
            comparison_path = self._comparison_path(version)
            if folders.is_complete(self.spark, comparison_path):
                return folders.list_int_partition_values(
                    self.spark, comparison_path, "_current"
                )[0]
            is_candidate = folders.exists(self.spark, f"{path}/{_ON_TRIAL}")
            if folders.is_complete(self.spark, path) and not is_candidate:
                return version
        return None

    def path(self, version: int | None = None) -> str:
        """Return the path of `version`, defaulting to the current version.

        `folder` may also point directly at a single version.
        """
        if version := version or self.current():
            return f"{self.folder}/version={version}"
        if self._numbers():
            raise InputError(f"{self.folder} has no complete version that is current")
        return self.folder

    def decide(
        self, candidate_version: int, comparison_df: DataFrame, winning_version: int
    ) -> None:
        """Atomically record a candidate's comparison and make `winning_version` current."""
        path = self._comparison_path(candidate_version)
        comparison_df.write.parquet(f"{path}/table")
        folders.write_marker(self.spark, f"{path}/_current={winning_version}")
        folders.mark_complete(self.spark, path)

    def comparison(self, version: int) -> DataFrame:
        """Read the comparison recorded when `version` was evaluated for promotion."""
        path = f"{self._comparison_path(version)}/table"
        with opening(path):
            return self.spark.read.parquet(path)

    def _numbers(self) -> list[int]:
        return folders.list_int_partition_values(self.spark, self.folder, "version")

    def _comparison_path(self, version: int) -> str:
        return f"{self.folder}/comparisons/version={version}"
