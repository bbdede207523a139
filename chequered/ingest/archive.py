"""Season-by-season ingestion that can resume after an interruption at any point."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.ingest.cleaning import clean_results
from chequered.ingest.feed import Feed
from chequered.keys import SEASON_KEY
from chequered.operators.seasons import list_seasons
from chequered.sources import folders
from chequered.sources.schemas import MASTER
from chequered.sources.tables import read_partitions

log = logging.getLogger(__name__)


class SeasonArchive:
    """An archive of cleaned results, partitioned as `saved_by_run=<n>/season=<year>`.

    A season is committed only once its folder is marked complete. Each run writes to its own
    partition, so partial output from an interrupted run is left in place and never read.
    """

    _SCHEMA = {**MASTER, "saved_by_run": "INT"}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def ingest(self, feed: Feed) -> list[int]:
        """Save the scheduled seasons not yet committed, oldest first, and return their years."""
        pending = sorted(list_seasons(feed.schedule) - self.complete_seasons().keys())
        for folder in self.incomplete_folders():
            log.warning("setting aside the incomplete folder %s", folder)

        run_id = max(self._runs(), default=0) + 1
        for season in pending:
            folder = self._season_folder(run_id, season)
            clean_results(feed.within(season, season)).drop("season").write.parquet(
                folder
            )
            self.commit(season, folder)
        return pending

    def commit(self, season: int, folder: str) -> None:
        """Mark a fully written season as complete."""
        folders.mark_complete(self._spark, folder)
        log.info("saved season %d", season)

    def complete_seasons(self) -> dict[int, str]:
        """Return a mapping from each committed season to its folder."""
        return {season: path for season, path, complete in self._begun() if complete}

    def incomplete_folders(self) -> list[str]:
        return [path for _, path, complete in self._begun() if not complete]

    def read(self) -> DataFrame:
        paths = list(self.complete_seasons().values())
        return read_partitions(self._spark, self._folder, paths, self._SCHEMA)

    def contents(self) -> DataFrame:
        """Return record, race and DNF counts and the run ID for each stored series and season."""
        return (
            self.read()
            .groupBy(*SEASON_KEY)
            .agg(
                F.count("*").alias("records"),
                F.count_distinct("round_no").alias("races"),
                F.count_if(F.col("dnf") == 1).alias("dnf_rows"),
                F.max("saved_by_run").alias("saved_by_run"),
            )
        )

    def _runs(self) -> list[int]:
        return folders.list_int_partition_values(
            self._spark, self._folder, "saved_by_run"
        )

    def _season_folder(self, run_id: int, season: int) -> str:
        return f"{self._folder}/saved_by_run={run_id}/season={season}"

    def _begun(self) -> Iterator[tuple[int, str, bool]]:
        for run_id in self._runs():
            run_folder = f"{self._folder}/saved_by_run={run_id}"
            for season in folders.list_int_partition_values(
                self._spark, run_folder, "season"
            ):
                path = self._season_folder(run_id, season)
                yield season, path, folders.is_complete(self._spark, path)
