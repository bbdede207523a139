"""Streaming jobs over processed results: standings, form, projections and predictions."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chequered.features import running_form
from chequered.features.definitions import FEATURE_TYPES
from chequered.keys import DRIVER_KEY, ENTRY_KEY, RACE_KEY, SEASON_KEY, SERIES_KEY
from chequered.model.boosting import FinishModel
from chequered.operators.dedup import keep_last
from chequered.operators.ranking import rank_standings
from chequered.projection.championship import Championship
from chequered.projection.tables import OUTCOME, expected_driver_table
from chequered.projection.updates import apply_new_results
from chequered.sources.schemas import MANUAL_RESULTS, RESULTS_HISTORY, to_ddl
from chequered.sources.scratch import pin
from chequered.sources.tables import create_small_df
from chequered.streaming import tallies
from chequered.streaming.job import StreamJob, project_schema


class LiveStandingsJob(StreamJob):
    """Maintains driver standings per season. A higher `row_id` supersedes a driver's race result.

    Each batch looks up only its own entry keys, retracts superseded results and adds the new ones.
    Totals are stored as race counts per points value. Unlike floating-point sums, counts can be
    retracted exactly, so totals do not depend on arrival order.
    """

    schemas = [
        project_schema(
            RESULTS_HISTORY, "row_id", *ENTRY_KEY, "finish_position", "points"
        )
    ]

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._results = self.table("results", ENTRY_KEY, ordinal="row_id")
        self._standings = self.table("standings", [*SEASON_KEY, "driver"])

    def writer(self, results: DataFrame) -> DataStreamWriter:
        return results.filter(F.isnotnull("driver")).writeStream.foreachBatch(
            self.store
        )

    def store(self, results: DataFrame, batch_id: int) -> None:
        # Read the state from before this batch so that a replay does not double-count.
        incoming = self._results.upsert(results, batch_id)
        existing = pin(self._results.read_groups(incoming, ENTRY_KEY, before=batch_id))
        latest = keep_last(existing.unionByName(incoming), ENTRY_KEY, "row_id")
        deltas = tallies.results_to_deltas(latest).union(
            tallies.results_to_deltas(existing, sign=-1)
        )
        if batch_id > 0:
            prev_standings = self._standings.read_groups(
                incoming, SEASON_KEY, before=batch_id
            )
            deltas = deltas.union(tallies.extract_tallies(prev_standings))
        standings = rank_standings(
            pin(tallies.aggregate_totals(deltas)),
            SEASON_KEY,
            "points",
            ["driver"],
            "standing",
        )
        self._standings.upsert(standings, batch_id)

    def result(self) -> DataFrame:
        return self._standings.read().drop("tally")


class DriverForm(StreamJob):
    """Maintains each driver's latest form and streak.

    Each batch is merged into a small per-driver state. Entries are also stored, but are reread
    only when a late-arriving DNF falls in the middle of a streak.
    """

    schemas = [
        project_schema(
            RESULTS_HISTORY, "row_id", *ENTRY_KEY, "finish_position", "points", "dnf"
        )
    ]

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._entries = self.table("entries", [*ENTRY_KEY, "row_id"])
        self._form = self.table("form", DRIVER_KEY)

    def writer(self, results: DataFrame) -> DataStreamWriter:
        return results.filter(F.isnotnull("driver")).writeStream.foreachBatch(
            self.store
        )

    def store(self, results: DataFrame, batch_id: int) -> None:
        self._entries.upsert(results, batch_id)
        # Read the state from before this batch so that a replay does not double-count.
        state = (
            self._form.read_groups(results, DRIVER_KEY, before=batch_id)
            if batch_id > 0
            else create_small_df(self.spark, [], running_form.STATE_SCHEMA)
        )
        updated_state = pin(running_form.update_form_state(state, results))
        read_entries = partial(self._entries.read_groups, group=DRIVER_KEY)
        with_streaks = running_form.recompute_null_streaks(updated_state, read_entries)
        self._form.upsert(running_form.add_form_columns(with_streaks), batch_id)

    def result(self) -> DataFrame:
        return self._form.read().select(*running_form.FORM_COLUMNS)


class ProjectionUpdatesJob(StreamJob):
    """Recomputes the projected final standings for each series that receives new results."""

    schemas = [
        project_schema(
            MANUAL_RESULTS, "entry_id", *ENTRY_KEY, "full_name", "team", "points"
        )
    ]

    def __init__(self, baseline: Championship, output: str) -> None:
        super().__init__(baseline.spark, output)
        self._opening = baseline
        self._entries = self.table("entries", ENTRY_KEY, ordinal="entry_id")
        self._projection = self.table("projection", DRIVER_KEY)

    def writer(self, manual_results: DataFrame) -> DataStreamWriter:
        return manual_results.writeStream.foreachBatch(self.store)

    def store(self, manual_results: DataFrame, batch_id: int) -> None:
        baseline = self._opening
        incoming = self._entries.upsert(
            manual_results.join(baseline.events, RACE_KEY, "left_semi"), batch_id
        )
        # The first batch projects every series, including those with no new results.
        if batch_id > 0:
            baseline = replace(
                baseline,
                drivers=baseline.drivers.join(incoming, SERIES_KEY, "left_semi"),
            )
        updated = apply_new_results(
            baseline, self._entries.read_groups(incoming, SERIES_KEY)
        )
        projection = expected_driver_table(
            replace(updated, drivers=pin(updated.drivers))
        )
        self._projection.upsert(
            projection.select(*DRIVER_KEY, "team", *OUTCOME), batch_id
        )

    def result(self) -> DataFrame:
        return self._projection.read()


class ScoreEntries(StreamJob):
    """Predicts finishing positions with a saved model as feature rows arrive."""

    _PREDICTIONS = {
        **project_schema(RESULTS_HISTORY, "row_id", *ENTRY_KEY),
        "prediction": "DOUBLE",
    }
    _COPIED = ("row_id", *ENTRY_KEY, "team", "grid_position", "quali_position")
    schemas = [{**project_schema(RESULTS_HISTORY, *_COPIED), **FEATURE_TYPES}]

    def __init__(self, spark: SparkSession, model_dir: str, output: str) -> None:
        super().__init__(spark, output)
        self._model = FinishModel.load(spark, model_dir)
        self._path = f"{output}/predictions"

    def writer(self, features: DataFrame) -> DataStreamWriter:
        predictions = self._model.score(features).select(*self._PREDICTIONS)
        return predictions.writeStream.format("parquet").option("path", self._path)

    def result(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(self._PREDICTIONS)).parquet(self._path)
