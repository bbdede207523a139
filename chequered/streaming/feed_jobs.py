"""Streaming jobs over the raw race and qualifying feeds."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chequered.functions.numbers import text_to_int
from chequered.functions.times import utc_date
from chequered.ingest.cleaning import (
    DEFAULT_RULES,
    clean_with_ordinal,
    filter_rows_with_driver,
    add_driver_column,
)
from chequered.ingest.feed import Feed
from chequered.ingest.feed_audit import daily_arrivals
from chequered.keys import ENTRY_KEY, RACE_KEY
from chequered.operators.dedup import keep_first
from chequered.operators.joins import semi_join_with_pruning
from chequered.quality.seasons import race_health
from chequered.session import run_concurrently, task_rows
from chequered.sources.schemas import MASTER, QUALI_RESULTS, RACE_RESULTS
from chequered.sources.scratch import pin
from chequered.streaming.job import StreamJob, project_schema


class CleanResultsJob(StreamJob):
    """Upserts cleaned results, keeping the earliest fetch per entry even if it arrives late."""

    schemas = [RACE_RESULTS]

    def __init__(self, feed: Feed, output: str) -> None:
        super().__init__(feed.spark, output)
        self._feed = feed
        self._results = self.table(
            "results", ENTRY_KEY, keep=keep_first, ordinal="src_ordinal"
        )

    def writer(self, races: DataFrame) -> DataStreamWriter:
        return races.writeStream.foreachBatch(self.store)

    def store(self, races: DataFrame, batch_id: int) -> None:
        self._results.upsert(_clean_batch(self._feed, races), batch_id)

    def result(self) -> DataFrame:
        return self._results.read().select(*MASTER)


class RaceHealthJob(StreamJob):
    """Flags races with too few entries or a high DNF rate. Late-arriving rows can clear a flag."""

    schemas = [RACE_RESULTS]

    def __init__(self, feed: Feed, output: str) -> None:
        super().__init__(feed.spark, output)
        self._feed = feed.without_qualifying()
        self._finishes = self.table(
            "finishes", ENTRY_KEY, keep=keep_first, ordinal="src_ordinal"
        )
        self._flags = self.table("flags", RACE_KEY)

    def writer(self, races: DataFrame) -> DataStreamWriter:
        return races.writeStream.foreachBatch(self.store)

    def store(self, races: DataFrame, batch_id: int) -> None:
        cleaned = _clean_batch(self._feed, races)
        finishes = cleaned.select(*ENTRY_KEY, "src_ordinal", "finish_position", "dnf")
        upserted = self._finishes.upsert(finishes, batch_id)
        self._flags.upsert(
            race_health(self._finishes.read_groups(upserted, RACE_KEY)), batch_id
        )

    def result(self) -> DataFrame:
        return self._flags.read()


class RaceQualiPairsJob(StreamJob):
    """Joins each race result to its qualifying result, regardless of arrival order.

    A stream-stream outer join requires a watermark and cannot update emitted rows. Instead, each
    micro-batch is merged with the stored rows for its entry keys, so the query is stateless.
    """

    _COMMON = ("src_ordinal", *RACE_KEY, "abbreviation", "fetched_at")
    schemas = [
        project_schema(RACE_RESULTS, *_COMMON),
        project_schema(QUALI_RESULTS, *_COMMON, "quali_position"),
    ]

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._pairs = self.table("pairs", ENTRY_KEY)

    def writer(self, races: DataFrame, qualifying: DataFrame) -> DataStreamWriter:
        fetch_cols = ("src_ordinal", "fetched_at")
        position = text_to_int("quali_position").alias("place")
        race_side = add_driver_column(races).select(
            *ENTRY_KEY, F.struct(*fetch_cols).alias("race")
        )
        quali_side = filter_rows_with_driver(qualifying).select(
            *ENTRY_KEY, F.struct(*fetch_cols, position).alias("quali")
        )
        entries = race_side.unionByName(quali_side, allowMissingColumns=True)
        return entries.writeStream.foreachBatch(self.store)

    def store(self, entries: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            entries = entries.unionByName(
                self._pairs.read_groups(entries, ENTRY_KEY, before=batch_id)
            )
        earliest_per_side = [F.min(side).alias(side) for side in ("race", "quali")]
        self._pairs.upsert(
            entries.groupBy(*ENTRY_KEY).agg(*earliest_per_side), batch_id
        )

    def result(self) -> DataFrame:
        pairs = self._pairs.read().filter(F.isnotnull("race"))
        return pairs.selectExpr(
            *ENTRY_KEY,
            "race.src_ordinal AS race_ordinal",
            "quali.src_ordinal AS quali_ordinal",
            f"coalesce(quali.place, {DEFAULT_RULES.unknown_start_place}) AS quali_position",
            "coalesce(quali.fetched_at > race.fetched_at, false) AS quali_landed_later",
        )


class DailyArrivalsJob(StreamJob):
    """Tracks race row counts and arrival delays per UTC day.

    Duplicates can arrive arbitrarily late, so seen ordinals and each day's races are stored in
    tables rather than in streaming state. Each micro-batch looks up only its own keys, joins the
    new rows to the matching schedule rows, and adds their counts to the daily totals.
    """

    _COUNTS = ("n_rows", "races", "undated_rows", "late_rows")
    schemas = [project_schema(RACE_RESULTS, "src_ordinal", *RACE_KEY, "fetched_at")]

    def __init__(self, schedule: DataFrame, output: str) -> None:
        super().__init__(schedule.sparkSession, output)
        self._schedule = schedule
        self._landed = self.table(
            "landed", ["landed_on", "src_ordinal"], ranged_by="landed_on"
        )
        self._races = self.table(
            "races", ["landed_on", *RACE_KEY], ranged_by="landed_on"
        )
        self._days = self.table("days", ["landed_on"])

    def writer(self, races: DataFrame) -> DataStreamWriter:
        arrivals = races.select(
            utc_date("fetched_at").alias("landed_on"), "src_ordinal", *RACE_KEY
        )
        return arrivals.writeStream.foreachBatch(self.store)

    def store(self, arrivals: DataFrame, batch_id: int) -> None:
        new_rows, new_races = run_concurrently(
            self.spark,
            lambda: self._landed.insert_new(arrivals, batch_id),
            lambda: self._races.insert_new(arrivals.drop("src_ordinal"), batch_id),
        )
        schedule = semi_join_with_pruning(self._schedule, new_rows, RACE_KEY)
        race_counts = new_races.groupBy("landed_on").agg(F.count("*").alias("races"))
        totals = daily_arrivals(new_rows, schedule).withColumn("races", F.expr("0L"))
        totals = totals.unionByName(race_counts, allowMissingColumns=True)
        if batch_id > 0:
            totals = totals.unionByName(
                self._days.read_groups(new_rows, ["landed_on"], batch_id)
            )
        counts = [F.sum(name).alias(name) for name in self._COUNTS]
        max_delay = F.max("max_delay_days").alias("max_delay_days")
        self._days.upsert(totals.groupBy("landed_on").agg(*counts, max_delay), batch_id)

    def result(self) -> DataFrame:
        return self._days.read()


def _clean_batch(feed: Feed, races: DataFrame) -> DataFrame:
    """Clean a micro-batch of race rows, pruning the static tables to the batch's races.

    With many race keys, an exact filter would cause the very shuffle that pruning is meant to
    avoid. Large batches skip the exact filter, since cleaning ignores unrelated races anyway.
    """
    race_keys = pin(races.select(*RACE_KEY).distinct())
    prune_feed = (
        feed.of_races
        if race_keys.count() <= task_rows(feed.spark)
        else feed.around_races
    )
    return clean_with_ordinal(replace(prune_feed(race_keys), races=races))
