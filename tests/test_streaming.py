from datetime import date
from pathlib import Path

import numpy as np
import pytest

from chequered.features.loading import feature_rows, read_results
from chequered.ingest.cleaning_sql import CLEAN_RESULTS
from chequered.ingest.feed import Feed
from chequered.keys import RACE_KEY
from chequered.model.boosting import FinishModel
from chequered.model.encoding import TrainingMatrix
from chequered.model.trees import Settings
from chequered.session import TASK_ROWS_KEY
from chequered.sources.scratch import pin
from chequered.sources.tables import create_small_df
from chequered.streaming import feed_jobs, queries, result_jobs, sql
from chequered.streaming.upsert_table import UpsertTable
from tests.builders import build_feed, build_full_race, records, table, values
from tests.compare import assert_matches_sql, assert_same_rows, parametrize_queries
from tests.plans import get_physical_plan


@parametrize_queries(
    {
        queries.stream_clean_results: CLEAN_RESULTS,
        queries.stream_race_health: sql.RACE_HEALTH,
        queries.stream_race_quali_join: sql.RACE_QUALI_PAIRS,
        queries.stream_daily_arrivals: sql.DAILY_ARRIVALS,
        queries.stream_live_standings: sql.LIVE_STANDINGS,
        queries.stream_driver_form: sql.CURRENT_FORM,
        queries.stream_projection_updates: sql.UPDATED_PROJECTION,
    }
)
def test_streaming_output_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that appends a file to a table's landing directory and returns the directory."""

    def append_file(table_name, rows):
        landing_dir = str(tmp_path / table_name)
        table(spark, table_name, rows).coalesce(1).write.parquet(landing_dir, "append")
        return landing_dir

    return append_file


def test_late_rows_clear_short_field_flag(spark, land, tmp_path):
    race_rows = [
        row | {"src_ordinal": ordinal} for ordinal, row in enumerate(build_full_race())
    ]
    job = feed_jobs.RaceHealthJob(build_feed(spark, race_rows), str(tmp_path / "job"))
    job.start(land("race_results", race_rows[:10])).awaitTermination()
    assert values(job.result(), "field_size short_field") == [(10, True)]
    job.start(land("race_results", race_rows[5:])).awaitTermination()
    assert values(job.result(), "field_size short_field") == [(19, False)]


def test_batch_race_filter_is_pushed_down_to_static_tables(spark, data_dir, with_conf):
    feed = Feed.read(spark, data_dir)
    race_key_df = pin(feed.qualifying.select(*RACE_KEY).sort(*RACE_KEY).limit(1))
    filtered_df = feed.of_races(race_key_df).qualifying
    assert (
        filtered_df.count() == feed.qualifying.join(race_key_df, RACE_KEY).count() > 0
    )
    with with_conf({"spark.sql.maxMetadataStringLength": 2000}):
        plan = get_physical_plan(filtered_df)
    assert all(f"LessThanOrEqual({key}," in plan for key in RACE_KEY)
    assert feed.of_races(race_key_df.limit(0)).qualifying.isEmpty()


def test_late_qualifying_updates_stored_race_row(spark, land, tmp_path):
    job = feed_jobs.RaceQualiPairsJob(spark, str(tmp_path / "job"))
    races_dir = land("race_results", [{"abbreviation": "AAA"}])
    job.start(
        races_dir, land("quali_results", [{"abbreviation": "BBB"}])
    ).awaitTermination()
    assert values(job.result(), "driver quali_ordinal quali_position") == [
        ("AAA", None, 20)
    ]
    late_rows = [{"src_ordinal": 7, "abbreviation": "AAA", "quali_position": "3"}]
    job.start(races_dir, land("quali_results", late_rows)).awaitTermination()
    assert values(job.result(), "driver quali_ordinal quali_position") == [
        ("AAA", 7, 3)
    ]


def test_replaying_uncommitted_batch_is_idempotent(spark, land, tmp_path):
    class FailAfterWriteJob(result_jobs.DriverForm):
        def store(self, results, batch_id):
            super().store(results, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped for the test")

    columns = "row_id round_no driver dnf"
    land("results_history", records(columns, (1, 1, "A", 0), (3, 3, "A", 0)))
    landing_dir = land(
        "results_history", records(columns, (2, 2, "A", 1), (4, 4, "A", 0))
    )
    output_dir = str(tmp_path / "job")
    with pytest.raises(Exception, match="stopped for the test"):
        FailAfterWriteJob(spark, output_dir).start(
            landing_dir, max_files=1
        ).awaitTermination()

    job = result_jobs.DriverForm(spark, output_dir)
    job.start(landing_dir).awaitTermination()
    assert values(job.result(), "entries last_round streak") == [(4, 4, 2)]


@pytest.fixture
def reads(monkeypatch, with_conf):
    """Record the row count and physical plan of each table's latest `read_groups` call."""
    reads_by_table = {}
    read_groups = UpsertTable.read_groups

    def spy_read_groups(upsert_table, *args, **kwargs):
        df = read_groups(upsert_table, *args, **kwargs)
        reads_by_table[Path(upsert_table.folder).name] = df.count(), get_physical_plan(
            df
        )
        return df

    monkeypatch.setattr(UpsertTable, "read_groups", spy_read_groups)
    with with_conf({"spark.sql.maxMetadataStringLength": 2000}):
        yield reads_by_table


def test_correction_reads_only_affected_entry_and_retracts_old_values_exactly(
    spark, tmp_path, reads
):
    columns = "row_id round_no driver finish_position points"
    season_rows = [
        (2 * n + k, n, "AB"[k], k + 1, 0.1) for n in range(1, 200) for k in (0, 1)
    ]
    season_rows[0] = (2, 1, "A", 1, float("inf"))
    job = result_jobs.LiveStandingsJob(spark, str(tmp_path))
    job.store(table(spark, "results_history", records(columns, *season_rows)), 0)
    late_rows = records(columns, (900, 1, "A", 3, None), (1, 1, "A", 1, 50.0))
    for _ in range(2):
        job.store(table(spark, "results_history", late_rows), 1)
    assert {name: count for name, (count, _) in reads.items()} == {
        "results": 1,
        "standings": 2,
    }
    assert "LessThanOrEqual(round_no,1)" in reads["results"][1]
    assert values(job.result(), "driver races points wins standing") == [
        ("A", 199, 198 * 0.1, 198, 2),
        ("B", 199, 199 * 0.1, 0, 1),
    ]


def test_late_row_reads_only_affected_race_and_day(spark, tmp_path, reads, monkeypatch):
    def build_batch(*rows):
        schema = {"landed_on": "DATE", "src_ordinal": "BIGINT", "series_id": "BIGINT"}
        rows = [
            (date(2023, 6, 20), ordinal, 1, 2023, round_no)
            for ordinal, round_no in rows
        ]
        return create_small_df(
            spark, rows, schema | {"season": "INT", "round_no": "INT"}
        )

    schedule_counts = []
    original = feed_jobs.daily_arrivals
    monkeypatch.setattr(
        feed_jobs,
        "daily_arrivals",
        lambda df, events: schedule_counts.append(events.count())
        or original(df, events),
    )
    schedule = [{"round_no": n, "event_date": date(2023, 6, n)} for n in range(1, 21)]
    job = feed_jobs.DailyArrivalsJob(
        table(spark, "event_schedule", schedule), str(tmp_path)
    )
    job.store(build_batch(*[(n, 11 + n % 10) for n in range(100)]), 0)
    for _ in range(2):
        job.store(build_batch((0, 11), (100, 11), (100, 11)), 1)
    assert [reads[name][0] for name in ("landed", "races", "days")] == [1, 1, 1]
    assert schedule_counts == [10, 1, 1]
    assert values(job.result(), "n_rows races late_rows max_delay_days") == [
        (101, 10, 21, 9)
    ]


def test_upsert_table_compaction_preserves_rows_and_reads_skip_old_batches(
    spark, tmp_path
):
    upsert_table = UpsertTable(spark, str(tmp_path), ["key"], fold_every=2)
    batches = [[(1, "a"), (2, "a")], [(2, "b"), (3, "b")], [(3, "c")]]
    for batch_id in (0, 1, 1, 2):
        batch_df = create_small_df(
            spark, batches[batch_id], {"key": "INT", "value": "STRING"}
        )
        upsert_table.upsert(batch_df, batch_id)
    assert values(upsert_table.read(), "key value") == [(1, "a"), (2, "b"), (3, "c")]
    scanned_dirs = {path.split("/")[-3] for path in upsert_table.read().inputFiles()}
    assert scanned_dirs == {"_layout", "snapshot=1", "batch=2"}


def test_streaming_predictions_match_batch_predictions(spark, data_dir, tmp_path):
    features_df = pin(feature_rows(spark, data_dir))
    model = FinishModel.fit(TrainingMatrix.build(features_df), Settings(trees=2))
    model.save(spark, str(tmp_path / "model"))
    job = result_jobs.ScoreEntries(
        spark, str(tmp_path / "model"), str(tmp_path / "job")
    )
    streamed_df = job.backfill(features_df, deliveries=2)
    assert_same_rows(streamed_df, model.score(features_df).select(*streamed_df.columns))


def test_holdout_rows_are_scored_once_and_beat_mean_baseline(spark, data_dir):
    scored_pdf = (
        queries.stream_score_entries(spark, data_dir).toPandas().set_index("row_id")
    )
    history_pdf = read_results(spark, data_dir).toPandas().set_index("row_id")
    y_holdout = history_pdf.finish_position[history_pdf.season > 2023]
    assert sorted(scored_pdf.index) == sorted(y_holdout.index)
    assert np.isfinite(scored_pdf.prediction).all()
    train_mean = history_pdf.finish_position[history_pdf.season <= 2023].mean()
    assert (y_holdout - scored_pdf.prediction).abs().mean() < (
        y_holdout - train_mean
    ).abs().mean()


def test_clean_batch_skips_semi_join_for_large_batches(spark, with_conf):
    entries = records(
        "round_no abbreviation quali_position", *[(n, "A", f"{n}") for n in range(4)]
    )
    feed = build_feed(spark, entries, entries)
    for rows_per_task, expect_semi_join in ((3, True), (2, False)):
        with with_conf({TASK_ROWS_KEY: rows_per_task}):
            cleaned_df = feed_jobs._clean_batch(feed, feed.races.where("round_no != 2"))
        assert ("LeftSemi" in get_physical_plan(cleaned_df)) == expect_semi_join
        assert values(cleaned_df, "round_no quali_position") == [(0, 0), (1, 1), (3, 3)]
