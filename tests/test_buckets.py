"""Tests that updating one series reads and rewrites only that series' bucket."""

import shutil
from contextlib import contextmanager

import pytest

from chequered.cli import main
from chequered.ingest.cleaning import clean_results
from chequered.sources.buckets import BucketLayout
from chequered.streaming.feed_jobs import RaceQualiPairsJob
from chequered.streaming.result_jobs import DriverForm
from chequered.streaming.upsert_table import UpsertTable
from tests.builders import build_full_race, table, values
from tests.files import snapshot

SERIES_IDS = range(1, 13)
HISTORY = [
    {"series_id": s, "round_no": r, "driver": "A"} for s in SERIES_IDS for r in (1, 3)
]


@pytest.fixture
def other_buckets_broken(spark, tmp_path):
    """Return a context manager that temporarily corrupts all but the first series' bucket.

    On exit, it asserts that no data files were added to or removed from the corrupted buckets.
    """
    (target_bucket,) = BucketLayout(spark, str(tmp_path)).touched_by(
        table(spark, "results_history", [{}])
    )

    def list_other_bucket_files():
        files = tmp_path.glob("**/bucket=*/*.parquet")
        return {path for path in files if path.parent.name != f"bucket={target_bucket}"}

    @contextmanager
    def corrupt_other_buckets():
        original_contents = {
            path: path.read_bytes() for path in list_other_bucket_files()
        }
        assert original_contents
        for path, content in original_contents.items():
            # Write invalid Parquet bytes so that any job that opens the file fails.
            path.write_bytes(b"?" * len(content))
        yield
        assert list_other_bucket_files() == set(original_contents)
        for path, content in original_contents.items():
            path.write_bytes(content)

    return corrupt_other_buckets


def test_late_dnf_in_form_stream_touches_only_its_bucket(
    spark, tmp_path, other_buckets_broken
):
    job = DriverForm(spark, str(tmp_path))
    job.store(table(spark, "results_history", HISTORY), 0)
    late_row = {"row_id": 99, "round_no": 2, "driver": "A", "dnf": 1}
    with other_buckets_broken():
        job.store(table(spark, "results_history", [late_row]), 1)
    assert values(job.result(), "streak") == [1] + [2] * 11


def test_upsert_compaction_touches_only_updated_bucket(
    spark, tmp_path, other_buckets_broken
):
    upsert_table = UpsertTable(
        spark, str(tmp_path), ["series_id", "round_no"], fold_every=1
    )
    upsert_table.upsert(table(spark, "results_history", HISTORY), 0)
    with other_buckets_broken():
        upsert_table.upsert(table(spark, "results_history", [{"driver": "B"}]), 1)
        upsert_table.upsert(table(spark, "results_history"), 2)
    assert values(upsert_table.read(), "driver") == ["A"] * 23 + ["B"]


def test_pairs_are_stored_in_table_instead_of_state_store(spark, tmp_path):
    input_dfs = [
        table(spark, name, build_full_race(1))
        for name in ("race_results", "quali_results")
    ]
    assert (
        RaceQualiPairsJob(spark, str(tmp_path))
        .backfill(*input_dfs, deliveries=2)
        .count()
        == 1
    )
    assert not any("state" in path.parts for path in snapshot(tmp_path / "checkpoint"))
