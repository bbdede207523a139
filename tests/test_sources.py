from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import Phase, settings

from chequered.errors import InputError
from chequered.ingest.feed import Feed
from chequered.sources.scratch import (
    get_scratch_dir,
    stage,
    successive_states,
    workspace,
)
from chequered.sources.sessions import append_sessions, read_sessions
from chequered.sources.tables import read_validated_parquet, create_small_df
from chequered.sources.versions import PartitionedTable, current, new_version
from tests.builders import table, values
from tests.compare import assert_same_rows
from tests.files import snapshot

NOTES_SCHEMA = {"note": "STRING", "id": "INT", "last": "STRING"}
NO_SHRINKING = [Phase.explicit, Phase.generate]


def test_unreadable_parquet_raises_input_error(spark, tmp_path):
    # Simulate a corrupt Parquet file by writing plain text.
    (tmp_path / "broken.parquet").write_text("this is not a table")
    with pytest.raises(InputError, match="missing or unreadable"):
        read_validated_parquet(spark, str(tmp_path / "broken.parquet"), [])


def test_feed_round_trips_through_landing_directory(spark, data_dir, tmp_path):
    feed = Feed.read(spark, data_dir)
    append_sessions(feed.races, feed.qualifying, str(tmp_path))
    reloaded_feed = Feed.read(spark, data_dir, landing=str(tmp_path))
    assert_same_rows(reloaded_feed.races, feed.races)
    assert_same_rows(reloaded_feed.qualifying, feed.qualifying)


def test_season_range_prunes_partitions(spark, tmp_path):
    races_df = table(spark, "race_results", [{"season": 2020}, {"season": 2021}])
    append_sessions(races_df, table(spark, "quali_results"), str(tmp_path))
    # Add a corrupt file so the job fails if it scans the excluded partition.
    (tmp_path / "season=2020/session=R/broken.json").write_text("{not json")
    sessions_df = read_sessions(spark, str(tmp_path), first=2021)
    assert values(sessions_df, "season session src_ordinal") == [(2021, "R", 2)]


def test_version_is_visible_only_after_commit(spark, tmp_path):
    def fail_while_writing():
        with pytest.raises(InterruptedError), new_version(spark, str(tmp_path)) as path:
            Path(path).mkdir()
            raise InterruptedError

    assert current(spark, str(tmp_path)) == str(tmp_path)
    fail_while_writing()
    with pytest.raises(InputError, match="no complete version"):
        current(spark, str(tmp_path))
    with new_version(spark, str(tmp_path)) as committed_path:
        pass
    fail_while_writing()
    assert current(spark, str(tmp_path)) == committed_path


def test_replacing_partitions_preserves_files_from_previous_runs(spark, tmp_path):
    schema = {"season": "INT", "note": "STRING"}

    def write_and_read(replaced_seasons, rows):
        partitioned_table = PartitionedTable(
            spark, str(tmp_path), schema, by=["season"]
        )
        partitioned_table.write(
            create_small_df(spark, rows, schema),
            [f"season={year}" for year in replaced_seasons],
        )
        return values(partitioned_table.read(), "season note")

    write_and_read([2021, 2022, 2023], [(2021, "old"), (2022, "old"), (2023, "old")])
    first_run_files = snapshot(tmp_path)
    assert write_and_read([2022, 2023], [(2022, "new")]) == [
        (2021, "old"),
        (2022, "new"),
    ]
    assert write_and_read([], [(2022, "more")]) == [
        (2021, "old"),
        (2022, "more"),
        (2022, "new"),
    ]
    assert first_run_files.items() < snapshot(tmp_path).items()


def test_workspace_cleans_up_only_its_own_tables(spark):
    with workspace(spark) as materialize:
        intermediate_df = materialize(spark.range(3))
        result_df = stage(intermediate_df)
        temp_files = intermediate_df.inputFiles()
    assert not any(Path(uri.removeprefix("file://")).exists() for uri in temp_files)
    assert values(result_df, "id") == [0, 1, 2]


def test_overlapping_workspaces_restore_config_after_last_exit(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    first, second = workspace(spark), workspace(spark)
    for context in (first, second):
        context.__enter__()
    for context, expected in ((first, "true"), (second, "false")):
        context.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == expected


def test_successive_states_retains_only_latest_checkpoint(spark):
    with successive_states(spark) as checkpoint:
        state_df = spark.range(3)
        for _ in range(3):
            state_df = checkpoint(state_df.selectExpr("id + 1 AS id"))
        latest_dir = Path(state_df.inputFiles()[0].removeprefix("file://")).parent
        assert list(latest_dir.parent.iterdir()) == [latest_dir]
        assert values(state_df, "id") == [3, 4, 5]
    assert not latest_dir.parent.exists()


def session_stub(master, **conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_dir_is_read_from_session_config():
    session = session_stub("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_scratch_dir(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(session_stub(master))
