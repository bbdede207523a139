import pandas as pd
import pytest
from pyspark.sql.streaming import StreamingQuery

from chequered.cli import build_parser, main
from chequered.features.sql import FEATURE_TABLE
from chequered.functions.splits import SplitSeasons
from chequered.model.trees import Settings
from chequered.plans import queries, sql
from chequered.sources.tables import read_table
from tests.builders import table, values
from tests.files import snapshot


def read_csv_output(output_dir):
    return pd.concat(map(pd.read_csv, output_dir.glob("*.csv")))


def test_feature_job_fails_before_writing_on_invalid_input(spark, sample_dir, tmp_path):
    keywords_path = f"{sample_dir}/circuit_keywords.parquet"
    for history_path in (f"{sample_dir}/manual_results.parquet", f"{tmp_path}/absent"):
        assert (
            main(["features", history_path, keywords_path, str(tmp_path / "out")]) == 1
        )
    assert not (tmp_path / "out").exists()


def test_retraining_requires_existing_master_table(spark, sample_dir, tmp_path):
    assert main(["refresh", sample_dir, str(tmp_path), "--retrain"]) == 1


def test_projection_run_preserves_previous_outputs(spark, sample_dir, tmp_path):
    main(["project", sample_dir, str(tmp_path), "--seed=1"])
    first_run_files = snapshot(tmp_path)
    main(["project", sample_dir, str(tmp_path), "--seed=1"])
    assert first_run_files.items() < snapshot(tmp_path).items()

    run_dirs = sorted(path.name for path in (tmp_path / "drivers").iterdir())
    assert sorted(path.name for path in (tmp_path / "teams").iterdir()) == run_dirs
    first_pdf, second_pdf = (
        read_csv_output(tmp_path / "drivers" / run_dir) for run_dir in run_dirs
    )
    assert "full_name" in first_pdf
    assert first_pdf.equals(second_pdf)
    assert read_csv_output(tmp_path / "race_top_ten" / run_dirs[0]).place.max() == 10


def test_projection_commands_use_stamp_option_as_run_id(spark, sample_dir, tmp_path):
    for command in (
        ["project"],
        ["odds", "--scenarios=9", "--seed=2"],
        ["forecast", "--no-odds"],
    ):
        assert main([*command, sample_dir, str(tmp_path), "--stamp=spring"]) == 0
    for output_dir in (
        "drivers/run_id=spring",
        "title_odds/run_id=spring",
        "run_id=spring/*/teams",
    ):
        assert list(tmp_path.glob(f"{output_dir}/*.csv"))


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("archive {data} {out} --first-season=2025", "saved_by_run=1/season=2025"),
        ("retry {data} {out} --last-season=2018", "reports/version=1/attempts.parquet"),
        ("update {data} {out}", "version=1/remaining_events.parquet"),
        ("query {data} {out} --name=current_leaders", "current_leaders.parquet"),
        (
            "windows {data}/results_h* {out} --lengths 2 4",
            "reports/*/form_windows.parquet",
        ),
        (
            "stream {out} --job=live-standings --landing={data}/results_h* --at-rest={data} "
            "--max-files=1 --max-file-age=30d",
            "standings/batch=0",
        ),
    ],
)
def test_commands_write_non_empty_output(spark, sample_dir, tmp_path, command, written):
    assert (
        main([arg.format(data=sample_dir, out=tmp_path) for arg in command.split()])
        == 0
    )
    assert not spark.read.parquet(str(tmp_path / written)).isEmpty()


def test_stream_stays_active_with_trigger_interval(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        StreamingQuery, "awaitTermination", StreamingQuery.processAllAvailable
    )
    table(spark, "results_history", [{"driver": "A"}]).write.parquet(f"{tmp_path}/in")
    options = ["--job=driver-form", f"--landing={tmp_path}/in", "--every=1 second"]
    assert main(["stream", str(tmp_path), *options]) == 0
    (active_query,) = spark.streams.active
    active_query.stop()
    assert values(spark.read.parquet(f"{tmp_path}/form/batch=0"), "driver") == ["A"]


def test_model_options_are_parsed():
    grid = '{"trees": [5], "max_depth": [2, 3], "learning_rate": [0.1]}'
    options = ["--grid", grid, "--split=2020,2021,2022"]
    args = build_parser().parse_args(["train", "in", "out", *options])
    assert args.grid == (Settings(5, 2), Settings(5, 3))
    assert args.split == SplitSeasons(2020, 2021, 2022)
    assert len(build_parser().parse_args(["train", "in", "out"]).grid) == 243
