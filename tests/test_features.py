import numpy as np
import pytest
from pyspark.sql import functions as F
from chequered.features import queries, sql
from chequered.features.definitions import FEATURES
from chequered.features.loading import feature_rows
from chequered.features.standard import (
    add_championship_position,
    apply_over_results,
    build_features,
)
from chequered.operators.slicing import SLICE_COL
from chequered.operators.standings import estimate_standings_sizes
from chequered.session import MAX_GROUP_ROWS_KEY
from chequered.sources.scratch import pin
from chequered.sources.tables import read_table
from tests.builders import records, table, values
from tests.compare import assert_matches_sql, assert_same_rows, parametrize_queries
from tests.plans import get_physical_plan

EXAMPLE_HISTORY = records(
    "season round_no circuit_id driver team finish_position points dnf",
    (2023, 1, "Harbour", "A", "T1", 1, 25.0, 0),
    (2023, 1, "Harbour", "B", "T1", 2, 18.0, 0),
    (2023, 1, "Harbour", "C", "T2", 3, 15.0, 0),
    (2023, 2, "Park", "A", "T1", 22, 0.0, 1),
    (2023, 2, "Park", "B", "T1", 1, 25.0, 0),
    (2023, 2, "Park", "C", "T2", 2, 18.0, 0),
    (2023, 3, "Coast", "A", "T1", 1, 25.0, 0),
    (2023, 3, "Coast", "C", "T2", 2, 18.0, 0),
    (2023, 3, "Coast", "D", "T2", 3, 15.0, 0),
    (2024, 1, "Harbour", "A", "T1", 2, 18.0, 0),
    (2024, 1, "Harbour", "B", "T1", 1, 25.0, 0),
)


@pytest.fixture(scope="module")
def keywords(spark, data_dir):
    return read_table(spark, data_dir, "circuit_keywords")


@parametrize_queries(
    {
        queries.form_guide: sql.FORM_GUIDE,
        queries.driver_form: sql.DRIVER_FORM,
        queries.races_since_dnf: sql.RACES_SINCE_DNF,
        queries.team_form: sql.TEAM_FORM,
        queries.circuit_history: sql.CIRCUIT_HISTORY,
        queries.circuit_type_flags: sql.CIRCUIT_TYPE_FLAGS,
        queries.season_to_date: sql.SEASON_TO_DATE,
        queries.qualifying_features: sql.QUALIFYING_FEATURES,
        queries.championship_position: sql.CHAMPIONSHIP_POSITION,
        queries.leak_free_features: sql.LEAK_FREE_FEATURES,
        queries.standings_before_each_round: sql.STANDINGS_BEFORE_EACH_ROUND,
        queries.team_season_to_date: sql.TEAM_SEASON_TO_DATE,
        queries.recent_circuit_form: sql.RECENT_CIRCUIT_FORM,
        queries.race_context_features: sql.RACE_CONTEXT_FEATURES,
        queries.next_race_features: sql.NEXT_RACE_FEATURES,
    }
)
def test_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def all_features(spark, data_dir):
    return feature_rows(spark, data_dir).select("row_id", *FEATURES)


@parametrize_queries(
    {
        all_features: f"SELECT row_id, {', '.join(FEATURES)} FROM ({sql.FEATURE_TABLE})",
        queries.leak_free_features: sql.LEAK_FREE_FEATURES,
        queries.standings_before_each_round: sql.STANDINGS_BEFORE_EACH_ROUND,
        queries.team_season_to_date: sql.TEAM_SEASON_TO_DATE,
        queries.recent_circuit_form: sql.RECENT_CIRCUIT_FORM,
    }
)
def test_query_matches_sql_with_sliced_series(
    spark, data_dir, tiny_tasks, query, statement
):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_duplicate_entries_across_slices_match_unsliced_features(
    spark, keywords, with_conf
):
    history = table(
        spark, "results_history", EXAMPLE_HISTORY + [EXAMPLE_HISTORY[4]] * 60
    )
    unsliced_df = build_features(history, keywords)
    with with_conf({MAX_GROUP_ROWS_KEY: 10}):
        assert_same_rows(build_features(history, keywords), unsliced_df)


def test_small_series_with_many_drivers_is_ranked_in_multiple_slices(spark):
    # Every race has one regular driver who never scores and 19 new drivers who score one point each.
    history = spark.range(20_000).selectExpr(
        "id AS row_id",
        "1L AS series_id",
        "2023 AS season",
        "int(id div 20) AS round_no",
        "IF(id % 20 = 0, 'regular', string(id)) AS driver",
        "double(id % 20 > 0) AS points",
        "'Park' AS circuit",
    )
    timelines = []

    def capture_and_rank(timeline):
        timelines.append(timeline)
        return add_championship_position(timeline)

    ranked_df = apply_over_results(
        history, capture_and_rank, estimate_standings_sizes(history, "driver")
    )
    assert timelines[0].rows.select(SLICE_COL).distinct().count() >= 16
    regular_driver_pdf = (
        ranked_df.where("driver = 'regular'").orderBy("round_no").toPandas()
    )
    assert list(regular_driver_pdf.championship_position) == [
        20,
        *range(20, 19_001, 19),
    ]


def test_features_match_hand_computed_values(spark, keywords):
    history = table(spark, "results_history", EXAMPLE_HISTORY)
    actual = build_features(history, keywords).orderBy("row_id").toPandas()
    expected = {
        "driver_avg_position_last5": [10, 10, 10, 1, 2, 3, 11.5, 2.5, 10, 8, 1.5],
        # A DNF in the current race resets the streak on that same row.
        "races_since_dnf": [1, 1, 1, 0, 2, 2, 1, 3, 1, 2, 3],
        # The second teammate's window includes the first one's result from the same race.
        "team_avg_position_last5": [10, 1, 10, 1.5, 25 / 3, 3, 6.5, 2.5, 7 / 3, 10, 2],
        "driver_circuit_avg_position": [10, 10, 10, 10, 10, 10, 10, 10, 10, 1, 2],
        "season_points_total": [0, 0, 0, 25, 18, 15, 25, 33, 0, 0, 0],
        # B misses the third race but still leads, so no driver in that race ranks first.
        "championship_position": [20, 20, 20, 1, 2, 3, 3, 2, 20, 20, 20],
    }
    for name, expected_values in expected.items():
        assert list(actual[name]) == pytest.approx(expected_values), name


def test_leak_free_features_ignore_current_and_future_results(spark, keywords):
    history = table(spark, "results_history", EXAMPLE_HISTORY)
    up_to_race = "season = 2023 AND round_no <= 2"
    is_modified = F.expr("season > 2023 OR round_no >= 2")
    modified_history = history.withColumns(
        {
            "finish_position": F.when(is_modified, 7).otherwise(
                F.col("finish_position")
            ),
            "points": F.when(is_modified, 6.0).otherwise(F.col("points")),
            "dnf": F.when(is_modified, 1 - F.col("dnf")).otherwise(F.col("dnf")),
        }
    )
    before, after = (
        build_features(df, keywords, leak_free=True)
        .where(up_to_race)
        .select("row_id", *FEATURES)
        for df in (history, modified_history.orderBy(F.desc("row_id")).repartition(3))
    )
    assert_same_rows(after, before)


def test_unsliced_series_are_shuffled_once_for_all_features(spark, sample_dir):
    assert get_physical_plan(feature_rows(spark, sample_dir)).count("Exchange") == 1


def test_single_feature_query_prunes_unused_columns(spark, sample_dir):
    scan = get_physical_plan(queries.races_since_dnf(spark, sample_dir)).partition(
        "FileScan"
    )[2]
    assert "dnf#" in scan
    assert not any(f"{column}#" in scan for column in ("status", "team", "points"))
