"""Test queries against hand-computed results on small synthetic inputs with ties and nulls."""

from datetime import UTC, date, datetime

import pytest

from chequered.features import queries as feature_queries
from chequered.projection import queries as projection_queries
from chequered.sources.schemas import TABLES
from chequered.sources.tables import write_tables
from chequered.streaming import queries as stream_queries
from tests.builders import records, table, values


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a query and collects the given columns. Omitted tables are empty."""

    def run_query(query, columns, **tables):
        input_dfs = {
            name: table(spark, name, tables.get(name, ())).coalesce(1)
            for name in TABLES
        }
        write_tables(spark, str(tmp_path), input_dfs)
        return values(query(spark, str(tmp_path)), columns)

    return run_query


def test_team_season_to_date(run):
    assert run(
        feature_queries.team_season_to_date,
        "round_no team points_before avg_position_before dnf_rate_before standing",
        results_history=records(
            "round_no team points finish_position dnf",
            *[(1, "a", 10.0, 2, 0), (1, "a", None, None, 1), (1, "Z", 10.0, 1, 0)],
            *[(1, None, 99.0, 3, 0), (3, "a", 1.0, 6, 0), (3, "new", 5.0, 4, 0)],
        ),
    ) == [
        (1, "Z", 0, None, None, None),
        (1, "a", 0, None, None, None),
        (3, "a", 10, 2, 0.5, 2),
        (3, "new", 0, None, None, None),
    ]


def test_recent_circuit_form(run):
    assert run(
        feature_queries.recent_circuit_form,
        "row_id driver_visits driver_avg_position team_visits team_avg_position",
        results_history=records(
            "season circuit_id driver team finish_position",
            *[
                (2019, "P", "A", "T", 1),
                (2020, "P", "A", "U", 22),
                (2020, "P", None, "T", 4),
            ],
            *[
                (2022, "P", "A", "T", None),
                (2023, "P", "A", "T", 2),
                (2023, None, "A", "T", 2),
            ],
        ),
    ) == [
        (1, 0, None, 0, None),
        (2, 1, 1, 0, None),
        (3, 0, None, 1, 1),
        (4, 2, 11.5, 2, 2.5),
        (5, 1, 22, 1, 4),
        (6, 0, None, 0, None),
    ]


def test_race_context_features(run):
    assert run(
        feature_queries.race_context_features,
        "row_id start_group season_progress pole_gap_seconds won_here_last_season",
        results_history=records(
            "season round_no circuit_id driver grid_position finish_position q1_time q3_time",
            (2022, 6, "P", "A", 2, 1, 80.0, 81.0),
            (2022, 6, "P", "A", 3, 1, 82.0, 80.5),
            (2022, 6, "P", None, 10, 1, None, None),
            (2023, 30, "P", "A", 0, 5, None, 90.0),
            (2023, 30, "P", None, None, 6, 90.0, None),
            (2024, 12, "P", "A", 11, 7, None, None),
        ),
    ) == [
        (1, "front_row", 0.25, 0, 0),
        (2, "top_5", 0.25, 0.5, 0),
        (3, "top_10", 0.25, None, 0),
        (4, "back", 1.25, 0, 1),
        (5, None, 1.25, 0, 0),
        (6, "back", 0.5, None, 0),
    ]


def test_next_race_features(run):
    assert run(
        feature_queries.next_race_features,
        "driver round_no driver_avg_position_last5 driver_avg_points_last5 "
        "driver_circuit_avg_position driver_circuit_appearances season_points_total "
        "season_races_completed season_wins",
        driver_standings=records("series_id driver", (1, "A"), (1, "NEW"), (2, "IDLE")),
        remaining_events=records("round_no circuit_id", (9, "Q"), (5, "P")),
        results_history=records(
            "season round_no circuit_id driver finish_position points",
            *[(2022, 7, "P", "A", 4, 12.0), (2023, 1, "Q", "A", 1, 24.0)],
            *[(2023, 1, "Q", "A", None, None), (2023, 5, "P", "A", 9, 2.0)],
            (2023, 1, "P", "GONE", 2, 18.0),
        ),
    ) == [("A", 5, 2.5, 18, 4, 1, 24, 2, 1), ("NEW", 5, 10, 2, 10, 0, 0, 0, 0)]


def test_form_window_comparison(run):
    finishes = [2, None, 4, 6, 8]
    rows = run(
        feature_queries.form_window_comparison,
        "window_size feature n_rows mean_value r mae",
        results_history=[
            {"round_no": round_no, "driver": "A", "finish_position": finish}
            for round_no, finish in enumerate(finishes)
        ],
    )
    metrics = {row[:2]: row[2:] for row in rows}
    assert len(metrics) == len(rows) == 18
    # Rolling averages before the four non-null finishes: 10, 2, 3, then 5 (window=3) or 4 (window=5).
    assert metrics[3, "driver_avg_position"] == pytest.approx((4, 5, -14 / 760**0.5, 4))
    assert metrics[5, "driver_avg_position"] == pytest.approx(
        (4, 4.75, -17 / 775**0.5, 4.25)
    )
    assert metrics[10, "team_avg_position"] == (4, 10, None, 5)
    assert metrics[10, "team_dnf_rate"] == (4, pytest.approx(0.1), None, None)


def test_projection_backtest(run):
    # Projected vs. actual points: 110 vs. 10 for driver "B", 82 vs. 40 for driver "a".
    assert run(
        projection_queries.projection_backtest,
        "season cut_round leader champion leader_won points_mae",
        results_history=records(
            "season round_no driver points",
            *[(2023, 2, "a", 10.0), (2023, 2, "B", 5.0), (2023, 2, "B", 5.0)],
            *[(2023, 3, "B", None), (2023, 5, "a", 30.0), (2023, 6, "LATE", 20.0)],
            *[(2023, 8, "LATE", 20.0), (2023, 9, None, 99.0), (2022, 1, "B", 1.0)],
        ),
    ) == [(2023, 2, "B", "LATE", False, 71)]


def test_projection_input_check(run):
    assert run(
        projection_queries.projection_input_check,
        "series_id rule subject severity",
        driver_standings=records(
            "series_id driver team points list_rank",
            *[(1, "A", "T", 9.0, 1), (1, "B", "T", 20.0, 1), (1, "C", "t", 9.0, 2)],
            *[(1, "D", "t", 10.0, 3), (2, "SOLO", "T", 0.0, 1)],
        ),
        team_standings=records("series_id team", (1, "T"), (2, "T"), (3, "T")),
        team_offsets=records(
            "series_id team team_offset", (1, "T", 0.0), (2, "T", float("nan"))
        ),
        remaining_events=records(
            "round_no circuit_type", (7, "street"), (8, None), (9, "Street")
        ),
        results_history=records("season round_no", (2023, 7), (2023, 7), (2022, 9)),
        manual_results=records("round_no", (7,), (8,)),
    ) == [
        (1, "already_run", "7", "warning"),
        (1, "already_run", "8", "warning"),
        (1, "no_offset", "t", "warning"),
        (1, "out_of_order", "D", "warning"),
        (1, "unknown_circuit_type", "8", "warning"),
        (1, "unknown_circuit_type", "9", "warning"),
        (1, "unlisted_team", "t", "issue"),
        (2, "lone_driver", "SOLO", "issue"),
        (2, "no_offset", "T", "warning"),
        (3, "no_drivers", "T", "warning"),
    ]


def test_stream_live_standings(run):
    assert run(
        stream_queries.stream_live_standings,
        "standing driver races points wins gap_to_leader",
        results_history=records(
            "round_no driver finish_position points",
            *[
                (1, "a", 1, 25.0),
                (1, "a", 2, 18.0),
                (1, "Z", 1, 18.0),
                (2, "Z", None, None),
            ],
            *[(1, None, 1, 50.0), (2, "C", 9, 2.0)],
        ),
    ) == [(1, "Z", 2, 18, 1, 0), (2, "a", 1, 18, 0, 0), (3, "C", 1, 2, 0, 16)]


def test_stream_daily_arrivals(run):
    on_time = datetime(2023, 6, 8, 23, 59, tzinfo=UTC)
    late = datetime(2023, 6, 9, tzinfo=UTC)
    assert run(
        stream_queries.stream_daily_arrivals,
        "landed_on n_rows races undated_rows late_rows max_delay_days",
        event_schedule=records(
            "round_no event_date",
            (1, date(2023, 6, 1)),
            (1, date(2023, 5, 1)),
            (2, None),
        ),
        race_results=records(
            "src_ordinal round_no fetched_at",
            *[
                (1, 1, on_time),
                (1, 1, on_time),
                (2, 1, late),
                (3, 1, late),
                (4, 2, late),
            ],
            (5, 3, datetime(2023, 7, 1, tzinfo=UTC)),
        ),
    ) == [
        (date(2023, 6, 8), 1, 1, 0, 0, 7),
        (date(2023, 6, 9), 3, 2, 1, 2, 8),
        (date(2023, 7, 1), 1, 1, 1, 0, None),
    ]


def test_stream_projection_updates(run):
    # Standings after round 1 are B, A, NEW; NEW's team offset is enough to finish second in round 2.
    assert run(
        stream_queries.stream_projection_updates,
        "final_position driver team current_points points_gain predicted_final_points",
        driver_standings=records(
            "driver team points", ("A", "T", 20.0), ("B", "T", 10.0)
        ),
        remaining_events=records("round_no", (1,), (2,)),
        team_offsets=records("team team_offset", ("Quick", -1.5)),
        manual_results=records(
            "round_no driver team points",
            *[(1, "B", "X", 25.0), (1, "B", "X", 15.0), (1, "NEW", None, 1.0)],
            *[(1, "NEW", "Quick", 17.0), (7, "A", "T", 25.0)],
        ),
    ) == [
        (1, "B", "T", 25, 25, 50),
        (2, "A", "T", 20, 15, 35),
        (3, "NEW", "Quick", 17, 18, 35),
    ]
