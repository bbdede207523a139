import re
from dataclasses import replace
from itertools import permutations, product

import numpy as np
import pytest
from chequered.projection import outlook, queries, sql
from chequered.projection.updates import update_stored_championship
from tests.builders import championship, records, table, values
from tests.compare import assert_matches_sql, parametrize_queries, run_sql
from tests.files import snapshot
from tests.plans import get_physical_plan

RACE_POINTS = np.array([25, 18, 15, 12, 10, 8, 6, 4, 2, 1] + [0] * 40)
SPRINT_POINTS = np.array([8, 7, 6, 5, 4, 3, 2, 1] + [0] * 42)


@pytest.fixture(scope="module")
def worked(spark):
    return championship(
        spark,
        drivers=records(
            "driver team points",
            ("A", "T1", 50.0),
            ("B", "T1", 49.0),
            ("C", "T2", 45.0),
            ("D", "T3", 10.0),
        ),
        teams=records("team points", ("T2", 40.0), ("T1", 90.0)),
        events=records(
            "round_no sprint circuit_type", (5, True, "street"), (6, False, None)
        ),
        offsets=records(
            "team team_offset circuit_offsets",
            ("T1", -2.0, {"street": -0.5, "high_speed": 0.0, "traditional": 0.0}),
            ("T2", 3.0, None),
        ),
    )


@parametrize_queries(
    {
        queries.current_leaders: sql.CURRENT_LEADERS,
        queries.title_contention: sql.TITLE_CONTENTION,
        queries.projection_backtest: sql.PROJECTION_BACKTEST,
        queries.update_after_new_race: sql.UPDATED_STANDINGS,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


@pytest.fixture(scope="module")
def played(data_dir):
    """Simulate each series 20,000 times in NumPy; return race scores, positions and final points."""
    rng = np.random.default_rng(0)
    n_simulations = 20_000
    drivers_pdf = run_sql(
        "FROM driver_standings ORDER BY list_rank, driver", data_dir
    ).to_pandas()
    scores_pdf = run_sql(
        f"FROM ({sql.EXPECTED_SCORES}) JOIN remaining_events USING (series_id, round_no)",
        data_dir,
    ).to_pandas()
    points_gained = {
        (row.series_id, row.driver): np.zeros(n_simulations)
        for row in drivers_pdf.itertuples()
    }
    races = {}
    for (series_id, round_no, sprint), race_pdf in scores_pdf.groupby(
        ["series_id", "round_no", "sprint"]
    ):
        series_drivers = drivers_pdf.driver[drivers_pdf.series_id == series_id]
        expected_scores = (
            race_pdf.set_index("driver").raw_score[series_drivers].to_numpy()
        )
        sampled_scores = np.clip(
            rng.normal(expected_scores, 1.5, (n_simulations, len(series_drivers))),
            1,
            20,
        )
        places = sampled_scores.argsort(kind="stable").argsort()
        for driver, score, place in zip(
            series_drivers, sampled_scores.T, places.T, strict=True
        ):
            points_gained[series_id, driver] += (
                RACE_POINTS[place] + sprint * SPRINT_POINTS[place]
            )
            races[series_id, round_no, driver] = score, place + 1

    def compute_totals(entrant_col):
        standings = run_sql(
            f"FROM {entrant_col}_standings ORDER BY list_rank, {entrant_col}", data_dir
        )
        final_points = {
            (r["series_id"], r[entrant_col]): np.full(n_simulations, r["points"])
            for r in standings.to_pylist()
        }
        for row in drivers_pdf.to_dict("records"):
            if (key := (row["series_id"], row[entrant_col])) in final_points:
                final_points[key] += points_gained[row["series_id"], row["driver"]]
        return final_points

    return {
        "races": races,
        "driver": compute_totals("driver"),
        "team": compute_totals("team"),
    }


def assert_plausible_count(count, outcomes):
    probability = np.mean(outcomes)
    assert (
        abs(count - 1000 * probability)
        <= 5 * np.sqrt(1000 * probability * (1 - probability)) + 3
    )


def test_paths_to_title_match_brute_force_enumeration(worked):
    points = {"A": 50, "B": 49, "C": 45, "D": 10}
    points_scales = [RACE_POINTS + SPRINT_POINTS, RACE_POINTS]

    def sum_points(places):
        return sum(
            scale[place - 1] for scale, place in zip(points_scales, places, strict=True)
        )

    expected = set()
    for (driver, rival), other_place in product(permutations(points, 2), range(2, 12)):
        for driver_places in product((1, other_place), repeat=2):
            final_points = points[driver] + sum_points(driver_places)
            margin = final_points - points[rival]
            rival_gains = {
                target: sum_points(
                    [target + (target == occupied) for occupied in driver_places]
                )
                for target in range(1, 12)
            }
            best_place = min(
                (target for target, gain in rival_gains.items() if gain < margin),
                default=None,
            )
            outcome = {1: "guaranteed", None: "tie_at_best"}.get(
                best_place, "needs_help"
            )
            scenario = (
                driver_places.count(1),
                int(driver_places[0] == 1),
                other_place if other_place in driver_places else None,
            )
            if final_points >= max(points.values()):
                expected.add(
                    (
                        1,
                        driver,
                        *scenario,
                        final_points,
                        rival,
                        margin,
                        rival_gains[1],
                        best_place,
                        outcome,
                    )
                )
    actual = [tuple(row) for row in outlook.paths_to_title(worked).collect()]
    assert len(actual) == len(expected)
    assert set(actual) == set(expected)


def test_paths_to_title_distinguish_sprint_weekend_wins_from_regular_wins(spark):
    drivers = records("driver points", ("A", 130.0), ("B", 100.0))
    events = records("round_no sprint", (1, True), (2, False))
    paths_df = outlook.paths_to_title(championship(spark, drivers, events=events))
    single_win_df = paths_df.where(
        "driver = 'B' AND wins = 1 AND other_place IN (8, 11)"
    )
    assert values(single_win_df, "other_place sprint_wins final_points outcome") == [
        (8, 0, 130, "tie_at_best"),
        (8, 1, 137, "needs_help"),
        (11, 1, 133, "needs_help"),
    ]


def test_drivers_with_title_paths_match_contenders(spark, data_dir):
    contenders_sql = (
        f"SELECT series_id, driver FROM ({sql.TITLE_CONTENTION}) WHERE in_contention"
    )
    actual_df = (
        queries.paths_to_title(spark, data_dir).select("series_id", "driver").distinct()
    )
    assert_matches_sql(actual_df, contenders_sql, data_dir)


def test_standings_update_is_idempotent_for_drivers_and_teams(spark, worked, tmp_path):
    manual_results = records(
        "round_no driver team points",
        (5, "C", "T2", 18.0),
        (5, "C", "T2", 25.0),
        (5, "NEW", "T1", 10.0),
        (4, "A", "T1", 25.0),
    )
    manual_df = table(spark, "manual_results", manual_results)
    # Simulate partial output left by an interrupted update.
    (tmp_path / "version=1/driver_standings.parquet").mkdir(parents=True)
    update_stored_championship(worked, manual_df, str(tmp_path))
    first_run_files = snapshot(tmp_path)

    stored = update_stored_championship(worked, manual_df, str(tmp_path))
    assert snapshot(tmp_path) == first_run_files
    assert values(stored.drivers, "list_rank driver points inserted") == [
        (1, "C", 70, False),
        (2, "A", 50, False),
        (3, "B", 49, False),
        (4, "D", 10, False),
        (5, "NEW", 10, True),
    ]
    assert values(stored.teams, "list_rank team points") == [
        (1, "T1", 100),
        (2, "T2", 65),
    ]
    assert values(stored.events, "round_no") == [6]


def test_contender_pairs_are_repartitioned_before_path_enumeration(worked):
    plan = get_physical_plan(outlook.paths_to_title(worked))
    assert re.search(r"rival#\w+, \d+\), REPARTITION_BY_NUM", plan)
    assert "lambdafunction" not in plan
