import pytest
from chequered.ingest.cleaning import clean_results
from chequered.quality import queries, sql
from chequered.quality.findings import Findings
from tests.builders import build_feed, build_full_race, table, values


def season(series_id, n_rounds, n_modified_cars=0, **overrides):
    """Build valid races, applying `overrides` to the first `n_modified_cars` cars in each."""
    return [
        row | (overrides if car_index < n_modified_cars else {})
        for round_no in range(1, n_rounds + 1)
        for car_index, row in enumerate(
            build_full_race(series_id=series_id, round_no=round_no)
        )
    ]


def run_check(spark, check, races, expected, empty_series=()):
    race_keys = {(row["series_id"], row["round_no"]) for row in races} | {
        (s, 1) for s in empty_series
    }
    schedule = [
        {"series_id": series_id, "round_no": round_no}
        for series_id, round_no in race_keys
    ]
    expected_counts = [
        {"series_id": series_id, "expected": expected} for series_id in dict(race_keys)
    ]
    feed = build_feed(spark, races, schedule=schedule, expected=expected_counts)
    return check(clean_results(feed), feed.scheduled_seasons())


def test_stage_fails_on_issues_but_not_warnings(spark):
    findings = Findings(["a", "b", "c"])
    findings.warn("a", "rule", "detail")
    findings.issue("b", "rule", "detail")
    summary = values(findings.summary(spark), "stage issues warnings passed")
    assert summary == [("a", 0, 1, True), ("b", 1, 0, False), ("c", 0, 0, True)]
