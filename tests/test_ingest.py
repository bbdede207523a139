import pytest

from chequered.ingest import cleaning_sql, queries, sql
from chequered.ingest.archive import SeasonArchive
from chequered.ingest.cleaning import CleaningRules, clean_results
from chequered.ingest.lineage import resolve_team_aliases
from tests.builders import build_feed, build_full_race, records, table, values
from tests.compare import assert_matches_sql, assert_same_rows, parametrize_queries
from tests.files import snapshot


@parametrize_queries(
    {
        queries.race_calendar: cleaning_sql.RACE_CALENDAR,
        queries.clean_results: cleaning_sql.CLEAN_RESULTS,
        queries.team_lineage: sql.TEAM_LINEAGE,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_clean_results_matches_hand_computed_example(spark):
    races = records(
        "abbreviation team_name race_position grid_position status",
        ("AAA", "Acme Racing", "1", "1", "Finished"),
        ("BBB", "Older", "2", None, "+1 Lap"),
        ("CCC", "Acme Racing Team", "17", "0", "+3 Laps"),
        ("DDD", "Old", "20", "5", "FINISHED"),
        ("EEE", None, None, "pit", "Finished"),
        ("FFF", "New", "x", "3.0", "Finished"),
        ("AAA", "New", "9", "9", "Finished"),
        (None, "New", "8", "8", None),
    )
    aliases = records(
        "team_alias team", ("Acme Racing", "Acme"), ("Older", "Old"), ("Old", "New")
    )
    cleaned_df = clean_results(build_feed(spark, races, aliases=aliases))
    assert values(cleaned_df, "driver team finish_position grid_position dnf") == [
        ("AAA", "Acme", 1, 1, 0),
        ("BBB", "Old", 2, 20, 0),
        ("CCC", "Acme Racing Team", 22, 0, 1),
        ("DDD", "New", 20, 5, 1),
        ("EEE", "Unknown", 22, 20, 1),
        ("FFF", "New", None, 3, 0),
        ("UNK", "New", 22, 8, 1),
    ]


def test_qualifying_join_keeps_first_duplicate_and_ignores_null_keys(spark):
    qualifying = records(
        "abbreviation quali_position q1_us",
        ("AAA", "4", 81_500_000),
        ("AAA", "1", 1),
        (None, "2", 1),
    )
    cleaned_df = clean_results(
        build_feed(spark, [{"abbreviation": "AAA"}, {}], qualifying)
    )
    assert values(cleaned_df, "driver quali_position q1_time") == [
        ("AAA", 4, 81.5),
        ("UNK", 20, None),
    ]


def test_finished_statuses_are_configurable(spark):
    lapped_feed = build_feed(spark, [{"race_position": "15", "status": "Lapped"}])
    cleaned_df = clean_results(
        lapped_feed, CleaningRules(finished_statuses=("lapped",))
    )
    assert values(cleaned_df, "finish_position dnf") == [(15, 0)]


def test_alias_resolution_follows_long_chains_and_returns_null_for_cycles(spark):
    chain = [(f"n{i}", f"n{i + 1}") for i in range(40)]
    cycles = [("a", "b"), ("b", "c"), ("c", "a"), ("into", "a"), ("n40", "n40")]
    resolved_df = resolve_team_aliases(
        table(spark, "team_aliases", records("team_alias team", *chain, *cycles))
    )
    expected = [(f"n{i}", "n40", 40 - i) for i in range(40)]
    expected += [(name, None, None) for name in ("a", "b", "c", "into")]
    assert values(resolved_df, "team_name final_team hops") == sorted(expected)


def test_archive_ingest_resumes_after_interruption(spark, tmp_path):
    feed = build_feed(
        spark,
        [row for year in (2021, 2022, 2023) for row in build_full_race(3, season=year)],
    )

    class InterruptedArchive(SeasonArchive):
        def commit(self, season, folder):
            if season == 2022:
                raise InterruptedError
            super().commit(season, folder)

    with pytest.raises(InterruptedError):
        InterruptedArchive(spark, str(tmp_path)).ingest(feed)
    archive = SeasonArchive(spark, str(tmp_path))
    first_run_files = snapshot(tmp_path / "saved_by_run=1")
    assert values(archive.contents(), "season") == [2021]

    assert archive.ingest(feed) == [2022, 2023]
    assert snapshot(tmp_path / "saved_by_run=1") == first_run_files
    assert values(archive.contents(), "season saved_by_run") == [
        (2021, 1),
        (2022, 2),
        (2023, 2),
    ]
    assert_same_rows(archive.read().drop("saved_by_run"), clean_results(feed))

    final_files = snapshot(tmp_path)
    assert archive.ingest(feed) == []
    assert snapshot(tmp_path) == final_files
