"""DuckDB reference SQL over the input tables, used to test the ingestion queries."""

from chequered.ingest.cleaning_sql import (
    CLEAN_RESULTS,
    RACE_CALENDAR,
    clean_results_sql,
    parse_double_sql,
    parse_int_sql,
)
from chequered.quality.sql import scorecard_sql

LANDED_SESSIONS = """
SELECT series_id, season, session, count(*) AS n_rows, count(DISTINCT round_no) AS races,
    count(*) - count(abbreviation) AS unnamed_rows,
    coalesce(sum(length(status)), 0)::BIGINT AS status_chars, min(lap) AS best_lap_us
FROM (
    SELECT series_id, season, 'R' AS session, round_no, abbreviation, status, fastest_lap_us AS lap
    FROM race_results
    UNION ALL
    SELECT series_id, season, 'Q', round_no, abbreviation, NULL, least(q1_us, q2_us, q3_us)
    FROM quali_results
)
GROUP BY ALL
"""

COLLECTION_LOG = f"""
SELECT series_id, season, round_no, event_name, event_date,
    coalesce(race.n, 0) AS race_rows, coalesce(quali.n, 0) AS quali_rows,
    CASE WHEN race.n IS NULL THEN 'failed' WHEN quali.n IS NULL THEN 'no_quali' ELSE 'ok' END
        AS outcome
FROM ({RACE_CALENDAR})
LEFT JOIN (
    SELECT series_id, season, round_no, count(DISTINCT src_ordinal) AS n
    FROM race_results GROUP BY ALL
) race USING (series_id, season, round_no)
LEFT JOIN (
    SELECT series_id, season, round_no, count(DISTINCT src_ordinal) AS n
    FROM quali_results GROUP BY ALL
) quali USING (series_id, season, round_no)
"""

DROPPED_ROWS = """
WITH fetches AS (
    SELECT DISTINCT src_ordinal, series_id, season, round_no,
        coalesce(abbreviation, 'UNK') AS driver
    FROM race_results
), listings AS (
    SELECT series_id, season, round_no,
        count(*) FILTER (event_format IS DISTINCT FROM 'testing') AS as_race
    FROM event_schedule GROUP BY ALL
), explained AS (
    SELECT fetches.*,
        min(src_ordinal) OVER (PARTITION BY series_id, season, round_no, driver) AS lowest,
        CASE WHEN as_race IS NULL THEN 'unscheduled' WHEN as_race = 0 THEN 'testing'
            WHEN src_ordinal > lowest THEN 'repeat' END AS reason
    FROM fetches LEFT JOIN listings USING (series_id, season, round_no)
)
SELECT * EXCLUDE (lowest), CASE WHEN reason = 'repeat' THEN lowest END AS kept_ordinal
FROM explained WHERE reason IS NOT NULL
"""

FIELD_FAULTS = " UNION ALL ".join(
    f"""
SELECT series_id, season, '{field}' AS field, count(*) AS n_rows,
    count(*) - count({field}) AS null_rows,
    count({field}) - count({parsed}) AS junk_rows,
    (null_rows + junk_rows) / n_rows AS fault_share
FROM (SELECT DISTINCT * FROM race_results) GROUP BY series_id, season
"""
    for field, parsed in {
        "driver_number": parse_int_sql("driver_number"),
        "grid_position": parse_int_sql("grid_position"),
        "race_position": parse_int_sql("race_position"),
        "points": parse_double_sql("points"),
    }.items()
)

AMENDED_RESULTS = f"""
SELECT series_id, season, round_no, abbreviation AS driver,
    count(DISTINCT src_ordinal) AS versions,
    first({parse_int_sql("race_position")} ORDER BY src_ordinal) AS first_position,
    last({parse_int_sql("race_position")} ORDER BY src_ordinal) AS last_position,
    first({parse_double_sql("points")} ORDER BY src_ordinal) AS first_points,
    last({parse_double_sql("points")} ORDER BY src_ordinal) AS last_points
FROM race_results WHERE abbreviation IS NOT NULL
GROUP BY series_id, season, round_no, abbreviation
HAVING first_position IS DISTINCT FROM last_position OR first_points IS DISTINCT FROM last_points
"""

TEAM_LINEAGE = """
WITH RECURSIVE step AS (
    SELECT * FROM team_aliases WHERE team_alias != team
), named AS (
    SELECT team_name, count(DISTINCT src_ordinal) AS n_rows
    FROM race_results WHERE team_name IS NOT NULL GROUP BY ALL
), walk AS (
    SELECT team_name, team_name AS reached, 0 AS hops FROM named
    UNION ALL
    SELECT team_name, team, hops + 1 FROM walk JOIN step ON team_alias = reached
    WHERE hops <= (SELECT count(*) FROM step)
)
SELECT team_name, n_rows, coalesce(team, team_name) AS mapped_once, reached AS final_team, hops
FROM named
LEFT JOIN step ON team_alias = team_name
LEFT JOIN (FROM walk WHERE reached NOT IN (SELECT team_alias FROM step)) USING (team_name)
"""

CONFORMED_MANUAL_RESULTS = """
SELECT entry_id, series_id, season, round_no, event_name AS circuit, event_location AS circuit_id,
    country, driver, driver_number, full_name, team, '' AS team_color, grid AS grid_position,
    quali AS quali_position, finish AS finish_position, points, status,
    NULL::DOUBLE AS fastest_lap, NULL::DOUBLE AS q1_time, NULL::DOUBLE AS q2_time,
    NULL::DOUBLE AS q3_time, (status IS DISTINCT FROM 'Finished')::INT AS dnf
FROM manual_results
"""

MANUAL_RESULTS_AUDIT = """
WITH counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY series_id, season, round_no, driver) AS same_driver,
        count(*) OVER (PARTITION BY series_id, season, round_no, grid) AS same_grid,
        count(*) OVER (PARTITION BY series_id, season, round_no, driver_number) AS same_number,
        CASE WHEN finish BETWEEN 1 AND 10 THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][finish]
            WHEN finish IS NOT NULL THEN 0 END AS due
    FROM manual_results
)
SELECT series_id, season, round_no, count(*) AS n_rows,
    count(DISTINCT driver) FILTER (same_driver > 1) AS repeated_drivers,
    count(DISTINCT grid) FILTER (same_grid > 1 AND grid != 0) AS repeated_grid_slots,
    count(DISTINCT driver_number) FILTER (same_number > 1) AS repeated_numbers,
    count(*) FILTER (points != due) AS odd_points,
    count(*) FILTER (finish IS NULL OR points IS NULL) AS incomplete_rows,
    repeated_drivers + repeated_grid_slots + repeated_numbers + odd_points + incomplete_rows = 0
        AS clean
FROM counted GROUP BY series_id, season, round_no
"""

MERGED_MASTER = f"""
WITH batch AS (
    FROM ({CONFORMED_MANUAL_RESULTS})
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY series_id, season, round_no, driver)
), merged AS (
    SELECT 'kept' AS outcome, row_id AS source_id, *
    FROM results_history ANTI JOIN batch USING (series_id, season, round_no, driver)
    UNION ALL BY NAME
    SELECT 'updated' AS outcome, entry_id AS source_id, *
    FROM batch SEMI JOIN results_history USING (series_id, season, round_no, driver)
    UNION ALL BY NAME
    SELECT 'inserted' AS outcome, entry_id AS source_id, *
    FROM batch ANTI JOIN results_history USING (series_id, season, round_no, driver)
)
SELECT outcome, source_id, series_id, season, round_no, driver, team, finish_position, points, dnf
FROM merged
"""

SEASON_FOLDERS = f"""
WITH stored AS MATERIALIZED ({CLEAN_RESULTS}),
    verdicts AS MATERIALIZED ({scorecard_sql("FROM stored")})
SELECT series_id, season, passed AS verified, count(*) AS records,
    count(DISTINCT round_no) AS races, coalesce(sum(points), 0) AS total_points
FROM stored JOIN verdicts USING (series_id, season)
GROUP BY ALL
"""

_LANDED_BY_ATTEMPT = {
    1: "fetched_at < make_timestamptz(season + 1, 1, 1, 0, 0, 0, 'UTC')",
    2: "fetched_at < make_timestamptz(season + 1, 7, 1, 0, 0, 0, 'UTC')",
    3: "true",
}

_ATTEMPTS = " UNION ALL ".join(
    f"SELECT {attempt} AS attempts, * FROM ({scorecard_sql(clean_results_sql(predicate))})"
    for attempt, predicate in _LANDED_BY_ATTEMPT.items()
)

FINAL_ATTEMPTS = f"""
SELECT series_id, season, attempts, passed AS verified, total_records AS records, overall_score
FROM ({_ATTEMPTS}) WHERE passed OR attempts = 3
QUALIFY attempts = min(attempts) OVER (PARTITION BY series_id, season)
"""
