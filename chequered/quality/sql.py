"""DuckDB reference SQL over the input tables, used to test the data quality queries."""

from chequered.ingest.cleaning_sql import CLEAN_RESULTS


def _quality_check_ctes(results_sql: str) -> str:
    """Build the shared CTEs that define `suspects` and `findings`."""
    return f"""
WITH results AS MATERIALIZED ({results_sql}), seasons AS (
    SELECT DISTINCT series_id, season, IF(expected > 0, expected, 20)::BIGINT AS due
    FROM event_schedule LEFT JOIN expected_races USING (series_id, season)
), rounds AS (
    SELECT series_id, season, due, round_no, count(*) AS field, avg(dnf) AS dnf_rate
    FROM results JOIN seasons USING (series_id, season) GROUP BY ALL
), suspects AS (
    SELECT series_id, season, 'excess_entries' AS rule, driver AS subject, count(*) AS observed
    FROM results JOIN seasons USING (series_id, season)
    GROUP BY series_id, season, driver, due HAVING observed > due + 3
    UNION ALL
    SELECT series_id, season, 'team_size', team, count(DISTINCT driver) AS observed
    FROM results GROUP BY ALL HAVING observed > 5
    UNION ALL
    SELECT series_id, season, 'unpaid_top10', driver, count(*)
    FROM results WHERE finish_position <= 10 AND points = 0 AND dnf = 0 GROUP BY ALL
), findings AS (
    SELECT series_id, season, 'no_data' AS rule, 0 AS round_no, 'issue' AS severity,
        0::DOUBLE AS observed
    FROM seasons ANTI JOIN results USING (series_id, season)
    UNION ALL
    SELECT series_id, season, 'few_races', 0, 'issue', count(*)
    FROM rounds GROUP BY series_id, season, due HAVING count(*) < floor(0.75 * due)
    UNION ALL
    SELECT series_id, season, 'short_round', round_no, 'issue', field FROM rounds WHERE field < 15
    UNION ALL
    SELECT series_id, season, 'short_rounds', 0, 'issue', count(*)
    FROM rounds WHERE field < 15 GROUP BY series_id, season
    UNION ALL
    SELECT series_id, season, 'missing_finish', 0, 'issue',
        (count(*) - count(finish_position)) / count(*) AS missing
    FROM results GROUP BY series_id, season HAVING missing > 0.1
    UNION ALL
    SELECT series_id, season, 'high_dnf', 0, 'warning', count(*)
    FROM rounds WHERE dnf_rate > 0.4 GROUP BY series_id, season, due HAVING count(*) > 0.3 * due
    UNION ALL
    SELECT series_id, season, rule, 0, IF(rule = 'excess_entries', 'issue', 'warning'),
        IF(rule = 'unpaid_top10', sum(observed), count(*))
    FROM suspects GROUP BY series_id, season, rule
)"""


def scorecard_sql(results_sql: str) -> str:
    return f"""{_quality_check_ctes(results_sql)}, profile AS (
    SELECT series_id, season, due, count(round_no) AS total_records,
        count(DISTINCT round_no) AS total_races, count(DISTINCT driver) AS unique_drivers,
        count(DISTINCT team) AS unique_teams, count(DISTINCT circuit) AS unique_circuits,
        array_to_string(list_sort(list_distinct(list(round_no))), ',') AS races_collected,
        count(finish_position) AS finishes, avg(dnf) AS avg_dnf_rate
    FROM seasons LEFT JOIN results USING (series_id, season) GROUP BY series_id, season, due
), counts AS (
    SELECT series_id, season, count(*) FILTER (severity = 'issue') AS issues,
        count(*) FILTER (severity = 'warning') AS warnings
    FROM seasons LEFT JOIN findings USING (series_id, season) GROUP BY ALL
)
SELECT series_id, season, total_records, total_races, unique_drivers, unique_teams,
    unique_circuits, coalesce(races_collected, '') AS races_collected, issues, warnings,
    nullif(total_races, 0) / due AS race_completion,
    total_records / nullif(total_races, 0) AS avg_drivers_per_race,
    finishes / nullif(total_records, 0) AS data_completeness,
    avg_dnf_rate,
    CASE WHEN total_records > 0
        THEN round(greatest(0, 100 * race_completion - 15 * issues - 5 * warnings), 6)
    END AS overall_score,
    issues = 0 AND overall_score >= 70 AS passed,
    issues > 0 AS retry_recommended
FROM profile JOIN counts USING (series_id, season)
"""


SEASON_FINDINGS = f"{_quality_check_ctes(CLEAN_RESULTS)} FROM findings"

SUSPECT_ENTRIES = f"{_quality_check_ctes(CLEAN_RESULTS)} FROM suspects"

SEASON_SCORECARD = scorecard_sql(CLEAN_RESULTS)

COLLECTION_SUMMARY = f"""
SELECT series_id, count(*) AS seasons, count(*) FILTER (passed) AS passed_seasons,
    count(*) FILTER (NOT passed) AS failed_seasons, sum(total_races)::BIGINT AS total_races,
    sum(total_records)::BIGINT AS total_records, avg(overall_score) AS avg_score
FROM ({SEASON_SCORECARD}) WHERE total_records > 0 GROUP BY ALL
"""

INPUT_CHECK = """
SELECT series_id, count(*) AS n_rows, count(DISTINCT (season, round_no)) AS races,
    n_rows - count(driver) AS null_drivers, n_rows - count(team) AS null_teams,
    n_rows - count(finish_position) AS null_finishes,
    n_rows < 1000 AS few_rows, races < 50 AS few_races,
    few_rows::INT + few_races::INT + (null_drivers + null_teams + null_finishes > 0)::INT
        AS warnings
FROM results_history GROUP BY series_id
"""

_DISTINCT_COUNTS = """
    count(DISTINCT (series_id, season, round_no)) AS races,
    count(DISTINCT (series_id, driver)) FILTER (driver IS NOT NULL) AS drivers,
    count(DISTINCT (series_id, team)) FILTER (team IS NOT NULL) AS teams"""

OVERVIEW = f"""
SELECT count(*) AS n_rows, count(DISTINCT series_id) AS series, count(DISTINCT season) AS seasons,
    {_DISTINCT_COUNTS}, count(DISTINCT circuit) AS circuits,
    min(season) AS first_season, max(season) AS last_season,
    coalesce(array_to_string(list_sort(list(DISTINCT season)), ','), '') AS season_list
FROM results_history
"""

EXACT_SEASON_COUNTS = f"""
SELECT coalesce(season::VARCHAR, 'all') AS scope, count(*) AS n_rows, {_DISTINCT_COUNTS}
FROM results_history GROUP BY ROLLUP (season)
"""

SEASON_BREAKDOWN = """
SELECT series_id, season, count(DISTINCT round_no) AS races, count(driver) AS records,
    coalesce(sum(points), 0) AS total_points
FROM results_history GROUP BY ALL
"""

LATEST_RACE_TOP_TEN = """
SELECT series_id,
    row_number() OVER (PARTITION BY series_id ORDER BY finish_position, row_id)::INT AS line_no,
    season, round_no, driver, full_name, team, finish_position, points
FROM (
    FROM results_history
    QUALIFY rank() OVER (PARTITION BY series_id ORDER BY season DESC, round_no DESC) = 1
)
QUALIFY line_no <= 10
"""

STANDINGS_RECONCILIATION = """
WITH counted AS (
    FROM results_history
    WHERE season = 2025 AND driver IS NOT NULL
        AND series_id IN (SELECT series_id FROM driver_standings)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY series_id, round_no, driver)
), scored AS (
    SELECT series_id, driver, sum(coalesce(points, 0)) AS result_points FROM counted GROUP BY ALL
)
SELECT series_id, driver, points AS listed_points, result_points,
    points - result_points AS difference,
    CASE WHEN points IS NULL THEN 'unlisted' WHEN result_points IS NULL THEN 'no_results'
        WHEN abs(difference) < 0.000001 THEN 'equal' ELSE 'differs' END AS verdict
FROM driver_standings FULL JOIN scored USING (series_id, driver)
"""
