"""DuckDB reference SQL that applies the cleaning rules to the input tables, used in tests."""


def parse_double_sql(expr: str) -> str:
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"IF(regexp_full_match({expr}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def parse_int_sql(expr: str) -> str:
    return f"TRY_CAST(trunc({parse_double_sql(expr)}) AS INT)"


RACE_CALENDAR = """
SELECT series_id, season, round_no, event_name, event_location, country, event_date
FROM event_schedule
WHERE event_format IS DISTINCT FROM 'testing'
QUALIFY row_number() OVER (PARTITION BY series_id, season, round_no ORDER BY src_ordinal) = 1
"""


def clean_results_sql(predicate: str) -> str:
    """Build a query that cleans the race and qualifying rows matching `predicate`."""
    return f"""
WITH race AS (
    SELECT *, coalesce(abbreviation, 'UNK') AS driver FROM race_results WHERE {predicate}
    QUALIFY row_number() OVER (
        PARTITION BY series_id, season, round_no, driver ORDER BY src_ordinal) = 1
), quali AS (
    SELECT *, abbreviation AS driver FROM quali_results WHERE {predicate}
    QUALIFY row_number() OVER (
        PARTITION BY series_id, season, round_no, driver ORDER BY src_ordinal) = 1
), cleaned AS (
    SELECT series_id, season, round_no,
        coalesce(event_name, 'Unknown') AS circuit,
        coalesce(event_location, 'Unknown') AS circuit_id,
        coalesce(country, 'Unknown') AS country,
        driver,
        coalesce({parse_int_sql("driver_number")}, 0) AS driver_number,
        coalesce(full_name, '') AS full_name,
        coalesce(team, team_name, 'Unknown') AS team,
        coalesce(team_color, '') AS team_color,
        coalesce({parse_int_sql("grid_position")}, 20) AS grid_position,
        coalesce({parse_int_sql("quali_position")}, 20) AS quali_position,
        CASE WHEN race_position IS NOT NULL AND lower(status) IN ('finished', '+1 lap', '+2 laps')
            THEN {parse_int_sql("race_position")} ELSE 22 END AS finish_position,
        CASE WHEN points IS NULL THEN 0 ELSE {parse_double_sql("points")} END AS points,
        coalesce(status, 'Unknown') AS status,
        fastest_lap_us / 1e6 AS fastest_lap,
        q1_us / 1e6 AS q1_time, q2_us / 1e6 AS q2_time, q3_us / 1e6 AS q3_time
    FROM race
    JOIN ({RACE_CALENDAR}) USING (series_id, season, round_no)
    LEFT JOIN quali USING (series_id, season, round_no, driver)
    LEFT JOIN team_aliases ON team_alias = coalesce(team_name, 'Unknown')
)
SELECT *, CASE WHEN finish_position >= 20 THEN 1 ELSE 0 END AS dnf FROM cleaned
"""


CLEAN_RESULTS = clean_results_sql("true")
