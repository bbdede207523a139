"""DuckDB reference queries over the input tables, used to test the streaming jobs' final output."""

from chequered.ingest.cleaning_sql import CLEAN_RESULTS, parse_int_sql
from chequered.projection.sql import (
    AFTER_NEW_RACES,
    final_standings_sql,
    race_results_sql,
)

RACE_HEALTH = f"""
SELECT series_id, season, round_no, count(*) AS field_size,
    count(*) - count(finish_position) AS null_finishes, avg(dnf) AS dnf_rate,
    field_size < 15 AS short_field, dnf_rate > 0.4 AS high_dnf
FROM ({CLEAN_RESULTS}) GROUP BY series_id, season, round_no
"""

RACE_QUALI_PAIRS = f"""
WITH race AS (
    SELECT *, coalesce(abbreviation, 'UNK') AS driver FROM race_results
    QUALIFY row_number() OVER (
        PARTITION BY series_id, season, round_no, driver ORDER BY src_ordinal) = 1
), quali AS (
    SELECT *, abbreviation AS driver FROM quali_results
    QUALIFY row_number() OVER (
        PARTITION BY series_id, season, round_no, driver ORDER BY src_ordinal) = 1
)
SELECT series_id, season, round_no, driver, race.src_ordinal AS race_ordinal,
    quali.src_ordinal AS quali_ordinal,
    coalesce({parse_int_sql("quali_position")}, 20) AS quali_position,
    coalesce(quali.fetched_at > race.fetched_at, false) AS quali_landed_later
FROM race LEFT JOIN quali USING (series_id, season, round_no, driver)
"""

DAILY_ARRIVALS = """
SELECT landed_on, count(*) AS n_rows, count(DISTINCT (series_id, season, round_no)) AS races,
    count(*) - count(race_date) AS undated_rows,
    count(*) FILTER (landed_on - race_date > 7) AS late_rows,
    max(landed_on - race_date)::INT AS max_delay_days
FROM (
    SELECT DISTINCT src_ordinal, series_id, season, round_no,
        (fetched_at AT TIME ZONE 'UTC')::DATE AS landed_on
    FROM race_results
)
LEFT JOIN (
    SELECT series_id, season, round_no, max(event_date) AS race_date
    FROM event_schedule GROUP BY ALL
) USING (series_id, season, round_no)
GROUP BY landed_on
"""

LIVE_STANDINGS = """
WITH counted AS (
    FROM results_history WHERE driver IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY series_id, season, round_no, driver)
), totals AS (
    SELECT series_id, season, driver, count(*) AS races, sum(coalesce(points, 0)) AS points,
        count(*) FILTER (finish_position = 1) AS wins
    FROM counted GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY series_id, season ORDER BY points DESC, driver)::INT
        AS standing,
    max(points) OVER (PARTITION BY series_id, season) - points AS gap_to_leader
FROM totals
"""

CURRENT_FORM = """
SELECT series_id, driver, count(*) AS entries, arg_min(season, age) AS last_season,
    arg_min(round_no, age) AS last_round,
    coalesce(avg(finish_position) FILTER (age <= 5), 10) AS avg_position,
    coalesce(avg(points) FILTER (age <= 5), 2) AS avg_points,
    avg(dnf) FILTER (age <= 5) AS dnf_rate,
    coalesce(min(age) FILTER (dnf = 1) - 1, count(*)) AS streak
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY series_id, driver ORDER BY season DESC, round_no DESC, row_id DESC) AS age
    FROM results_history WHERE driver IS NOT NULL
)
GROUP BY series_id, driver
"""

UPDATED_PROJECTION = f"""{AFTER_NEW_RACES}
SELECT * EXCLUDE (gap_to_leader)
FROM ({final_standings_sql("updated", race_results_sql("updated", "to_run"), "driver", "driver, team")})
"""
