"""DuckDB reference queries used to test the deterministic projection queries."""

_RACE_POINTS = "[25, 18, 15, 12, 10, 8, 6, 4, 2, 1]"


def _scores(
    drivers_table: str = "driver_standings", events_table: str = "remaining_events"
) -> str:
    return f"""
SELECT series_id, round_no, sprint, driver, team, list_rank,
    list_rank + coalesce(team_offset, 0) + coalesce(CASE circuit_type
        WHEN 'street' THEN circuit_offsets.street
        WHEN 'high_speed' THEN circuit_offsets.high_speed
        WHEN 'traditional' THEN circuit_offsets.traditional END, 0) AS raw_score,
    greatest(1, least(20, raw_score)) AS score
FROM {drivers_table} JOIN {events_table} USING (series_id) LEFT JOIN team_offsets USING (series_id, team)
"""


def race_results_sql(
    drivers_table: str = "driver_standings", events_table: str = "remaining_events"
) -> str:
    return f"""
SELECT series_id, round_no,
    row_number() OVER (PARTITION BY series_id, round_no ORDER BY score, list_rank, driver)::INT
        AS place,
    driver, team, {_RACE_POINTS}[place]::DOUBLE AS race_points,
    IF(sprint AND place <= 8, 9 - place, 0)::DOUBLE AS sprint_points
FROM ({_scores(drivers_table, events_table)}) QUALIFY place <= 10
"""


def final_standings_sql(
    standings_table: str, results_sql: str, entrant_col: str, select_cols: str
) -> str:
    return f"""
SELECT series_id, {select_cols}, points AS current_points, coalesce(gain, 0) AS points_gain,
    points + points_gain AS predicted_final_points,
    row_number() OVER (
        PARTITION BY series_id ORDER BY predicted_final_points DESC, list_rank, {entrant_col}
    )::INT AS final_position,
    max(predicted_final_points) OVER (PARTITION BY series_id) - predicted_final_points
        AS gap_to_leader
FROM {standings_table} LEFT JOIN (
    SELECT series_id, {entrant_col}, sum(race_points + sprint_points) AS gain
    FROM ({results_sql}) GROUP BY ALL
) USING (series_id, {entrant_col})
"""


EXPECTED_SCORES = (
    f"SELECT series_id, round_no, driver, raw_score, score FROM ({_scores()})"
)

EXPECTED_RACE_RESULTS = race_results_sql()

EXPECTED_DRIVER_STANDINGS = final_standings_sql(
    "driver_standings", EXPECTED_RACE_RESULTS, "driver", "driver, full_name, team"
)

EXPECTED_TEAM_STANDINGS = final_standings_sql(
    "team_standings", EXPECTED_RACE_RESULTS, "team", "team"
)

CURRENT_LEADERS = """
SELECT series_id, (row_number() OVER w)::INT AS line_no, driver, full_name, team, points,
    first(points) OVER w - points AS gap
FROM driver_standings
WINDOW w AS (PARTITION BY series_id ORDER BY list_rank, driver) QUALIFY line_no <= 5
"""

CHAMPION_MARGIN = f"""
WITH final_table AS ({EXPECTED_DRIVER_STANDINGS}), today AS ({CURRENT_LEADERS})
SELECT series_id, winner.driver AS champion, winner.team AS champion_team,
    winner.predicted_final_points AS champion_points, beaten.driver AS runner_up,
    beaten.gap_to_leader AS margin, chaser.gap AS current_gap,
    leader.driver = winner.driver AS leader_holds
FROM (FROM final_table WHERE final_position = 1) winner
LEFT JOIN (FROM final_table WHERE final_position = 2) beaten USING (series_id)
JOIN (FROM today WHERE line_no = 1) leader USING (series_id)
LEFT JOIN (FROM today WHERE line_no = 2) chaser USING (series_id)
"""

TITLE_CONTENTION = """
SELECT series_id, driver, available AS points_available, points + available AS max_points,
    best_rival_points, coalesce(max_points >= best_rival_points, true) AS in_contention,
    coalesce(points > best_rival_points + available, true) AS clinched
FROM (
    SELECT *,
        (SELECT coalesce(sum(25 + 8 * sprint::INT), 0)::DOUBLE FROM remaining_events
            WHERE series_id = own.series_id) AS available,
        (SELECT max(points) FROM driver_standings
            WHERE series_id = own.series_id AND driver != own.driver) AS best_rival_points
    FROM driver_standings own
)
"""

PROJECTION_BACKTEST = f"""
WITH results AS (
    SELECT series_id, season, round_no, driver, coalesce(points, 0) AS points
    FROM results_history WHERE driver IS NOT NULL AND season < 2025
), cuts AS (
    SELECT series_id, season, list_reverse_sort(list(DISTINCT round_no))[5] AS cut_round
    FROM results GROUP BY ALL HAVING cut_round IS NOT NULL
), totals AS (
    SELECT series_id, season, cut_round, driver, sum(points) AS at_end,
        sum(points) FILTER (round_no <= cut_round) AS at_cut
    FROM results JOIN cuts USING (series_id, season) GROUP BY series_id, season, cut_round, driver
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY series_id, season ORDER BY at_cut DESC, driver) AS place
    FROM totals
)
SELECT series_id, season, cut_round, first(driver ORDER BY place) AS leader,
    first(driver ORDER BY at_end DESC, driver) AS champion, leader = champion AS leader_won,
    avg(abs(at_cut + 4 * coalesce({_RACE_POINTS}[place], 0) - at_end)) AS points_mae
FROM ranked GROUP BY series_id, season, cut_round
"""

# CTEs that define the updated standings (`updated`) and the remaining events (`to_run`).
AFTER_NEW_RACES = """
WITH counted AS (
    FROM manual_results SEMI JOIN remaining_events USING (series_id, season, round_no)
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY series_id, season, round_no, driver)
), added AS (
    SELECT series_id, driver, sum(points) AS scored, last(team ORDER BY entry_id) AS last_team
    FROM counted GROUP BY ALL
), totals AS (
    SELECT series_id, driver, coalesce(scored, 0) AS points_added,
        coalesce(points, 0) + points_added AS total, list_rank AS old_rank,
        IF(list_rank IS NULL, last_team, team) AS team
    FROM driver_standings FULL JOIN added USING (series_id, driver)
), updated AS (
    SELECT series_id, driver, team, points_added, total AS points, old_rank IS NULL AS inserted,
        row_number() OVER (PARTITION BY series_id ORDER BY total DESC, old_rank, driver)::INT
            AS list_rank
    FROM totals
), to_run AS (
    FROM remaining_events ANTI JOIN manual_results USING (series_id, season, round_no)
)"""

UPDATED_STANDINGS = f"""{AFTER_NEW_RACES}
SELECT * EXCLUDE (team),
    (SELECT count(*) FROM to_run WHERE series_id = updated.series_id) AS races_left
FROM updated
"""
