"""DuckDB SQL reference implementations of the feature queries, used as test oracles."""

from itertools import combinations

from chequered.features.definitions import FEATURES, STAGES
from chequered.quality.sql import INPUT_CHECK


def _driver_form_sql(table: str) -> str:
    return f"""
SELECT row_id,
    coalesce(avg(finish_position) OVER w, 10) AS driver_avg_position_last5,
    coalesce(avg(points) OVER w, 2) AS driver_avg_points_last5,
    coalesce(avg(dnf) OVER w, 0.1) AS driver_dnf_rate_last5
FROM {table}
WINDOW w AS (PARTITION BY series_id, driver, {_isolate_nulls_sql("driver")}
    ORDER BY season, round_no, row_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""


def _circuit_history_sql(table: str) -> str:
    return f"""
SELECT row_id,
    coalesce(avg(finish_position) OVER w, 10) AS driver_circuit_avg_position,
    coalesce(avg(points) OVER w, 0) AS driver_circuit_avg_points,
    (count(*) OVER w)::INT AS driver_circuit_appearances
FROM {table}
WINDOW w AS (PARTITION BY series_id, driver, circuit_id, {_isolate_nulls_sql("driver || circuit_id")}
    ORDER BY season, round_no, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def _season_to_date_sql(table: str) -> str:
    return f"""
SELECT row_id,
    coalesce(sum(points) OVER w, 0) AS season_points_total,
    coalesce(avg(finish_position) OVER w, 10) AS season_avg_position,
    (count(*) OVER w)::INT AS season_races_completed,
    (count(*) FILTER (finish_position <= 3) OVER w)::INT AS season_podiums,
    (count(*) FILTER (finish_position = 1) OVER w)::INT AS season_wins
FROM {table}
WINDOW w AS (PARTITION BY series_id, season, driver, {_isolate_nulls_sql("driver")}
    ORDER BY round_no, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def _isolate_nulls_sql(key: str) -> str:
    """Return an expression that puts each row with a null `key` in its own window partition."""
    return f"CASE WHEN ({key}) IS NULL THEN row_id END"


def _pre_race_standings_sql(entity_col: str) -> str:
    """Build standings by joining each race to its season's earlier results: slow, easy to verify."""
    return f"""
SELECT race.series_id, race.season, race.round_no, {entity_col},
    sum(coalesce(points, 0)) AS points_before,
    avg(finish_position) AS avg_position_before, avg(dnf) AS dnf_rate_before,
    row_number() OVER (PARTITION BY race.series_id, race.season, race.round_no
        ORDER BY points_before DESC, {entity_col})::INT AS standing
FROM (SELECT DISTINCT series_id, season, round_no FROM results_history) race
JOIN results_history past ON past.series_id = race.series_id AND past.season = race.season
    AND past.round_no < race.round_no
WHERE {entity_col} IS NOT NULL
GROUP BY race.series_id, race.season, race.round_no, {entity_col}
"""


DRIVER_FORM = _driver_form_sql("results_history")

CIRCUIT_HISTORY = _circuit_history_sql("results_history")

SEASON_TO_DATE = _season_to_date_sql("results_history")

RACES_SINCE_DNF = """
SELECT row_id,
    (count(driver) FILTER (dnf != 1) OVER (
        PARTITION BY series_id, driver, retirements ORDER BY season, round_no, row_id
    ))::INT AS races_since_dnf
FROM (
    SELECT *, count(*) FILTER (dnf = 1) OVER (
        PARTITION BY series_id, driver ORDER BY season, round_no, row_id) AS retirements
    FROM results_history
)
"""

TEAM_FORM = f"""
SELECT row_id,
    coalesce(avg(finish_position) OVER w, 10) AS team_avg_position_last5,
    coalesce(avg(points) OVER w, 3) AS team_avg_points_last5,
    coalesce(avg(dnf) OVER w, 0.1) AS team_dnf_rate_last5
FROM results_history
WINDOW w AS (PARTITION BY series_id, season, team, {_isolate_nulls_sql("team")}
    ORDER BY round_no, driver NULLS LAST, row_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""

CIRCUIT_TYPE_FLAGS = """
SELECT row_id,
    (count(*) FILTER (circuit_type = 'street') > 0)::INT AS circuit_type_street,
    (count(*) FILTER (circuit_type = 'high_speed') > 0)::INT AS circuit_type_high_speed,
    (circuit_type_street + circuit_type_high_speed = 0)::INT AS circuit_type_traditional
FROM results_history LEFT JOIN circuit_keywords ON contains(circuit_id, keyword)
GROUP BY row_id
"""

QUALIFYING_FEATURES = """
SELECT row_id,
    quali_position - min(quali_position) OVER (PARTITION BY series_id, season, round_no)
        AS quali_delta_from_pole,
    coalesce(grid_position - quali_position, 0) AS grid_penalty
FROM results_history
"""

STANDINGS_BEFORE_EACH_ROUND = f"""
SELECT series_id, season, round_no, driver, points_before, standing,
    coalesce(present, false) AS entered
FROM ({_pre_race_standings_sql("driver")})
LEFT JOIN (
    SELECT DISTINCT series_id, season, round_no, driver, true AS present FROM results_history
) USING (series_id, season, round_no, driver)
"""

CHAMPIONSHIP_POSITION = f"""
SELECT row_id, coalesce(standing, 20) AS championship_position
FROM results_history
LEFT JOIN ({_pre_race_standings_sql("driver")}) USING (series_id, season, round_no, driver)
"""

TEAM_SEASON_TO_DATE = f"""
SELECT series_id, season, round_no, team, coalesce(points_before, 0) AS points_before,
    avg_position_before, dnf_rate_before, standing
FROM (SELECT DISTINCT series_id, season, round_no, team FROM results_history WHERE team NOT NULL)
LEFT JOIN ({_pre_race_standings_sql("team")}) USING (series_id, season, round_no, team)
"""

FORM_GUIDE = f"""
SELECT row_id, series_id, season, round_no, driver, form.* EXCLUDE (row_id),
    season_points_total, championship_position
FROM results_history
JOIN ({DRIVER_FORM}) form USING (row_id)
JOIN ({SEASON_TO_DATE}) USING (row_id)
JOIN ({CHAMPIONSHIP_POSITION}) USING (row_id)
"""

LEAK_FREE_FEATURES = f"""
WITH streaks AS (
    SELECT series_id, driver, season, round_no,
        lag(arg_max(races_since_dnf, row_id)) OVER (
            PARTITION BY series_id, driver ORDER BY season, round_no) AS streak
    FROM results_history JOIN ({RACES_SINCE_DNF}) USING (row_id)
    GROUP BY series_id, driver, season, round_no
), outings AS (
    SELECT *, dense_rank() OVER (PARTITION BY series_id, season, team ORDER BY round_no) AS outing
    FROM results_history
), team_form AS (
    SELECT own.row_id, avg(past.finish_position) AS place, avg(past.points) AS scored,
        avg(past.dnf) AS retired
    FROM outings own JOIN outings past USING (series_id, season, team)
    WHERE own.outing - past.outing BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT row_id, coalesce(streak, 0) AS streak_before,
    coalesce(place, 10) AS team_avg_position_before,
    coalesce(scored, 3) AS team_avg_points_before,
    coalesce(retired, 0.1) AS team_dnf_rate_before
FROM results_history
LEFT JOIN streaks USING (series_id, driver, season, round_no)
LEFT JOIN team_form USING (row_id)
"""


def _recent_visits_sql(entity_col: str) -> str:
    return f"""
SELECT own.row_id, count(past.finish_position) AS {entity_col}_visits,
    avg(past.finish_position) AS {entity_col}_avg_position
FROM results_history own
LEFT JOIN results_history past ON past.series_id = own.series_id
    AND past.circuit_id = own.circuit_id AND past.{entity_col} = own.{entity_col}
    AND past.season BETWEEN own.season - 3 AND own.season - 1
GROUP BY ALL
"""


RECENT_CIRCUIT_FORM = f"""
FROM ({_recent_visits_sql("driver")}) JOIN ({_recent_visits_sql("team")}) USING (row_id)
"""

RACE_CONTEXT_FEATURES = """
SELECT row_id,
    CASE WHEN grid_position IS NULL THEN NULL WHEN grid_position IN (1, 2) THEN 'front_row'
        WHEN grid_position BETWEEN 3 AND 5 THEN 'top_5'
        WHEN grid_position BETWEEN 6 AND 10 THEN 'top_10' ELSE 'back' END AS start_group,
    round_no / 24 AS season_progress,
    least(q1_time, q2_time, q3_time)
        - min(least(q1_time, q2_time, q3_time)) OVER (PARTITION BY series_id, season, round_no)
        AS pole_gap_seconds,
    EXISTS (
        FROM results_history past
        WHERE past.series_id = own.series_id AND past.driver = own.driver
            AND past.circuit_id = own.circuit_id AND past.season = own.season - 1
            AND past.finish_position = 1
    )::INT AS won_here_last_season
FROM results_history own
"""

NEXT_RACE_FEATURES = f"""
WITH next_race AS (
    FROM remaining_events
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY season, round_no) = 1
), entries AS (
    SELECT series_id, driver, season, round_no, circuit_id,
        (SELECT coalesce(max(row_id), 0) FROM results_history)
            + row_number() OVER (ORDER BY series_id, driver) AS row_id
    FROM driver_standings JOIN next_race USING (series_id)
), extended AS (
    SELECT past.* FROM results_history past JOIN next_race USING (series_id)
    WHERE (past.season, past.round_no) < (next_race.season, next_race.round_no)
    UNION ALL BY NAME FROM entries
)
SELECT * EXCLUDE (row_id, circuit_id) FROM entries
JOIN ({_driver_form_sql("extended")}) USING (row_id)
JOIN ({_circuit_history_sql("extended")}) USING (row_id)
JOIN ({_season_to_date_sql("extended")}) USING (row_id)
"""

FEATURE_TABLE = f"""
SELECT row_id, series_id, season, round_no, grid_position, quali_position, finish_position,
    {", ".join(FEATURES)}
FROM results_history
JOIN ({DRIVER_FORM}) USING (row_id)
JOIN ({RACES_SINCE_DNF}) USING (row_id)
JOIN ({TEAM_FORM}) USING (row_id)
JOIN ({CIRCUIT_HISTORY}) USING (row_id)
JOIN ({CIRCUIT_TYPE_FLAGS}) USING (row_id)
JOIN ({SEASON_TO_DATE}) USING (row_id)
JOIN ({QUALIFYING_FEATURES}) USING (row_id)
JOIN ({CHAMPIONSHIP_POSITION}) USING (row_id)
"""

NEWEST_RACE_FEATURES = f"""
SELECT * EXCLUDE (grid_position, quali_position, finish_position) FROM ({FEATURE_TABLE})
QUALIFY rank() OVER (PARTITION BY series_id ORDER BY season DESC, round_no DESC) = 1
"""

FEATURE_VALUES = f"""
FROM (
    SELECT row_id, series_id, season, {", ".join(f"{f}::DOUBLE AS {f}" for f in FEATURES)}
    FROM ({FEATURE_TABLE})
) UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(FEATURES)}))
"""


def _pearson_sql(col_a: str, col_b: str) -> str:
    """Build a Pearson correlation over the rows where both columns are non-null.

    If either column is constant on those rows, the result is null rather than NaN or rounding noise.
    """
    not_null_filter = f"FILTER ({col_a} + {col_b} IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({col}) {not_null_filter} < max({col}) {not_null_filter}"
        for col in (col_a, col_b)
    )
    return f"CASE WHEN {has_variance} THEN corr({col_a}, {col_b}) END"


_HEALTH_AGGREGATES = """
    count(*) - count(x) AS null_rows, null_rows / count(*) AS null_share, avg(x) AS mean,
    var_samp(x) AS variance, null_share > 0.15 AS too_many_nulls,
    coalesce(var_samp(x) < 0.01, false) AS low_variance"""

_FEATURE_PAIRS = list(combinations(sorted(FEATURES), 2))

_PAIRED_VALUES = f"""
SELECT series_id, unnest({[a for a, _ in _FEATURE_PAIRS]}) AS feature_a,
    unnest({[b for _, b in _FEATURE_PAIRS]}) AS feature_b,
    unnest([{", ".join(a for a, _ in _FEATURE_PAIRS)}]) AS a,
    unnest([{", ".join(b for _, b in _FEATURE_PAIRS)}]) AS b
FROM ({FEATURE_TABLE})
"""

FEATURE_HEALTH = (
    f"SELECT feature, {_HEALTH_AGGREGATES} FROM ({FEATURE_VALUES}) GROUP BY feature"
)

FEATURE_CORRELATION = f"""
SELECT feature_a, feature_b, count(a + b) AS n_rows, {_pearson_sql("a", "b")} AS r,
    coalesce(abs(r) > 0.95, false) AS redundant
FROM ({_PAIRED_VALUES}) GROUP BY feature_a, feature_b
"""

_FEATURE_STAGE_VALUES = ", ".join(
    f"{(f, stage)}" for stage, names in STAGES.items() for f in names
)

FEATURE_STAGE_SUMMARY = f"""
WITH health AS (
    SELECT series_id, feature, {_HEALTH_AGGREGATES} FROM ({FEATURE_VALUES}) GROUP BY series_id, feature
), redundant AS (
    SELECT series_id FROM ({_PAIRED_VALUES})
    GROUP BY series_id, feature_a, feature_b HAVING abs({_pearson_sql("a", "b")}) > 0.95
), stages AS (
    SELECT series_id, 'loading' AS stage, 0 AS issues, warnings FROM ({INPUT_CHECK})
    UNION ALL
    SELECT series_id, stage, count(*) FILTER (too_many_nulls),
        count(*) FILTER (low_variance AND stage = 'momentum')
    FROM health JOIN (VALUES {_FEATURE_STAGE_VALUES}) stage_of (feature, stage) USING (feature)
    GROUP BY ALL
    UNION ALL
    SELECT series_id, 'final', bool_or(too_many_nulls)::INT,
        bool_or(low_variance)::INT + (series_id IN (FROM redundant))::INT
    FROM health GROUP BY series_id
)
SELECT *, issues = 0 AS passed FROM stages
"""

LEAK_AUDIT = f"""
SELECT series_id, count(*) AS n_rows,
    count(team) FILTER (team_saw_race) AS teammate_leak_rows,
    count(driver) FILTER (driver_saw_race) AS repeat_leak_rows,
    {_pearson_sql("races_since_dnf", "finish_position")} AS streak_r,
    {_pearson_sql("streak_before", "finish_position")} AS streak_before_r
FROM (
    SELECT *,
        round_no = lag(round_no) OVER (PARTITION BY series_id, season, team
            ORDER BY round_no, driver NULLS LAST, row_id) AS team_saw_race,
        round_no = lag(round_no) OVER (PARTITION BY series_id, season, driver
            ORDER BY round_no, row_id) AS driver_saw_race
    FROM results_history
)
JOIN ({RACES_SINCE_DNF}) USING (row_id)
JOIN ({LEAK_FREE_FEATURES}) USING (row_id)
GROUP BY series_id
"""
