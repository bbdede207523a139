"""DuckDB reference SQL used to test the model queries that have exact results."""

from chequered.features.sql import FEATURE_TABLE
from chequered.model.encoding import NUMERIC_INPUTS

SPLIT_EXPR = """CASE WHEN season <= 2023 THEN 'train' WHEN season = 2024 THEN 'validation'
    WHEN season = 2025 THEN 'test' END"""

LABEL_CODES = """
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY series_id, label NULLS LAST) - 1 AS code,
    series_id, label
FROM (
    SELECT 'driver' AS kind, series_id, driver AS label FROM results_history
    UNION SELECT 'team', series_id, team FROM results_history
)
"""

TRAINING_MATRIX = f"""
SELECT row_id, {SPLIT_EXPR} AS split, finish_position::DOUBLE AS label,
    {", ".join(f"coalesce({name}, avg({name}) OVER ()) AS {name}" for name in NUMERIC_INPUTS)},
    (dense_rank() OVER (ORDER BY series_id, driver NULLS LAST) - 1)::DOUBLE AS driver_encoded,
    (dense_rank() OVER (ORDER BY series_id, team NULLS LAST) - 1)::DOUBLE AS team_encoded
FROM ({FEATURE_TABLE}) JOIN (SELECT row_id, driver, team FROM results_history) USING (row_id)
"""

TRAINING_MATRIX_CHECK = f"""
SELECT count(*) AS n_rows, coalesce(sum(gaps), 0)::BIGINT AS cells_missing,
    count(*) FILTER (gaps > 0) AS rows_missing,
    count(*) * ({" + ".join(f"(count({name}) = 0)::INT" for name in NUMERIC_INPUTS)})
        AS cells_left_null,
    count(*) - count(finish_position) AS null_labels,
    min(finish_position)::DOUBLE AS label_min, max(finish_position)::DOUBLE AS label_max,
    null_labels = 0 AS passed
FROM (
    SELECT *, {" + ".join(f"({name} IS NULL)::INT" for name in NUMERIC_INPUTS)} AS gaps
    FROM ({FEATURE_TABLE})
)
"""

SPLIT_SIZES = f"""
SELECT series_id, split, count(row_id) AS n_rows, count(finish_position) AS labelled_rows,
    CASE WHEN split = 'train' AND n_rows < 1000 THEN 'issue'
        WHEN split = 'validation' AND n_rows < 200 OR split = 'test' AND n_rows = 0 THEN 'warning'
        ELSE 'ok' END AS verdict
FROM (
    SELECT DISTINCT series_id, unnest(['train', 'validation', 'test']) AS split FROM results_history
)
LEFT JOIN (SELECT *, {SPLIT_EXPR} AS split FROM results_history) USING (series_id, split)
GROUP BY series_id, split
"""

UNSEEN_TEST_DRIVERS = """
SELECT series_id, driver, count(*) FILTER (season = 2025) AS test_rows,
    count(*) FILTER (season = 2024) AS validation_rows
FROM results_history WHERE driver IS NOT NULL
GROUP BY series_id, driver HAVING test_rows > 0 AND min(season) > 2023
"""

FOLDS = """
SELECT row_id, row_number() OVER w AS position_no, (ntile(3) OVER w - 1)::INT AS fold
FROM results_history WHERE season <= 2023 AND finish_position IS NOT NULL
WINDOW w AS (ORDER BY season, round_no, series_id, driver NULLS LAST, row_id)
"""


def _grid_metrics_sql(keys: str) -> str:
    return f"""
SELECT {keys}, count(*) AS n_rows, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    1 - avg(miss * miss) / nullif(var_pop(finish_position), 0) AS r2
FROM (SELECT *, {SPLIT_EXPR} AS split, finish_position - grid_position AS miss FROM results_history)
WHERE split IS NOT NULL AND miss IS NOT NULL GROUP BY {keys}
"""


GRID_FORECAST_METRICS = _grid_metrics_sql("split")

GRID_FORECAST_GATE = f"""
SELECT series_id, max(mae) FILTER (split = 'train') AS train_mae,
    max(mae) FILTER (split = 'validation') AS validation_mae,
    max(r2) FILTER (split = 'validation') AS validation_r2,
    validation_mae > 3.5 AS high_error, coalesce(validation_r2 < 0.3, false) AS low_r2,
    coalesce(validation_mae > 1.5 * train_mae, false) AS overfit,
    coalesce(validation_mae <= 4.2 AND validation_r2 >= 0.24, false) AS passed
FROM ({_grid_metrics_sql("series_id, split")})
GROUP BY series_id HAVING validation_mae IS NOT NULL
"""
