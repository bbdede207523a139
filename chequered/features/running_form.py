"""Incremental driver form, kept as fixed-size state that supports out-of-order results.

The state holds the entry count (`entries`), the most recent entries (`latest`), the ordering key of
the last DNF (`last_dnf`) and the number of entries since that DNF (`streak`).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chequered.features.definitions import DRIVER_FORM
from chequered.keys import DRIVER_KEY
from chequered.operators.joins import attach
from chequered.operators.measures import Measure
from chequered.operators.ranking import top_rows

_ORDER_KEY = "struct(season, round_no, row_id)"
_ORDER_KEY_TYPE = "STRUCT<season: INT, round_no: INT, row_id: BIGINT>"
_ENTRY = f"struct({_ORDER_KEY} AS place, finish_position, points, dnf)"
_ENTRY_TYPE = (
    f"STRUCT<place: {_ORDER_KEY_TYPE}, finish_position: INT, points: DOUBLE, dnf: INT>"
)

STATE_SCHEMA = {
    "series_id": "BIGINT",
    "driver": "STRING",
    "entries": "BIGINT",
    "latest": f"ARRAY<{_ENTRY_TYPE}>",
    "last_dnf": _ORDER_KEY_TYPE,
    "streak": "BIGINT",
}

_MEAN_COLUMNS = ["avg_position", "avg_points", "dnf_rate"]
FORM_COLUMNS = [
    *DRIVER_KEY,
    "entries",
    "last_season",
    "last_round",
    *_MEAN_COLUMNS,
    "streak",
]


def update_form_state(state_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return the updated state for the drivers in `results_df`.

    A late-arriving DNF may fall inside the previous streak, of which only the length is stored. In
    that case `streak` is set to null and must be filled in by `recompute_null_streaks`.
    """
    old_state_df = state_df.select(
        *DRIVER_KEY, F.struct("entries", "latest", "last_dnf", "streak").alias("old")
    )
    entries_df = results_df.selectExpr(*DRIVER_KEY, f"{_ENTRY} AS entry")
    latest_df = (
        top_rows(
            entries_df, DRIVER_KEY, [F.desc("entry.place")], DRIVER_FORM.length, "age"
        )
        .groupBy(*DRIVER_KEY)
        .agg(F.collect_list("entry").alias("newest"))
    )
    last_dnf_df = (
        results_df.filter("dnf = 1")
        .groupBy(*DRIVER_KEY)
        .agg(F.expr(f"max({_ORDER_KEY}) AS last_dnf"))
    )
    merged_df = (
        latest_df.join(last_dnf_df, DRIVER_KEY, "left")
        .join(old_state_df, DRIVER_KEY, "left")
        .withColumn("last_dnf", F.greatest("last_dnf", "old.last_dnf"))
    )
    combined_entries_sql = "concat(newest, coalesce(old.latest, array()))"
    return merged_df.join(
        _count_since_dnf(results_df, merged_df), DRIVER_KEY
    ).selectExpr(
        *DRIVER_KEY,
        "entries + coalesce(old.entries, 0) AS entries",
        f"slice(sort_array({combined_entries_sql}, false), 1, {DRIVER_FORM.length}) AS latest",
        "last_dnf",
        """since_dnf + CASE
            WHEN old IS NULL OR last_dnf > old.latest[0].place THEN 0
            WHEN last_dnf <=> old.last_dnf THEN old.streak
        END AS streak""",
    )


def recompute_null_streaks(
    state_df: DataFrame, load_results: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Recompute null streaks in a materialized state, reading only the affected drivers' results."""
    null_streaks_df = state_df.filter(F.isnull("streak"))
    (first_season,) = null_streaks_df.agg(F.min("last_dnf.season")).first()
    if first_season is None:
        return state_df
    counts_df = _count_since_dnf(
        load_results(null_streaks_df).filter(F.col("season") >= first_season),
        null_streaks_df,
    )
    joined_df = state_df.join(counts_df.drop("entries"), DRIVER_KEY, "left")
    return joined_df.withColumn("streak", F.coalesce("streak", "since_dnf")).select(
        *STATE_SCHEMA
    )


def add_form_columns(state_df: DataFrame) -> DataFrame:
    """Add the remaining `FORM_COLUMNS`: last season and round, and means over the latest entries."""

    def compute_mean(measure: Measure) -> Column:
        values = F.array_compact(f"latest.{measure.amount}")
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return measure.or_default(F.try_divide(total, F.size(values)))

    return state_df.withColumns(
        {
            "last_season": F.expr("latest[0].place.season"),
            "last_round": F.expr("latest[0].place.round_no"),
            **dict(
                zip(_MEAN_COLUMNS, map(compute_mean, DRIVER_FORM.measures), strict=True)
            ),
        }
    )


def _count_since_dnf(results_df: DataFrame, drivers_df: DataFrame) -> DataFrame:
    return (
        attach(
            results_df, drivers_df.select(*DRIVER_KEY, "last_dnf"), DRIVER_KEY, "inner"
        )
        .groupBy(*DRIVER_KEY)
        .agg(
            F.count("*").alias("entries"),
            F.expr(
                f"count_if(last_dnf IS NULL OR {_ORDER_KEY} > last_dnf) AS since_dnf"
            ),
        )
    )
