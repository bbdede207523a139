"""Incrementally update the standings and calendar from manually entered results."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.functions.numbers import null_to_zero
from chequered.keys import ENTRY_KEY, RACE_KEY, SERIES_KEY
from chequered.operators.dedup import keep_last
from chequered.operators.joins import semi_join, anti_join
from chequered.operators.ranking import rank_standings
from chequered.projection.championship import Championship
from chequered.sources.scratch import pin
from chequered.sources.versions import iter_committed_versions, new_version

_UPDATE_SCHEMA = {"points_added": "DOUBLE", "inserted": "BOOLEAN"}


def apply_new_results(championship: Championship, manual_df: DataFrame) -> Championship:
    """Add manual results for remaining races to the standings and drop those races from the calendar.

    Results are deduplicated to the latest entry per driver and race. Both standings gain the columns
    `points_added` and `inserted`; new drivers and teams start from zero points. Processed races are
    removed from the calendar, so reapplying the same results adds no points.
    """
    entries_df = pin(
        keep_last(
            semi_join(manual_df, championship.events, RACE_KEY), ENTRY_KEY, "entry_id"
        )
    )
    return replace(
        championship,
        drivers=_add_points(
            championship.drivers, entries_df, "driver", ["full_name", "team"]
        ),
        teams=_add_points(
            championship.teams, entries_df.filter(F.isnotnull("team")), "team", []
        ),
        events=anti_join(championship.events, entries_df, RACE_KEY),
    )


def _add_points(
    standings_df: DataFrame,
    entries_df: DataFrame,
    entrant_col: str,
    attribute_cols: list[str],
) -> DataFrame:
    """Upsert points and re-rank. Only new entrants take `attribute_cols` from their latest entry."""
    keys = [*SERIES_KEY, entrant_col]
    updates_df = entries_df.groupBy(*keys).agg(
        F.sum("points").alias("points_added"),
        *[F.max_by(name, "entry_id").alias(f"new_{name}") for name in attribute_cols],
    )
    totals_df = standings_df.select(*keys, *attribute_cols, "points", "list_rank").join(
        updates_df, keys, "full"
    )
    totals_df = totals_df.withColumns(
        {
            **{
                name: F.expr(f"IF(list_rank IS NULL, new_{name}, {name})")
                for name in attribute_cols
            },
            "inserted": F.isnull("list_rank"),
            "points_added": null_to_zero("points_added"),
            "points": null_to_zero("points") + null_to_zero("points_added"),
        }
    )
    series_keys_df = standings_df.select(*SERIES_KEY).union(
        entries_df.select(*SERIES_KEY)
    )
    ranked_df = rank_standings(
        totals_df,
        SERIES_KEY,
        "points",
        ["list_rank", entrant_col],
        "new_rank",
        series_keys_df,
    )
    return ranked_df.selectExpr(
        *keys, *attribute_cols, "points", "new_rank AS list_rank", *_UPDATE_SCHEMA
    )


def update_stored_championship(
    initial_state: Championship, manual_df: DataFrame, state_dir: str
) -> Championship:
    """Apply `manual_df` to the stored state (`initial_state` on the first run) and read it back.

    All tables are committed atomically as one new version; otherwise a race could be double-counted
    or missed. `state_dir` can be used as the input to a projection.
    """
    spark = initial_state.spark
    has_stored_state = any(iter_committed_versions(spark, state_dir))
    state = Championship.read(spark, state_dir) if has_stored_state else initial_state
    if (
        not has_stored_state
        or not semi_join(manual_df, state.events, RACE_KEY).isEmpty()
    ):
        with new_version(spark, state_dir) as version_dir:
            apply_new_results(state, manual_df).write(version_dir)
    return Championship.read(spark, state_dir, _UPDATE_SCHEMA)
