"""Pre-projection consistency checks for the manually maintained standings, calendar and offsets."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chequered.functions.numbers import is_true
from chequered.keys import RACE_KEY, SERIES_KEY, TEAM_KEY
from chequered.operators.joins import semi_join, anti_join
from chequered.projection.championship import Championship
from chequered.projection.tables import CIRCUIT_TYPES
from chequered.quality.findings import ISSUE, WARNING


def check_inputs(
    championship: Championship, completed_races_df: DataFrame
) -> DataFrame:
    """Return one finding per series, `rule` and `subject` that would distort the forecast.

    `completed_races_df` lists races with results and may contain duplicates. No input is rejected.
    """
    drivers_df = championship.drivers
    teams_df = championship.teams
    events_df = championship.events
    valid_offsets_df = championship.offsets.filter(
        "NOT isnan(team_offset) AND team_offset IS NOT NULL"
    )
    driver_counts_df = drivers_df.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n"), F.min("driver").alias("driver")
    )
    rank_spec = Window.partitionBy(*SERIES_KEY).orderBy("list_rank")
    min_points_above = F.min("points").over(
        rank_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    out_of_order_df = drivers_df.withColumn("least_above", min_points_above).filter(
        "points > least_above"
    )
    unknown_type_df = events_df.filter(
        ~is_true(F.col("circuit_type").isin(*CIRCUIT_TYPES))
    )
    already_run_df = semi_join(
        events_df, completed_races_df.select(*RACE_KEY).distinct(), RACE_KEY
    )

    rules = [
        ("unlisted_team", ISSUE, "team", anti_join(drivers_df, teams_df, TEAM_KEY)),
        ("lone_driver", ISSUE, "driver", driver_counts_df.filter("n = 1")),
        ("no_drivers", WARNING, "team", anti_join(teams_df, drivers_df, TEAM_KEY)),
        (
            "no_offset",
            WARNING,
            "team",
            anti_join(drivers_df, valid_offsets_df, TEAM_KEY),
        ),
        ("out_of_order", WARNING, "driver", out_of_order_df),
        ("unknown_circuit_type", WARNING, "round_no", unknown_type_df),
        ("already_run", WARNING, "round_no", already_run_df),
    ]
    findings = [
        violations_df.selectExpr(
            *SERIES_KEY,
            f"'{rule}' AS rule",
            f"string({subject_col}) AS subject",
            f"'{severity}' AS severity",
        )
        for rule, severity, subject_col, violations_df in rules
    ]
    return reduce(DataFrame.union, findings).distinct()
