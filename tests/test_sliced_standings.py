import re

from chequered.operators.standings import with_standing
from chequered.operators.timeline import apply_over_timeline
from chequered.session import MAX_GROUP_ROWS_KEY, TASK_ROWS_KEY
from tests.plans import get_physical_plan


def test_large_series_aggregation_partitions_scale_with_row_count(spark, with_conf):
    # Each (round, driver) pair is repeated 200 times, so it spans several slices.
    results_df = spark.range(1200).selectExpr(
        "id AS row_id",
        "1L AS series_id",
        "2023 AS season",
        "int(id div 600) AS round_no",
        "id % 3 AS driver",
        "double(id % 3) AS points",
    )
    with with_conf({TASK_ROWS_KEY: 100, MAX_GROUP_ROWS_KEY: 400}):
        standings_df = apply_over_timeline(
            results_df, lambda timeline: with_standing(timeline, "driver").rows
        )
    race_shuffles = re.findall(
        r"Exchange hash.*round_no.*, (\d+)\), (\w+)", get_physical_plan(standings_df)
    )
    assert {origin for _, origin in race_shuffles} == {"REPARTITION_BY_NUM"}
    assert min(int(n_partitions) for n_partitions, _ in race_shuffles) >= 12
    assert (
        standings_df.filter("standing <=> IF(round_no = 0, NULL, 3 - driver)").count()
        == 1200
    )
