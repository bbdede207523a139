import re

from chequered.features.upcoming import build_upcoming_features
from chequered.session import TASK_ROWS_KEY
from tests.builders import records, table, values
from tests.plans import get_physical_plan


def test_partition_count_scales_with_driver_history_size(spark, with_conf):
    results = records(
        "round_no driver finish_position", *[(n, "A", n) for n in range(1, 2003)]
    )
    drivers_df = table(spark, "driver_standings", records("driver", ("A",)))
    events_df = table(spark, "remaining_events", records("round_no", (2003,)))
    with with_conf({TASK_ROWS_KEY: 100, "spark.sql.autoBroadcastJoinThreshold": -1}):
        features_df = build_upcoming_features(
            table(spark, "results_history", results), drivers_df, events_df
        )
        (num_partitions,) = re.findall(
            r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(features_df)
        )
        assert int(num_partitions) > 20
        assert values(
            features_df, "driver_avg_position_last5 season_races_completed"
        ) == [(2000, 2002)]
