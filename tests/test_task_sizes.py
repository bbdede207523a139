import re

import pytest
from pyspark.sql import functions as F

from chequered.operators.measures import count_of
from chequered.operators.slicing import SortOrder
from chequered.operators.timeline import apply_over_timeline
from chequered.operators.windows import CumulativeWindow
from chequered.session import MAX_GROUP_ROWS_KEY, TASK_ROWS_KEY
from tests.plans import get_physical_plan


def apply_lookback_count(df):
    window = CumulativeWindow(["series_id"], [count_of("earlier")])
    return apply_over_timeline(
        df, lambda timeline: timeline.look_back(window).rows, SortOrder(["id"])
    )


@pytest.mark.parametrize("size", [4000, 20000])
def test_partition_size_stays_bounded_as_input_grows(spark, with_conf, size):
    with with_conf({TASK_ROWS_KEY: 500}):
        result_df = apply_lookback_count(
            spark.range(size).selectExpr("id div 10 AS series_id", "id")
        )
    result_pdf = result_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(result_pdf) == size and (result_pdf.earlier == result_pdf.id % 10).all()
    assert result_pdf.task.value_counts().max() < 1000


def test_large_series_uses_more_partitions_than_shuffle_default(spark, with_conf):
    with with_conf({TASK_ROWS_KEY: 200, MAX_GROUP_ROWS_KEY: 400}):
        result_df = apply_lookback_count(
            spark.range(4000).selectExpr("1L AS series_id", "id")
        )
    (num_partitions,) = re.findall(
        r"_slice#\w+, (\d+)\), REPARTITION", get_physical_plan(result_df)
    )
    assert int(num_partitions) >= 20
    assert result_df.where("earlier = id").count() == 4000


def test_large_series_partition_count_scales_with_window_count(spark, with_conf):
    windows = [
        CumulativeWindow(["series_id"], [count_of(f"earlier_{n}")]) for n in range(4)
    ]
    df = spark.range(2000).selectExpr("1L AS series_id", "id")
    with with_conf({TASK_ROWS_KEY: 100, MAX_GROUP_ROWS_KEY: 400}):
        result_df = apply_over_timeline(
            df, lambda timeline: timeline.look_back(*windows).rows, SortOrder(["id"])
        )
    (num_partitions,) = re.findall(
        r"_slice#\w+, (\d+)\), REPARTITION", get_physical_plan(result_df)
    )
    assert int(num_partitions) >= 40
    assert result_df.where("earlier_0 = id AND earlier_3 = id").count() == 2000
