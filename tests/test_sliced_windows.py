import re

import pytest

from chequered.operators.measures import count_of
from chequered.operators.slicing import SortOrder
from chequered.operators.timeline import apply_over_timeline
from chequered.operators.windows import (
    RunLengthWindow,
    CumulativeWindow,
    TrailingWindow,
)
from chequered.session import MAX_GROUP_ROWS_KEY, TASK_ROWS_KEY
from tests.plans import get_physical_plan

KEYS = ["series_id", "driver"]


@pytest.mark.parametrize(
    ("window", "expected"),
    [
        (CumulativeWindow(KEYS, [count_of("found")]), "id div 100"),
        (TrailingWindow(KEYS, [count_of("found")], 5), "least(id div 100, 5)"),
        (RunLengthWindow(KEYS, "id div 100 % 4 = 3", "found"), "id div 100 % 4"),
    ],
)
def test_large_series_shuffle_partitions_scale_with_row_count(
    spark, with_conf, window, expected
):
    series_df = spark.range(1200).selectExpr(
        "1L AS series_id", "id % 100 AS driver", "id"
    )
    with with_conf({TASK_ROWS_KEY: 100, MAX_GROUP_ROWS_KEY: 400}):
        result_df = apply_over_timeline(
            series_df,
            lambda timeline: timeline.look_back(window).rows,
            SortOrder(["id"]),
        )
    plan = get_physical_plan(result_df)
    assert "ENSURE_REQUIREMENTS" not in plan
    assert min(map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan))) >= 12
    assert result_df.filter(f"found = {expected}").count() == 1200
