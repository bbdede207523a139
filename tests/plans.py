"""Helpers for inspecting and asserting on physical plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

_UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_sketch_grouping_keys(df: DataFrame) -> set[tuple[str, ...]]:
    """Return the grouping keys of the quantile sketch aggregations in the plan."""
    matches = re.findall(
        r"Aggregate\(keys=\[(.*?)\], functions=.*percentile", get_physical_plan(df)
    )
    return {tuple(re.findall(r"(\w+)#", keys)) for keys in matches}


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop joins and no row-at-a-time Python UDFs.

    Only partial aggregates may be shuffled to a single partition.
    """
    lines = get_physical_plan(df).splitlines()
    for line, child in zip(lines, lines[1:], strict=False):
        assert not any(operator in line for operator in _UNSCALABLE_OPERATORS), line
        if "Exchange SinglePartition" in line:
            assert "partial_" in child, child
