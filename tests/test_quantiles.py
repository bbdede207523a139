import numpy as np
import pytest
from pyspark.sql import functions as F
from chequered.operators.quantiles import approx_quantiles
from tests.builders import values

PROBABILITIES = [0, 0.05, 1 / 3, 0.5, 0.95, 1]


@pytest.mark.parametrize("size", [90, 60000])
def test_quantiles_are_within_tolerance_across_skewed_partitions(spark, size):
    df = spark.range(size, numPartitions=70).selectExpr(
        "nullif(id % 2, 0) AS key",
        "id AS rising",
        "pmod(hash(id), 3) AS tied",
        f"IF(id < {size // 4} OR id % 9 = 0, hash(id), NULL) AS thinning",
    )
    actual = approx_quantiles(
        df, ["key"], ["rising", "tied", "thinning"], PROBABILITIES, 500
    ).collect()
    input_pdf = df.toPandas()
    assert len(actual) == 6
    for key, column, n_values, quantiles in actual:
        sorted_values = np.sort(
            input_pdf[column][input_pdf.key.fillna(0) == (key or 0)].dropna()
        )
        assert n_values == len(sorted_values)
        tolerance = 0.004 * n_values + 1
        for probability, value in zip(PROBABILITIES, quantiles, strict=True):
            min_rank = sorted_values.searchsorted(value) + 1
            max_rank = sorted_values.searchsorted(value, "right")
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * n_values
                <= max_rank + tolerance
            )


def test_single_partition_quantiles_match_percentile_approx(spark):
    df = spark.range(20000, numPartitions=1).selectExpr("double(hash(id)) AS x")
    (expected,) = df.agg(
        F.percentile_approx("x", [*map(float, PROBABILITIES)], 500)
    ).first()
    assert (
        approx_quantiles(df, [], ["x"], PROBABILITIES, 500).first().quantiles
        == expected
    )
