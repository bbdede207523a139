import pytest
from pyspark.sql import functions as F

from chequered.features.standard import build_features
from chequered.operators.slicing import limit_partition_size
from chequered.session import MAX_GROUP_ROWS_KEY, TASK_ROWS_KEY
from tests.builders import records, table
from tests.plans import get_physical_plan


def as_single_split(df, output_dir):
    df.coalesce(1).write.parquet(f"{output_dir}/rows")
    return df.sparkSession.read.parquet(f"{output_dir}/rows")


@pytest.mark.parametrize("size", [3000, 12000])
def test_partition_count_scales_with_input_split_size(spark, with_conf, tmp_path, size):
    keyed_df = spark.range(size).selectExpr("id", "nullif(id div 2, 0) AS key")
    with with_conf({TASK_ROWS_KEY: 100}):
        partitioned_df = limit_partition_size(
            as_single_split(keyed_df, tmp_path), "key"
        )
    result_pdf = partitioned_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(result_pdf.id) == list(range(size))
    assert result_pdf.task.value_counts().max() < 1200


@pytest.mark.parametrize("size", [0, 4000])
def test_limit_partition_size_is_noop_for_small_splits(spark, with_conf, size):
    df = spark.range(size, numPartitions=4)
    with with_conf({TASK_ROWS_KEY: 100}):
        assert limit_partition_size(df, "id") is df


def test_build_features_partitions_large_split_without_changing_results(
    spark, with_conf, tmp_path
):
    entries = [
        (max(n // 30, 9), n // 5, f"D{n % 7}", f"T{n % 3}", n % 11) for n in range(900)
    ]
    results = records("series_id round_no driver team finish_position", *entries)
    history_df = as_single_split(table(spark, "results_history", results), tmp_path)
    keywords_df = table(spark, "circuit_keywords")
    with with_conf({TASK_ROWS_KEY: 40, MAX_GROUP_ROWS_KEY: 200}):
        partitioned_df = build_features(history_df, keywords_df)
    assert get_physical_plan(partitioned_df).count("pmod(xxhash64(row_id") >= 3
    baseline_df = build_features(history_df, keywords_df)
    assert sorted(partitioned_df.collect()) == sorted(baseline_df.collect())
