from chequered.operators.slicing import SLICE_COL, SortOrder, assign_slices
from chequered.session import TASK_ROWS_KEY


def test_tasks_read_multiple_slices(spark, with_conf):
    with with_conf({TASK_ROWS_KEY: 500}):
        df = spark.range(5000).selectExpr("1L AS series_id", "id")
        sliced_df = assign_slices(df, SortOrder(["id"]), 5000)
    result_pdf = (
        sliced_df.selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
        .sort_values("id")
    )
    assert (
        result_pdf[SLICE_COL].is_monotonic_increasing
        and result_pdf[SLICE_COL].nunique() == 40
    )
    assert (
        result_pdf.task.nunique() == 10 and result_pdf.task.value_counts().max() < 1000
    )
