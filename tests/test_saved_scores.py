from pyspark.sql import functions as F

from chequered.model import queries
from chequered.session import TASK_ROWS_KEY


def test_prediction_join_partitions_scale_with_row_count(spark, with_conf, monkeypatch):
    key_exprs = "id row_id", "id % 3 series_id", "2023 season", "'A' driver", "'T' team"
    features_df = spark.range(6000).selectExpr(
        *key_exprs, "id % 9 grid_position", "id % 9 finish_position"
    )
    monkeypatch.setattr(queries, "feature_rows", lambda *_: features_df)
    with with_conf({TASK_ROWS_KEY: 300, "spark.sql.autoBroadcastJoinThreshold": -1}):
        scored_df = queries.score_with_saved_model(spark, "")
        result_pdf = scored_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        len(result_pdf) == 6000
        and (result_pdf.prediction == result_pdf.loaded_prediction).all()
    )
    assert result_pdf.task.value_counts().max() < 450
