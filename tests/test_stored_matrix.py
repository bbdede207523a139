from chequered.model.encoding import TrainingMatrix
from tests.builders import records, table, values
from tests.plans import get_physical_plan


def test_training_matrix_is_materialized_without_sort(spark, with_conf):
    results = records("season driver finish_position", (2024, "B", 2), (2023, "A", 1))
    with with_conf({"spark.sql.autoBroadcastJoinThreshold": -1}):
        matrix = TrainingMatrix.build(table(spark, "results_history", results))
        assert "Sort" not in get_physical_plan(matrix.stored(lambda df: df).rows)
        stored_rows = values(matrix.stored().rows, "split label driver_encoded")
    assert stored_rows == [("train", 1, 0), ("validation", 2, 1)]
