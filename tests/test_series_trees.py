from chequered.model.series_trees import predict_held_out
from chequered.model.trees import Settings
from chequered.sources import scratch
from tests.plans import get_physical_plan


def test_joining_rows_to_tree_splits_avoids_sort_merge_join(
    spark, with_conf, monkeypatch
):
    plans = []
    write_and_read = scratch._write_and_read
    monkeypatch.setattr(
        scratch,
        "_write_and_read",
        lambda *args: plans.append(get_physical_plan(args[0])) or write_and_read(*args),
    )
    column_exprs = (
        "1L series_id",
        "id < 180 is_train",
        "double(id % 2) a",
        "double(id % 2 * 10) label",
    )
    df = scratch.pin(spark.range(200).selectExpr(*column_exprs))
    with with_conf({"spark.sql.autoBroadcastJoinThreshold": -1}):
        predictions = predict_held_out(df, ["a"], Settings(1, 1, 1.0)).collect()
    assert len(predictions) == 20 and all(
        abs(row.label - row.prediction) < 0.3 for row in predictions
    )
    assert plans and not any("SortMergeJoin" in plan for plan in plans)
