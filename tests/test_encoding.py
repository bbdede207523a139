from chequered.model.encoding import Encoding
from tests.builders import records, table, values
from tests.plans import get_physical_plan


def test_encoding_join_does_not_sort_feature_rows(spark, with_conf):
    df = table(
        spark, "results_history", records("driver team", ("B", "T"), (None, "S"))
    )
    with with_conf({"spark.sql.autoBroadcastJoinThreshold": -1}):
        encoded_df = Encoding.fit(df).apply(df)
        assert "Sort" not in get_physical_plan(encoded_df)
        assert values(encoded_df, "driver_encoded team_encoded") == [(0, 1), (1, 0)]
