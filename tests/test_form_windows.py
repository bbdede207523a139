from chequered.features.form_windows import compare_form_windows
from tests.builders import records, table
from tests.plans import get_physical_plan


def test_all_window_sizes_share_one_driver_sort_and_one_team_sort(spark):
    results = records(
        "round_no driver team finish_position", (1, "A", "T", 4), (2, "A", "T", 6)
    )
    comparison_df = compare_form_windows(
        table(spark, "results_history", results), (1, 3, 5, 10)
    )
    assert get_physical_plan(comparison_df).count("Sort [") == 2
    position_rows = comparison_df.filter("feature LIKE '%_position'").collect()
    assert [(row.mean_value, row.mae) for row in position_rows] == [(7, 4)] * 8
