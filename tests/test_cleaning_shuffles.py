from chequered.ingest.cleaning import clean_results
from chequered.session import MAX_GROUP_ROWS_KEY
from tests.builders import build_feed, records, values
from tests.plans import get_physical_plan


def test_results_are_shuffled_once_unless_group_exceeds_row_limit(spark, with_conf):
    races = [(1, "A", "1"), (1, "A", "2"), (1, None, "3"), (2, "A", "4"), (3, "A", "5")]
    races += [(40, "A", "6"), (None, "A", "7")]
    qualifying = [
        (1, "A", "8"),
        (1, "A", "9"),
        (1, "B", "1"),
        (2, "A", None),
        (2, "A", "3"),
    ]
    qualifying += [(None, "A", "4")]
    feed = build_feed(
        spark,
        records("round_no abbreviation points", *races),
        records("round_no abbreviation quali_position", *qualifying),
        records(
            "round_no event_name", (1, "P"), (1, "Q"), (2, "R"), (40, "S"), (None, "T")
        ),
    )
    expected = [
        (None, "A", 7, 20, "T"),
        (1, "A", 1, 8, "P"),
        (1, "UNK", 3, 20, "P"),
        (2, "A", 4, 20, "R"),
        (40, "A", 6, 20, "S"),
    ]
    shuffle_counts = []
    for max_rows in (1000, 3):
        with with_conf(
            {MAX_GROUP_ROWS_KEY: max_rows, "spark.sql.autoBroadcastJoinThreshold": -1}
        ):
            cleaned_df = clean_results(feed)
            shuffle_counts.append(get_physical_plan(cleaned_df).count("Exchange"))
            assert (
                values(cleaned_df, "round_no driver points quali_position circuit")
                == expected
            )
    assert shuffle_counts[0] == shuffle_counts[1] - 2
