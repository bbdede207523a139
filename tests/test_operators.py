import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from chequered.operators.dedup import keep_first, keep_last
from chequered.operators.joins import attach, semi_join
from chequered.operators.keywords import flag_keywords
from chequered.operators.ranking import rank_standings, add_global_row_number
from chequered.operators.slicing import (
    SLICE_COL,
    LargeSeries,
    SortOrder,
    assign_slices,
    compute_series_sizes,
)
from chequered.session import MAX_GROUP_ROWS_KEY
from chequered.sources.tables import create_small_df
from tests.builders import values
from tests.plans import get_physical_plan


def test_dedup_preserves_whole_rows_and_applies_partial_limit_before_shuffle(spark):
    df = spark.range(6).selectExpr("id div 3 AS key", "id", "nullif(id, 0) AS value")
    assert values(keep_first(df, ["key"], "id"), "key value") == [(0, None), (1, 3)]
    assert values(keep_last(df, ["key"], "id"), "key value") == [(0, 2), (1, 5)]
    assert "row_number(), 1, Partial" in get_physical_plan(
        keep_first(df, ["key"], "id")
    )


def test_slices_are_balanced_and_ordered_under_key_skew(spark, tiny_tasks):
    df = spark.range(6400).selectExpr("IF(id < 6395, 1L, id) AS series_id", "id")
    large_series = LargeSeries.among(compute_series_sizes(df))
    assert (values(large_series.ids, "series_id"), large_series.size) == ([1], 6395)
    slice_ids = values(assign_slices(df, SortOrder(["id"]), 6400), SLICE_COL, "id")
    assert slice_ids == sorted(slice_ids)
    assert max(np.bincount(slice_ids)) < 2 * 6400 / 32


def test_split_handles_many_large_series(spark, tiny_tasks):
    df = spark.range(5505).selectExpr("id div 11 AS series_id")
    small_df, large_df = LargeSeries.among(compute_series_sizes(df)).split(df)
    assert (small_df.count(), large_df.count()) == (5, 5500)


def with_own_count(rows):
    return attach(rows, rows.groupBy("key").count(), ["key"])


def narrowed_then_deduplicated(rows):
    return keep_first(
        semi_join(rows, rows.select("key").distinct(), ["key"]), ["key", "id"], "id"
    )


@pytest.mark.parametrize("plan", [with_own_count, narrowed_then_deduplicated])
def test_aqe_optimizes_skewed_join_without_force_flag(spark, with_conf, plan):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "greatest(id, 50000) AS key", "id"
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with with_conf(skew_conf):
        joined_df = plan(df)
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("max_rows", [10, 10_000])
def test_standings_match_with_and_without_slicing(spark, with_conf, max_rows):
    df = spark.range(300).selectExpr(
        "IF(id < 295, 1L, 2L) AS series_id",
        "id AS entrant",
        "double(id * 7 % 13) AS points",
    )
    with with_conf({MAX_GROUP_ROWS_KEY: max_rows}):
        ranked_pdf = rank_standings(
            df, ["series_id"], "points", ["entrant"], "place"
        ).toPandas()
    for _, series_pdf in ranked_pdf.groupby("series_id"):
        sorted_pdf = series_pdf.sort_values(
            ["points", "entrant"], ascending=[False, True]
        )
        assert list(sorted_pdf.place) == list(range(1, len(series_pdf) + 1))
        assert list(sorted_pdf.gap_to_leader) == list(
            series_pdf.points.max() - sorted_pdf.points
        )
    assert len(ranked_pdf) == 300


@pytest.mark.parametrize("n", [0, 1, 500])
def test_rows_are_numbered_without_gaps_across_partitions(spark, with_conf, n):
    with with_conf({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df, row_count = add_global_row_number(
            spark.range(n).repartition(5), [F.desc("id")], "number"
        )
    assert row_count == n
    assert values(numbered_df, "number id") == [(i, n - 1 - i) for i in range(n)]


@pytest.mark.parametrize("max_inline", [1, 100])
def test_keywords_match_literally_whether_inlined_or_joined(spark, max_inline):
    keyword_tags = [
        *((keyword, "x") for keyword in ("a.c", "(", "\\E", "é ", "🏁")),
        ("", "y"),
        ("b", "z"),
    ]
    texts = [
        "a.c",
        "abc",
        "f(x)",
        "\\E",
        "café au",
        "cafe\u0301 ",
        "go🏁go",
        "A.C",
        "",
        None,
    ]
    texts_df = create_small_df(spark, enumerate(texts), {"id": "INT", "text": "STRING"})
    keywords_df = create_small_df(
        spark, keyword_tags, {"keyword": "STRING", "tag": "STRING"}
    )
    flagged_df = flag_keywords(
        texts_df, "text", keywords_df, {tag: tag for tag in "xyw"}, max_inline
    )

    def has_keyword(text, tag):
        return text is not None and any(
            keyword in text
            for keyword, keyword_tag in keyword_tags
            if keyword_tag == tag
        )

    assert values(flagged_df, "x y w", "id") == [
        tuple(has_keyword(t, tag) for tag in "xyw") for t in texts
    ]
