"""Top-N per group, standings ranking and consecutive global row numbers."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chequered.operators.measures import count_of
from chequered.operators.slicing import SortOrder, compute_series_sizes, sort_globally
from chequered.operators.timeline import Timeline, apply_over_timeline
from chequered.operators.windows import CumulativeWindow
from chequered.sources.scratch import pin
from chequered.sources.tables import create_small_df

# monotonically_increasing_id stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def top_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in column `name`.

    Spark limits each group to `n` rows per partition before the shuffle, so this scales to groups
    of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(F.col(name) <= n)


def rank_standings(
    rows: DataFrame,
    keys: Sequence[str],
    points_col: str,
    tiebreakers: Sequence[str],
    name: str,
    sizing_df: DataFrame | None = None,
) -> DataFrame:
    """Rank each group from 1 by descending points, then `tiebreakers`, and add `gap_to_leader`."""
    group_keys = [key for key in keys if key != "series_id"]
    order = SortOrder(
        [*group_keys, points_col, *tiebreakers],
        descending=[points_col],
        nulls_last=tiebreakers,
    )

    def add_rank_columns(timeline: Timeline) -> DataFrame:
        columns = {
            name: F.col("_ahead") + 1,
            "gap_to_leader": F.col("_best") - F.col(points_col),
        }
        with_stats = timeline.overall(keys, {"_best": F.max(points_col)})
        with_stats = with_stats.look_back(CumulativeWindow(keys, [count_of("_ahead")]))
        return with_stats.with_columns(columns).drop("_ahead", "_best").rows

    return apply_over_timeline(
        rows,
        add_rank_columns,
        order,
        compute_series_sizes(rows if sizing_df is None else sizing_df),
    )


def add_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str, estimated_rows: int = 0
) -> tuple[DataFrame, int]:
    """Return the table numbered from 0 and its row count. `order` must be unique per row.

    The table is globally sorted and materialized. A row's number is its offset within its partition
    plus the sizes of all preceding partitions. Only one count per partition is collected.
    If `estimated_rows` is given, the number of sort tasks scales with it.
    """
    sorted_df = sort_globally(rows, estimated_rows, *order)
    indexed_df = pin(sorted_df.withColumn("_id", F.monotonically_increasing_id()))
    indexed_df = indexed_df.withColumn(
        "_partition", F.shiftright("_id", _ROW_OFFSET_BITS)
    )
    partition_sizes = dict(sorted(indexed_df.groupBy("_partition").count().collect()))
    *start_offsets, total_rows = accumulate(partition_sizes.values(), initial=0)
    offsets_df = create_small_df(
        rows.sparkSession,
        zip(partition_sizes, start_offsets, strict=True),
        {"_partition": "BIGINT", "_start": "BIGINT"},
    )
    row_number = F.col("_start") + F.col("_id").bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    joined_df = indexed_df.join(F.broadcast(offsets_df), "_partition")
    return joined_df.select(*rows.columns, row_number.alias(name)), total_rows
