"""Ordered window operations per series, with skew handling for large series.

A regular series is shuffled once, and all windows then reuse that partitioning (`Timeline`).
A series that is too large for one task is split into contiguous slices, which are processed
independently (`SlicedTimeline`). The results are identical, and each task only reads its own slices.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chequered.operators.joins import with_hash_join_hint
from chequered.operators.measures import measure_aggregates
from chequered.operators.slicing import (
    SLICE_COL,
    SLICES_COL,
    LargeSeries,
    SortOrder,
    assign_slices,
    repartition_by_size,
    compute_series_sizes,
)
from chequered.operators.windows import OPENING_COL, LookbackWindow, TrailingWindow

RACE_ORDER = SortOrder(["season", "round_no"])
RESULT_ORDER = SortOrder(
    ["season", "round_no", "driver", "row_id"], nulls_last=["driver"]
)

_JOIN_KEY = "_key_in_slice"


@dataclass(frozen=True)
class Timeline:
    """Rows ordered by `order`, with each series in a single partition. Operators append columns."""

    rows: DataFrame
    order: SortOrder

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def drop(self, *names: str) -> Self:
        return replace(self, rows=self.rows.drop(*names))

    def look_back(self, *windows: LookbackWindow) -> Self:
        """Apply lookback windows, which may only reference the timeline's original columns."""
        df = self.rows
        for window in windows:
            df = window.over(df, self.order.window(window.keys))
        return replace(self, rows=df)

    def look_back_by_race(self, window: TrailingWindow) -> Self:
        """Apply a trailing window whose length counts the group's previous races instead of rows."""
        race_number = F.dense_rank().over(RACE_ORDER.window(window.keys))
        numbered_df = self.rows.withColumn("_race", race_number)
        frame = (
            Window.partitionBy(*window.keys)
            .orderBy("_race")
            .rangeBetween(-window.length, -1)
        )
        return replace(self, rows=window.in_frame(numbered_df, frame).drop("_race"))

    def look_back_by_season(self, window: TrailingWindow) -> Self:
        """Apply a trailing window over previous seasons, counting years in which the group has no rows."""
        frame = (
            Window.partitionBy(*window.keys)
            .orderBy("season")
            .rangeBetween(-window.length, -1)
        )
        return replace(self, rows=window.in_frame(self.rows, frame))

    def overall(self, keys: Sequence[str], aggregates: Mapping[str, Column]) -> Self:
        """Add group-level aggregates to each row. These may also reference derived columns."""
        group_spec = Window.partitionBy(*keys)
        return self.with_columns(
            {name: expr.over(group_spec) for name, expr in aggregates.items()}
        )


@dataclass(frozen=True)
class SlicedTimeline(Timeline):
    """A timeline whose rows have a slice number; `source` holds the original materialized slices.

    A slice boundary may split a race, so race-level values are aggregated and joined back.
    `n_rows` is an upper bound on the row count of `source`, and `size` is the estimated number of
    rows produced from it. Together they determine the number of tasks.
    """

    source: DataFrame
    n_rows: int
    size: int

    def by_slice(self) -> DataFrame:
        """Repartition `source` by slice, scaling the partition count to its row count."""
        return repartition_by_size(self.source, self.n_rows, SLICE_COL, "series_id")

    def look_back(self, *windows: LookbackWindow) -> Self:
        """Apply lookback windows, co-locating each slice with all its opening rows in one shuffle."""
        windows_by_state_col = {
            f"_carried_{i}": window for i, window in enumerate(windows)
        }
        df = self.rows
        for state_col, window in windows_by_state_col.items():
            opening_df = window.opening(
                self.by_slice(), self.order, self.n_rows
            ).select(
                *window.keys,
                SLICE_COL,
                OPENING_COL,
                F.struct(*window.parts()).alias(state_col),
            )
            df = df.unionByName(opening_df, allowMissingColumns=True)
        # Each window needs its own sort and widens the rows, so scale tasks with the window count.
        df = repartition_by_size(
            df, self.size * math.ceil(len(windows) / 2), "series_id", SLICE_COL
        )

        is_data_row = F.isnull(OPENING_COL)
        for state_col, window in windows_by_state_col.items():
            temp_cols = {
                name: F.when(is_data_row, expr).otherwise(F.col(state_col)[name])
                for name, expr in window.parts().items()
            }
            # Isolate the other windows' opening rows in separate window partitions.
            group_spec = Window.partitionBy(
                *window.keys, SLICE_COL, is_data_row | F.isnotnull(state_col)
            )
            spec = group_spec.orderBy(
                F.asc_nulls_last(OPENING_COL), *self.order.columns(window.keys)
            )
            df = window.from_parts(df.withColumns(temp_cols), spec).drop(
                state_col, *temp_cols
            )
        return replace(self, rows=df.filter(is_data_row).drop(OPENING_COL))

    def look_back_by_race(self, window: TrailingWindow) -> Self:
        keys = list(dict.fromkeys([*window.keys, *RACE_ORDER.names]))
        aggregates = F.min(SLICE_COL).alias(SLICE_COL), *measure_aggregates(
            window.measures
        )
        races_df = _aggregate_with_slices(self.source, keys, *aggregates)
        race_timeline = replace(self, rows=races_df, order=RACE_ORDER, source=races_df)
        windowed = race_timeline.look_back(window.on_totals())
        return self.joined(windowed.rows.select(*keys, SLICES_COL, *window.names), keys)

    def look_back_by_season(self, window: TrailingWindow) -> Self:
        keys = [*window.keys, "season"]
        seasons_df = _aggregate_with_slices(
            self.source, keys, *measure_aggregates(window.measures)
        )
        windowed = Timeline(seasons_df, self.order).look_back_by_season(
            window.on_totals()
        )
        return self.joined(windowed.rows.select(*keys, SLICES_COL, *window.names), keys)

    def overall(self, keys: Sequence[str], aggregates: Mapping[str, Column]) -> Self:
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        return self.joined(_aggregate_with_slices(self.rows, keys, *agg_exprs), keys)

    def joined(self, summary_df: DataFrame, keys: Sequence[str]) -> Self:
        """Left join a summary with one row per key, whose `SLICES_COL` lists the slices with that key.

        Each summary row is replicated to those slices, so no join key has more rows than a slice.
        Wrapping the keys in a struct makes the join null-safe.
        """
        join_key = F.struct(*keys, SLICE_COL)
        exploded_df = summary_df.withColumn(
            SLICE_COL, F.explode(SLICES_COL)
        ).withColumn(_JOIN_KEY, join_key)
        lookup_df = repartition_by_size(
            exploded_df.drop(*keys, SLICE_COL, SLICES_COL), self.n_rows, _JOIN_KEY
        )
        df = repartition_by_size(
            self.rows.withColumn(_JOIN_KEY, join_key), self.n_rows, _JOIN_KEY
        )
        return replace(
            self,
            rows=df.join(with_hash_join_hint(lookup_df), _JOIN_KEY, "left").drop(
                _JOIN_KEY
            ),
        )


def apply_over_timeline(
    df: DataFrame,
    transform: Callable[[Timeline], DataFrame],
    order: SortOrder = RESULT_ORDER,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform` to regular and large series separately, and union the results.

    `order` must uniquely identify each row within a series. `sizes` gives the number of rows that
    `transform` produces per series, and defaults to the input row counts.
    """
    large_series, regular_size = LargeSeries.with_rest(
        compute_series_sizes(df) if sizes is None else sizes
    )
    if not large_series:
        return transform(
            Timeline(repartition_by_size(df, regular_size, "series_id"), order)
        )

    regular_df, large_df = large_series.split(df)
    sliced_df = assign_slices(large_df, order, large_series.size)
    large_result_df = transform(
        SlicedTimeline(
            sliced_df, order, sliced_df, sliced_df.count(), large_series.size
        )
    ).drop(SLICE_COL)
    return transform(
        Timeline(repartition_by_size(regular_df, regular_size, "series_id"), order)
    ).unionByName(large_result_df)


def _aggregate_with_slices(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys`, collecting the slices that contain each key into `SLICES_COL`."""
    return df.groupBy(*keys).agg(
        F.collect_set(SLICE_COL).alias(SLICES_COL), *aggregates
    )
