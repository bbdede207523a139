"""Lookback windows over the preceding rows of a group.

Each class defines a window computation and its *opening rows*: synthetic rows prepended to a slice
to carry over the window state from earlier slices. They are computed from one partial aggregate
per group and slice, so no step has to hold an entire group.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chequered.functions.numbers import null_to_zero
from chequered.operators.measures import Measure, measure_columns, measure_aggregates
from chequered.operators.slicing import SLICE_COL, SortOrder, repartition_by_size

OPENING_COL = "_opening"

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class LookbackWindow(ABC):
    """A window over preceding rows, partitioned by `keys`. Rows with a null key have no history."""

    keys: Sequence[str]

    @abstractmethod
    def parts(self) -> dict[str, Column]:
        """Return the temporary columns that hold each row's input to the window."""

    @abstractmethod
    def from_parts(self, df: DataFrame, spec: WindowSpec) -> DataFrame:
        """Add the window's output columns to a DataFrame that already has the `parts` columns."""

    @abstractmethod
    def opening(self, sliced_df: DataFrame, order: SortOrder, n_rows: int) -> DataFrame:
        """Return the opening rows: `keys`, slice number, sort position (`OPENING_COL`) and `parts`.

        With small groups, the number of partial aggregates can reach the input row count, `n_rows`.
        """

    def over(self, df: DataFrame, spec: WindowSpec) -> DataFrame:
        """Add the window's output columns to a DataFrame without precomputed `parts` columns."""
        temp_cols = self.parts()
        return self.from_parts(df.withColumns(temp_cols), spec).drop(*temp_cols)

    def _if_known(self, value: Column) -> Column:
        return F.when(
            F.expr(" AND ".join(f"`{key}` IS NOT NULL" for key in self.keys)), value
        )

    def _earlier_slices(self, start: int = Window.unboundedPreceding) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_COL).rowsBetween(start, -1)


@dataclass(frozen=True)
class MeasureWindow(LookbackWindow):
    """A window that adds one column for each of its `measures`."""

    measures: Sequence[Measure]

    @property
    def names(self) -> list[str]:
        return [measure.name for measure in self.measures]

    def on_totals(self) -> Self:
        """Return an equivalent window that reads pre-aggregated `parts` columns."""
        return replace(
            self, measures=[measure.from_totals() for measure in self.measures]
        )

    def parts(self) -> dict[str, Column]:
        return measure_columns(self.measures)

    def from_parts(self, df: DataFrame, spec: WindowSpec) -> DataFrame:
        return self.on_totals().over(df, spec)

    def in_frame(self, df: DataFrame, frame: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                m.name: m.or_default(self._if_known(m.value(frame)))
                for m in self.measures
            }
        )


@dataclass(frozen=True)
class CumulativeWindow(MeasureWindow):
    """Measures over all preceding rows. A single opening row carries over the running totals."""

    def over(self, df: DataFrame, spec: WindowSpec) -> DataFrame:
        return self.in_frame(df, spec.rowsBetween(*_PRECEDING_ROWS_FRAME))

    def opening(self, sliced_df: DataFrame, order: SortOrder, n_rows: int) -> DataFrame:
        totals_df = sliced_df.groupBy(*self.keys, SLICE_COL).agg(
            *measure_aggregates(self.measures)
        )
        running_totals = {
            name: F.sum(name).over(self._earlier_slices()) for name in self.parts()
        }
        return repartition_by_size(totals_df, n_rows, *self.keys).withColumns(
            {**running_totals, OPENING_COL: F.lit(0)}
        )


@dataclass(frozen=True)
class TrailingWindow(MeasureWindow):
    """Measures over the previous `length` rows. Opening rows are the last rows of earlier slices."""

    length: int

    def over(self, df: DataFrame, spec: WindowSpec) -> DataFrame:
        return self.in_frame(df, spec.rowsBetween(-self.length, -1))

    def opening(self, sliced_df: DataFrame, order: SortOrder, n_rows: int) -> DataFrame:
        group_cols = [*self.keys, SLICE_COL]
        temp_cols = self.parts()
        recency_rank = F.row_number().over(order.window(group_cols, backwards=True))
        tails_df = (
            sliced_df.withColumns({**temp_cols, "_age": recency_rank})
            .filter(F.col("_age") <= self.length)
            .groupBy(*group_cols)
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("_age", *temp_cols)), asc=False
                ).alias("_tail")
            )
        )
        # Each tail has at least one row, so the previous `length` tails always cover the frame.
        preceding_rows = F.flatten(
            F.collect_list("_tail").over(self._earlier_slices(-self.length))
        )
        return (
            repartition_by_size(tails_df, n_rows, *self.keys)
            .withColumn("_tail", preceding_rows)
            .select(*group_cols, F.posexplode("_tail").alias(OPENING_COL, "_row"))
            .select(*group_cols, OPENING_COL, "_row.*")
        )


@dataclass(frozen=True)
class RunLengthWindow(LookbackWindow):
    """The number of preceding rows since the last one that matched the SQL condition `breaks`.

    A single opening row carries over the current run length.
    """

    breaks: str
    name: str

    def parts(self) -> dict[str, Column]:
        return {
            "_length": F.expr("1L"),
            "_break_at": F.expr(f"IF({self.breaks}, 1L, NULL)"),
        }

    def from_parts(self, df: DataFrame, spec: WindowSpec) -> DataFrame:
        """Add the run length. Each row represents `_length` rows, with the last break at `_break_at`."""
        frame = spec.rowsBetween(*_PRECEDING_ROWS_FRAME)
        last_break = F.expr("max(coalesce(_offset + _break_at, 0))").over(frame)
        run_length = null_to_zero(self._if_known(F.col("_offset") - last_break)).cast(
            "int"
        )
        offset_df = df.withColumn("_offset", null_to_zero(F.sum("_length").over(frame)))
        return offset_df.withColumn(self.name, run_length).drop("_offset")

    def opening(self, sliced_df: DataFrame, order: SortOrder, n_rows: int) -> DataFrame:
        group_cols = [*self.keys, SLICE_COL]
        summary_df = (
            sliced_df.withColumn(
                "_position", F.row_number().over(order.window(group_cols))
            )
            .groupBy(*group_cols)
            .agg(
                F.count("*").alias("_length"),
                F.expr(f"max(_position) FILTER (WHERE {self.breaks}) AS _break_at"),
            )
        )
        summary_df = repartition_by_size(summary_df, n_rows, *self.keys)
        run_lengths_df = self.from_parts(
            summary_df, Window.partitionBy(*self.keys).orderBy(SLICE_COL)
        )
        return run_lengths_df.selectExpr(
            *group_cols,
            f"0 AS {OPENING_COL}",
            f"{self.name} AS _length",
            "bigint(NULL) AS _break_at",
        )
