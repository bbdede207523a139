"""Means, sums and counts that can be computed from partial aggregates.

A measure is defined once and can then be evaluated over a window frame, a group, or
pre-aggregated totals.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """The sum or mean of the SQL expression `amount`, or `default` if it has no values.

    For a mean over pre-aggregated rows, `weight` gives the number of values each row represents.
    """

    name: str
    amount: str
    is_mean: bool = False
    weight: str | None = None
    default: float | None = 0
    dtype: str = "double"

    def value(self, window: WindowSpec | None = None) -> Column:
        """Return the measure over `window` or as a group aggregate; null if there are no values."""

        def aggregate(sql: str) -> Column:
            return F.expr(sql) if window is None else F.expr(sql).over(window)

        if self.weight:
            return F.try_divide(
                aggregate(f"sum({self.amount})"), aggregate(f"sum({self.weight})")
            )
        return aggregate(
            f"avg({self.amount})" if self.is_mean else f"sum({self.amount})"
        )

    def or_default(self, value: Column | str) -> Column:
        return F.coalesce(value, F.lit(self.default)).cast(self.dtype)

    @property
    def parts(self) -> dict[str, str]:
        """Intermediate columns to sum for partial aggregation, as SQL expressions keyed by name."""
        exprs = {f"_{self.name}_amount": self.amount}
        if self.is_mean:
            exprs[f"_{self.name}_weight"] = (
                self.weight or f"bigint({self.amount} IS NOT NULL)"
            )
        return exprs

    def from_totals(self) -> Self:
        """Return an equivalent measure that reads the `parts` columns or their partial sums."""
        amount_col, *weight_cols = self.parts
        return replace(
            self, amount=amount_col, weight=weight_cols[0] if weight_cols else None
        )


def mean_of(name: str, column: str, default: float | None = None) -> Measure:
    """Create a measure that averages a column's non-null values."""
    return Measure(name, column, is_mean=True, default=default)


def sum_of(name: str, column: str) -> Measure:
    """Create a measure that sums a column's non-null values, defaulting to 0."""
    return Measure(name, column)


def count_of(name: str, condition: str = "true", dtype: str = "int") -> Measure:
    """Create a measure that counts the rows matching a SQL condition."""
    return Measure(name, f"IF({condition}, 1L, 0L)", dtype=dtype)


def measure_columns(measures: Iterable[Measure]) -> dict[str, Column]:
    """Return the intermediate columns of `measures` as a mapping for `withColumns`."""
    return {
        name: F.expr(sql) for measure in measures for name, sql in measure.parts.items()
    }


def measure_aggregates(measures: Iterable[Measure]) -> list[Column]:
    """Return aggregate expressions that sum the intermediate columns of `measures`."""
    return [
        F.sum(column).alias(name) for name, column in measure_columns(measures).items()
    ]
