"""Bin training data once for reuse across multiple boosted-tree models.

Each feature is split into roughly equal-frequency bins. Bin edges come from exact counts of values
bucketed to about 0.5% precision, so unlike sampled quantiles they are deterministic. When a fold is
held out, the edges, mean and scale are computed from the training folds only.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chequered.errors import InputError
from chequered.model.histograms import (
    NUM_BINS,
    BLOCK_ROWS,
    LABEL_BITS,
    leaf_values,
    row_dtype,
)
from chequered.model.trees import Ensemble
from chequered.operators.shipping import by_value
from chequered.session import run_concurrently

_STEPS_PER_DOUBLING = 128


@by_value
class Binning(NamedTuple):
    """Inclusive upper bin edges per feature, and the mean and scale used to normalize labels."""

    edges: np.ndarray
    mean: float
    scale: float
    n_rows: int

    def ensemble(self, trees: np.ndarray, learning_rate: float) -> Ensemble:
        """Convert trees fitted on bins and scaled labels to an `Ensemble` in the original units."""
        last_levels = trees[:, trees.shape[1] // 2 :]
        leaves = (
            np.array([leaf_values(level, learning_rate) for level in last_levels])
            / self.scale
        )
        inputs = trees["input"].astype(np.intp)
        thresholds = self.edges[inputs, trees["bin"]]
        gains = trees["gain"] / self.scale**2
        return Ensemble(self.mean, self.n_rows, inputs, thresholds, gains, leaves)


@dataclass(frozen=True)
class BinnedRows:
    """Labelled rows with one `Binning` per held-out fold. The key None means no holdout."""

    rows: DataFrame
    n_rows: int
    n_inputs: int
    binnings: dict[int | None, Binning]

    @classmethod
    def of(
        cls, labelled_df: DataFrame, inputs: Sequence[str], held_out: set[int | None]
    ) -> Self:
        """Fit the binnings. Requires `label`, the `inputs` and, if any fold is held out, `fold`."""
        fold = F.col("fold") if held_out - {None} else F.lit(0)
        rows, label_stats, value_counts = _compute_fold_stats(labelled_df, inputs, fold)
        binnings = {
            fold: _fit_binning(label_stats, value_counts, len(inputs), fold)
            for fold in held_out
        }
        return cls(rows, sum(row.n for row in label_stats), len(inputs), binnings)

    @classmethod
    def before_each(
        cls, labelled_df: DataFrame, inputs: Sequence[str], time_col: str
    ) -> dict[int, Self]:
        """Build an expanding-window training set for each `time_col` value except the first.

        Each is equivalent to calling `of` on the earlier rows. Counts are additive, so every row is
        aggregated once, however many windows include it.
        """
        rows, label_stats, value_counts = _compute_fold_stats(
            labelled_df, inputs, F.col(time_col)
        )

        def bin_rows_before(cutoff: int) -> Self:
            binning = _fit_binning(
                [row for row in label_stats if row.fold < cutoff],
                value_counts,
                len(inputs),
                None,
            )
            train_df = rows.filter(F.col("fold") < cutoff)
            return cls(train_df, binning.n_rows, len(inputs), {None: binning})

        return {row.fold: bin_rows_before(row.fold) for row in sorted(label_stats)[1:]}

    def only(self, held_out: set[int | None]) -> Self:
        """Return a copy with only the binnings for the `held_out` folds."""
        return replace(self, binnings={fold: self.binnings[fold] for fold in held_out})

    @property
    def size(self) -> int:
        """Total size of all blocks in bytes."""
        return self.n_rows * len(self.binnings) * row_dtype(self.n_inputs).itemsize

    def blocks(self) -> DataFrame:
        """Encode all rows as binary `block`s of `histograms.row_dtype` for each `held_out` fold."""
        rows = self.rows.withColumn("draw", F.xxhash64("label", "values"))
        return rows.mapInArrow(
            partial(_bin_rows, self.binnings), "held_out int, block binary"
        )


def build_input_array(inputs: Sequence[str]) -> Column:
    """Build the feature array. Nulls and NaNs left after mean imputation are replaced with 0."""
    expressions = ", ".join(
        f"coalesce(nanvl(double(`{name}`), 0D), 0D)" for name in inputs
    )
    return F.expr(f"array({expressions})")


def as_matrix(values: pa.Array, n_inputs: int) -> np.ndarray:
    return values.flatten().to_numpy().reshape(-1, n_inputs)


def _compute_fold_stats(
    labelled_df: DataFrame, inputs: Sequence[str], fold: Column
) -> tuple[DataFrame, list[Row], pa.Table]:
    """Return the assembled training rows, with per-fold label statistics and value counts."""
    rows = labelled_df.select(
        fold.alias("fold"),
        F.col("label").cast("double"),
        build_input_array(inputs).alias("values"),
    )
    label_stats, value_counts = run_concurrently(
        rows.sparkSession,
        _aggregate_label_stats(rows).collect,
        _value_counts(rows).toArrow,
    )
    return rows, label_stats, value_counts


def _aggregate_label_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("fold").agg(
        F.count("*").alias("n"),
        F.sum(F.col("label").cast("decimal(28, 12)")).alias("total"),
        F.min("label").alias("lowest"),
        F.max("label").alias("highest"),
    )


def _value_counts(rows: DataFrame) -> DataFrame:
    """Count feature values in log-scale buckets.

    The bucket count depends only on the value range, giving a few thousand rows per fold and feature.
    """
    bucket = F.floor(_STEPS_PER_DOUBLING * F.log2(F.abs("value")))
    return (
        rows.select("fold", F.posexplode("values").alias("input", "value"))
        .groupBy(
            "fold",
            "input",
            (F.col("value") > 0).alias("positive"),
            bucket.alias("step"),
        )
        .agg(F.max("value").alias("value"), F.count("*").alias("n"))
    )


def _fit_binning(
    labels: list[Row], value_counts: pa.Table, n_inputs: int, held_out: int | None
) -> Binning:
    labels = [row for row in labels if row.fold != held_out]
    if not labels:
        raise InputError("there are no labelled rows to learn from")
    value_counts = value_counts.filter(
        pc.field("fold").isin([row.fold for row in labels])
    )
    buckets = value_counts.group_by(["input", "positive", "step"])
    value_counts = buckets.aggregate([("value", "max"), ("n", "sum")]).sort_by(
        "value_max"
    )
    counts_by_input = (
        value_counts.filter(pc.field("input") == i) for i in range(n_inputs)
    )
    edges = [
        _compute_bin_edges(counts["value_max"].to_numpy(), counts["n_sum"].to_numpy())
        for counts in counts_by_input
    ]

    n_rows = sum(row.n for row in labels)
    label_range = max(row.highest for row in labels) - min(row.lowest for row in labels)
    scale = 2.0 ** (LABEL_BITS - math.frexp(label_range)[1])
    return Binning(
        np.array(edges), float(sum(row.total for row in labels) / n_rows), scale, n_rows
    )


def _compute_bin_edges(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute upper bin edges, with one bin per value if there are at most `NUM_BINS` values.

    Otherwise, use weighted quantiles, capping each value's weight at one bin's share of the total.
    """
    if len(values) > NUM_BINS:
        cumulative_weights = np.cumsum(np.minimum(counts, counts.sum() / NUM_BINS))
        quantile_ranks = np.arange(1, NUM_BINS) * cumulative_weights[-1] / NUM_BINS
        values = values[np.unique(np.searchsorted(cumulative_weights, quantile_ranks))]
    return np.append(values[: NUM_BINS - 1], np.full(NUM_BINS, np.inf))[:NUM_BINS]


def _bin_rows(
    binnings: dict[int | None, Binning], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folds = pa.array(list(binnings), pa.int32())
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch[start : start + BLOCK_ROWS]
            blocks = [_block(rows, binning, fold) for fold, binning in binnings.items()]
            yield pa.record_batch({"held_out": folds, "block": blocks})


def _block(rows: pa.RecordBatch, binning: Binning, held_out: int | None) -> bytes:
    values = as_matrix(rows["values"], len(binning.edges))
    block = np.empty(rows.num_rows, row_dtype(len(binning.edges)))
    block["label"] = (rows["label"].to_numpy() - binning.mean) * binning.scale
    block["draw"] = rows["draw"].to_numpy().view(np.uint64)
    block["held_out"] = rows["fold"].to_numpy() == held_out
    for input_index, edges in enumerate(binning.edges):
        block["bins"][:, input_index] = np.searchsorted(edges, values[:, input_index])
    return block.tobytes()
