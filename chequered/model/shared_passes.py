"""Distributed training of multiple gradient-boosted models using shared passes over the data.

Each pass computes histograms for one level of the current tree for all fits, so the number of
passes depends only on the deepest fit. Only histograms are collected. Their size is independent of
the row count, and no training rows reach the driver.

Below the root, a pass aggregates only the smaller child of each split, so at most half of the rows.
The larger child's histogram is derived from its parent by histogram subtraction.

Fits that share a fold are batched into groups (`teams`). Each state record holds a block and the
residuals of one group. Training takes hundreds of passes, so the state is an RDD cached on the
executors, which avoids query planning and table reads on each pass. Periodic checkpoints protect it
against executor loss. Materializing a new state costs far more than traversing a tree, so the most
recent trees are sent with each pass and applied on the fly.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import Row
from pyspark.sql import functions as F

from chequered.model.binning import BinnedRows
from chequered.model.histograms import (
    NUM_BINS,
    BLOCK_ROWS,
    SPLIT_DTYPE,
    Block,
    TreeTraversal,
    find_best_splits,
    derive_child_histograms,
    row_dtype,
)
from chequered.model.trees import FitSpec, FitResult
from chequered.operators.shipping import by_value
from chequered.sources.scratch import cached_states

_FITS_PER_GROUP = 9
_TASK_BYTES = 128 << 20
_TREES_PER_STATE = 5
_STATES_PER_CHECKPOINT = 5

# Each level aggregates about a third of a record's rows, and each aggregation has a fixed overhead.
_RECORD_ROWS = 3 * BLOCK_ROWS

# If the histograms of all tasks exceed this total size, reduce them by key before collecting.
_MAX_UNAGGREGATED_BYTES = 16 << 20

TreeLevels = list[np.ndarray]


@by_value
class TrainingProgress(NamedTuple):
    """Context for one training pass: the levels built so far for each fit's tree `number`.

    `pending` holds each fit's completed trees that are not yet applied to the state's residuals.
    """

    fits: Sequence[FitSpec]
    n_inputs: int
    number: int
    levels: Mapping[int, TreeLevels]
    pending: Mapping[int, Sequence[TreeLevels]]

    def growing(self) -> list[int]:
        """Return the indices of the fits whose current tree is incomplete."""
        return [
            fit
            for fit, tree in self.levels.items()
            if len(tree) < self.fits[fit].settings.levels
        ]

    def no_counts(self, fit: int) -> np.ndarray:
        """Return zeroed histograms for the nodes that the next pass aggregates."""
        n_nodes = len(self.levels[fit][-1]) if self.levels[fit] else 1
        return np.zeros((2, n_nodes, self.n_inputs * NUM_BINS), np.int64)

    def descent(self, fit: int, block: Block, residuals: np.ndarray) -> TreeTraversal:
        settings = self.fits[fit].settings
        pending = self.pending.get(fit, ())
        return TreeTraversal(
            block, residuals, settings, self.number, self.levels[fit], pending
        )


def train_distributed(rows: BinnedRows, fits: Sequence[FitSpec]) -> list[FitResult]:
    """Train all `fits` with one pass per tree level. Root passes also materialize any new state."""
    trees, pending = [[] for _ in fits], {}
    with cached_states(rows.rows.sparkSession, _STATES_PER_CHECKPOINT) as cache_state:
        state = cache_state(_build_initial_state(rows, fits))
        for tree_idx in range(max(spec.settings.trees for spec in fits)):
            if pending and tree_idx % _TREES_PER_STATE == 0:
                state, pending = (
                    cache_state(state.map(partial(_apply_trees, fits, pending))),
                    {},
                )
            levels = {
                fit: []
                for fit, spec in enumerate(fits)
                if tree_idx < spec.settings.trees
            }
            progress, histograms = (
                TrainingProgress(fits, rows.n_inputs, tree_idx, levels, pending),
                {},
            )
            while progress.growing():
                histograms = _next_level(state, histograms, progress)
                for fit, hist in histograms.items():
                    levels[fit].append(
                        find_best_splits(
                            hist.astype(float), fits[fit].settings, tree_idx
                        )
                    )
            pending = pending | {
                fit: [*pending.get(fit, ()), tree] for fit, tree in levels.items()
            }
            for fit in (fit for fit in levels if fits[fit].held_out is None):
                trees[fit].append(np.concatenate(levels[fit]))
        state = state.map(partial(_apply_trees, fits, pending))
        errors = state.flatMap(_errors_as_python_ints).reduceByKey(add).collectAsMap()
    return [
        FitResult(np.array(splits, SPLIT_DTYPE), [*map(float, errors[fit])])
        for fit, splits in enumerate(trees)
    ]


def _group_fits(fits: Sequence[FitSpec]) -> list[list[int]]:
    fits_by_fold = defaultdict(list)
    for fit, spec in enumerate(fits):
        fits_by_fold[spec.held_out].append(fit)
    return [
        ids[i : i + _FITS_PER_GROUP]
        for ids in fits_by_fold.values()
        for i in range(0, len(ids), _FITS_PER_GROUP)
    ]


def _build_initial_state(rows: BinnedRows, fits: Sequence[FitSpec]) -> RDD:
    """Build the state RDD from each fit group's blocks, partitioned into full waves of tasks."""
    fit_groups = _group_fits(fits)
    n_cores = rows.rows.sparkSession.sparkContext.defaultParallelism
    state_bytes = rows.n_rows * (
        len(fit_groups) * row_dtype(rows.n_inputs).itemsize + 8 * len(fits)
    )
    n_waves = math.ceil(state_bytes / _TASK_BYTES / n_cores)
    n_tasks = min(
        math.ceil(rows.n_rows / BLOCK_ROWS) * len(fit_groups), n_waves * n_cores
    )
    folds = F.lit([fits[group[0]].held_out for group in fit_groups]).cast("array<int>")
    return (
        rows.blocks()
        .select("*", F.posexplode(folds).alias("team", "own_fold"))
        .filter("held_out <=> own_fold")
        .repartition(n_tasks)
        .rdd.mapPartitions(
            partial(_build_initial_records, fits, fit_groups, rows.n_inputs)
        )
    )


def _build_initial_records(
    fits: Sequence[FitSpec],
    teams: list[list[int]],
    n_inputs: int,
    blocks: Iterator[Row],
) -> Iterator[tuple]:
    """Merge a partition's blocks into records, separating held-out rows so passes can skip them."""
    buffers = defaultdict(list)
    for block in blocks:
        rows = np.frombuffer(block.block, row_dtype(n_inputs))
        for held_out in np.unique(rows["held_out"]):
            key = block.team, held_out
            buffers[key].append(rows.compress(rows["held_out"] == held_out))
            if sum(map(len, buffers[key])) >= _RECORD_ROWS:
                yield _build_initial_record(
                    fits, teams[block.team], np.concatenate(buffers.pop(key))
                )
    for (group_idx, _), remaining in buffers.items():
        yield _build_initial_record(fits, teams[group_idx], np.concatenate(remaining))


def _build_initial_record(
    fits: Sequence[FitSpec], team: list[int], rows: np.ndarray
) -> tuple:
    """Build a state record: `Block` columns, residuals by fit, and per-tree errors by fit."""
    is_sampled = any(fits[fit].settings.row_share < 1 for fit in team)
    columns = {
        "bins": np.asfortranarray(rows["bins"]),
        "held_out": rows["held_out"].copy(),
        "draw": rows["draw"].copy() if is_sampled else np.empty(0, np.uint64),
    }
    return columns, dict.fromkeys(team, rows["label"].copy()), dict.fromkeys(team, ())


def _next_level(
    state: RDD, above: Mapping[int, np.ndarray], progress: TrainingProgress
) -> dict[int, np.ndarray]:
    """Compute each active fit's next-level histograms, given the parent histograms in `above`."""
    histograms = {fit: progress.no_counts(fit) for fit in progress.growing()}
    partials_rdd = state.mapPartitions(partial(_compute_level_histograms, progress))
    if (
        state.getNumPartitions() * sum(hist.nbytes for hist in histograms.values())
        > _MAX_UNAGGREGATED_BYTES
    ):
        partials_rdd = partials_rdd.reduceByKey(add)
    for (fit, node), node_hist in partials_rdd.collect():
        histograms[fit][:, node] += node_hist
    if not above:
        return histograms
    return {
        fit: derive_child_histograms(above[fit], progress.levels[fit][-1], hist)
        for fit, hist in histograms.items()
    }


def _compute_level_histograms(
    progress: TrainingProgress, records: Iterator[tuple]
) -> Iterator[tuple]:
    totals = defaultdict(int)
    active_fits = set(progress.growing())
    for columns, residuals, _ in records:
        block = Block(columns)
        if not block.learning.any():
            continue
        for fit in residuals.keys() & active_fits:
            traversal = progress.descent(fit, block, residuals[fit])
            totals[fit] += traversal.histograms().astype(np.int64)
    for fit, histograms in totals.items():
        for node in np.flatnonzero(histograms[0].any(axis=1)).tolist():
            yield (fit, node), histograms[:, node]


def _apply_trees(
    fits: Sequence[FitSpec], pending: Mapping[int, Sequence[TreeLevels]], record: tuple
) -> tuple:
    """Apply pending trees to a record. Fits that finished earlier keep only their errors."""
    columns, prev_residuals, errors = record
    block, errors = Block(columns), dict(errors)
    residuals = {
        fit: prev_residuals[fit] for fit in prev_residuals.keys() & pending.keys()
    }
    for fit in residuals:
        for tree in pending[fit]:
            residuals[fit] = residuals[fit] - block.explained(
                tree, fits[fit].settings.learning_rate
            )
            errors[fit] += (block.error(residuals[fit]),)
    return columns, residuals, errors


def _errors_as_python_ints(record: tuple) -> list[tuple[int, np.ndarray]]:
    """Return each fit's errors as Python integers so that summing them cannot overflow."""
    return [(fit, np.array(errors, object)) for fit, errors in record[-1].items()]
