"""Train many boosted models on binned data that is small enough to broadcast.

Each distributed pass costs a fraction of a second however small the data, and a hyperparameter
search needs thousands of passes. Below a size threshold, Spark therefore parallelises over fits
instead of rows. The algorithm matches `shared_passes` and produces bit-identical trees.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from operator import iadd

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from chequered.model.binning import BinnedRows
from chequered.model.histograms import (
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


def train_broadcast(rows: BinnedRows, fits: Sequence[FitSpec]) -> list[FitResult]:
    """Broadcast the binned rows and train each fit in its own task."""
    spark = rows.rows.sparkSession
    buffers_by_fold = defaultdict(bytearray)
    for held_out, block in rows.blocks().collect():
        buffers_by_fold[held_out] += block
    broadcast_rows = spark.sparkContext.broadcast(
        {
            fold: np.frombuffer(buffer, row_dtype(rows.n_inputs))
            for fold, buffer in buffers_by_fold.items()
        }
    )
    try:
        fit_ids_df = spark.range(len(fits), numPartitions=len(fits))
        results = fit_ids_df.mapInArrow(
            partial(_train_fit_batches, broadcast_rows, fits),
            "fit long, trees binary, errors array<double>",
        ).collect()
    finally:
        broadcast_rows.destroy()
    return [
        FitResult(
            np.frombuffer(trees, SPLIT_DTYPE).reshape(
                -1, 2 ** fits[fit_id].settings.levels - 1
            ),
            errors,
        )
        for fit_id, trees, errors in sorted(results)
    ]


@by_value
def _train_fit_batches(
    shared: Broadcast, fits: Sequence[FitSpec], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fit_id in (fit_id for batch in batches for fit_id in batch["id"].to_pylist()):
        trees, errors = train_local(shared.value[fits[fit_id].held_out], fits[fit_id])
        yield pa.record_batch(
            {"fit": [fit_id], "trees": [trees.tobytes()], "errors": [errors]}
        )


def train_local(rows: np.ndarray, fit: FitSpec) -> FitResult:
    chunks = [
        rows[start : start + BLOCK_ROWS] for start in range(0, len(rows), BLOCK_ROWS)
    ]
    blocks = [Block(chunk) for chunk in chunks]
    residuals = [chunk["label"].copy() for chunk in chunks]
    trees = []
    errors = []
    for tree_index in range(fit.settings.trees):
        block_residuals = zip(blocks, residuals, strict=True)
        traversals = [
            TreeTraversal(*pair, fit.settings, tree_index) for pair in block_residuals
        ]
        levels, histograms = [], None
        for _ in range(fit.settings.levels):
            merged = reduce(iadd, (traversal.histograms() for traversal in traversals))
            histograms = (
                derive_child_histograms(histograms, levels[-1], merged)
                if levels
                else merged
            )
            levels.append(find_best_splits(histograms, fit.settings, tree_index))
            for traversal in traversals:
                traversal.follow(levels[-1])
        residuals = [traversal.residuals() for traversal in traversals]
        errors.append(float(sum(map(Block.error, blocks, residuals))))
        if fit.held_out is None:
            trees.append(np.concatenate(levels))
    return FitResult(np.array(trees, SPLIT_DTYPE), errors)
