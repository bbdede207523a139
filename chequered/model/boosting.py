"""The finishing-position model: gradient-boosted trees and their feature encoding."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.errors import InputError
from chequered.features.recipe import Recipe
from chequered.functions.splits import TRAIN
from chequered.model.binning import BinnedRows, as_matrix, build_input_array
from chequered.model.broadcast_fits import train_broadcast
from chequered.model.encoding import Encoding, TrainingMatrix
from chequered.model.histograms import ERROR_SCALE
from chequered.model.registry import ModelRegistry
from chequered.model.shared_passes import train_distributed
from chequered.model.trees import Ensemble, FitSpec, FitResult, Settings
from chequered.session import broadcast_fit_bytes, run_concurrently
from chequered.sources import folders
from chequered.sources.schemas import to_ddl
from chequered.sources.scratch import workspace
from chequered.sources.tables import create_small_df, table_path

NUM_TOP_INPUTS = 15

BASELINE_SETTINGS = Settings()

# Few trees and a high learning rate, for reports that refit a model only to analyse it.
QUICK_SETTINGS = Settings(trees=20, max_depth=4, learning_rate=0.3)

# At this many bytes of binned rows per core, a pass's runtime far exceeds its startup overhead.
_BUSY_CORE_BYTES = 64 << 20

_MODEL_ARTIFACTS = ["trees.parquet", *Encoding.SAVED_FILES]
_TREES_SCHEMA = {
    "tree": "INT",
    "base": "DOUBLE",
    "n_rows": "BIGINT",
    "inputs": "ARRAY<BIGINT>",
    **dict.fromkeys(("thresholds", "gains", "leaves"), "ARRAY<DOUBLE>"),
}


def fit_trees(
    labelled_df: DataFrame, inputs: Sequence[str], settings: Settings
) -> Ensemble:
    """Fit boosted trees to `label` with squared error loss.

    `labelled_df` is scanned three times and should be materialised. The result depends only on
    the row values, not on row order or partitioning.
    """
    return fit_binned(BinnedRows.of(labelled_df, inputs, {None}), settings)


def fit_binned(rows: BinnedRows, settings: Settings) -> Ensemble:
    """Like `fit_trees`, for rows whose binning has already been computed."""
    (result,) = _train_fits(rows, [FitSpec(settings)])
    return rows.binnings[None].ensemble(result.trees, settings.learning_rate)


def fit_expanding_window(
    labelled_df: DataFrame, inputs: Sequence[str], settings: Settings, time_col: str
) -> dict[int, Ensemble]:
    """For each value of `time_col` except the first, fit an ensemble on all earlier rows.

    Small fits run concurrently. Fits that saturate all cores run sequentially, since running them
    together would only evict each other's rows from the cache.
    """
    spark = labelled_df.sparkSession
    rows_by_cutoff = BinnedRows.before_each(labelled_df, inputs, time_col)
    max_bytes = spark.sparkContext.defaultParallelism * _BUSY_CORE_BYTES
    concurrent_cutoffs = [
        cutoff for cutoff, rows in rows_by_cutoff.items() if rows.size <= max_bytes
    ]
    fit = partial(fit_binned, settings=settings)
    concurrent_models = run_concurrently(
        spark, *[partial(fit, rows_by_cutoff[cutoff]) for cutoff in concurrent_cutoffs]
    )
    sequential_models = {
        cutoff: fit(rows)
        for cutoff, rows in rows_by_cutoff.items()
        if cutoff not in concurrent_cutoffs
    }
    return (
        dict(zip(concurrent_cutoffs, concurrent_models, strict=True))
        | sequential_models
    )


def held_out_errors(
    folds_df: DataFrame, inputs: Sequence[str], fits: Sequence[FitSpec]
) -> dict[FitSpec, list[float]]:
    """Return each fit's mean absolute error on its held-out `fold` after every boosting round.

    Each fold is binned once, and all fits are trained together. Each model is identical to the
    one `fit_trees` would produce from the other folds.
    """
    return compute_error_curves(
        BinnedRows.of(folds_df, inputs, {fit.held_out for fit in fits}), fits
    )


def compute_error_curves(
    rows: BinnedRows, fits: Sequence[FitSpec]
) -> dict[FitSpec, list[float]]:
    """Like `held_out_errors`, for rows whose binning has already been computed."""
    curves = {}
    for fit, result in zip(fits, _train_fits(rows, fits), strict=True):
        binning = rows.binnings[fit.held_out]
        mae_divisor = ERROR_SCALE * binning.scale * (rows.n_rows - binning.n_rows)
        curves[fit] = [total / mae_divisor for total in result.errors]
    return curves


def predict(trees: Ensemble, rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Add a `prediction` column, without rounding or clamping."""

    def predict_batch(values: pa.Array) -> pa.Array:
        return pa.array(trees.predict(as_matrix(values, len(inputs))))

    return rows.withColumn(
        "prediction", F.arrow_udf(predict_batch, "double")(build_input_array(inputs))
    )


@dataclass(frozen=True)
class FinishModel:
    """A tree ensemble trained on data up to `last_season`, with its encoding and feature config."""

    trees: Ensemble
    encoding: Encoding
    last_season: int
    recipe: Recipe | None = None

    @classmethod
    def fit(
        cls, matrix: TrainingMatrix, settings: Settings = BASELINE_SETTINGS
    ) -> Self:
        """Fit on the labelled training rows."""
        trees = fit_trees(matrix.labelled(TRAIN), matrix.encoding.inputs, settings)
        return cls(trees, matrix.encoding, matrix.seasons.last_train)

    @classmethod
    def fit_features(
        cls, features: DataFrame, settings: Settings = BASELINE_SETTINGS
    ) -> Self:
        """Fit on a materialised feature table whose training matrix is not needed elsewhere.

        Label codes and imputation means are computed from all rows. Only the labelled training
        rows are joined to the codes, and they are staged for the duration of the fit.
        """
        matrix = TrainingMatrix.build(features)
        with workspace(features.sparkSession) as stage_fn:
            return cls.fit(
                replace(matrix, rows=matrix.labelled(TRAIN)).stored(stage_fn), settings
            )

    def require_recipe(self, feature_config: Recipe | None) -> None:
        """Raise `InputError` if `feature_config` and the training config are both known and differ."""
        if feature_config and self.recipe and feature_config != self.recipe:
            raise InputError(
                f"the model needs features of {self.recipe}, not of {feature_config}"
            )

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add a `prediction` column to rows of a training matrix."""
        return predict(self.trees, encoded_df, self.encoding.inputs)

    def score(self, features: DataFrame) -> DataFrame:
        """Add a `prediction` column to a batch or streaming feature table, preserving its nulls."""
        backup_cols = {
            name: f"_given_{name}" for name in features.columns if name != "prediction"
        }
        with_backups_df = features.withColumns(
            {backup: F.col(f"`{name}`") for name, backup in backup_cols.items()}
        )
        restore_exprs = [
            f"`{backup}` AS `{name}`" for name, backup in backup_cols.items()
        ]
        return self.predict(self.encoding.apply(with_backups_df)).selectExpr(
            *restore_exprs, "prediction"
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return the input features ranked by their share of the total split gain."""
        scores = self.trees.importances(len(self.encoding.inputs)).tolist()
        ranked = sorted(
            zip(self.encoding.inputs, scores, strict=True), key=lambda x: (-x[1], x[0])
        )
        schema = {
            "feature": "STRING",
            "importance": "DOUBLE",
            "importance_rank": "INT",
            f"top_{NUM_TOP_INPUTS}": "BOOLEAN",
        }
        rows = [
            (*entry, rank, rank <= NUM_TOP_INPUTS)
            for rank, entry in enumerate(ranked, start=1)
        ]
        return create_small_df(spark, rows, schema)

    def save(self, spark: SparkSession, folder: str, on_trial: bool = False) -> int:
        """Save trees, codes, fill values and input list as a new version, and return its number.

        The version becomes current immediately, unless `on_trial` marks it as a candidate.
        """
        base, n_rows, *arrays = self.trees
        tree_rows = [
            (i, base, n_rows, *tree_arrays)
            for i, tree_arrays in enumerate(zip(*arrays, strict=True))
        ]
        trees_df = create_small_df(spark, tree_rows, _TREES_SCHEMA).coalesce(1)
        with ModelRegistry(spark, folder).add(on_trial) as (version, path):
            run_concurrently(
                spark,
                partial(trees_df.write.parquet, table_path(path, "trees")),
                partial(self.encoding.save, spark, path),
            )
            _require_model_artifacts(spark, path)
            folders.write_marker(spark, f"{path}/_last_season={self.last_season}")
            if self.recipe:
                self.recipe.record(spark, path)
        return version

    @classmethod
    def load(cls, spark: SparkSession, folder: str, version: int | None = None) -> Self:
        """Load the given model `version` from `folder`, defaulting to the current version."""
        path = ModelRegistry(spark, folder).path(version)
        _require_model_artifacts(spark, path)
        trees_df = spark.read.schema(to_ddl(_TREES_SCHEMA)).parquet(
            table_path(path, "trees")
        )
        _, base, n_rows, *arrays = zip(*sorted(trees_df.collect()), strict=True)
        trees = Ensemble(base[0], n_rows[0], *map(np.array, arrays))
        (last_season,) = folders.list_int_partition_values(spark, path, "_last_season")
        return cls(
            trees,
            Encoding.load(spark, path),
            last_season,
            Recipe.recorded_in(spark, path),
        )


def _train_fits(rows: BinnedRows, fits: Sequence[FitSpec]) -> list[FitResult]:
    if invalid_settings := [fit.settings for fit in fits if not fit.settings.is_valid]:
        raise InputError(f"no trees can be grown with {invalid_settings[0]}")
    rows = rows.only({fit.held_out for fit in fits})
    can_broadcast = rows.size <= broadcast_fit_bytes(rows.rows.sparkSession)
    return (
        train_broadcast(rows, fits) if can_broadcast else train_distributed(rows, fits)
    )


def _require_model_artifacts(spark: SparkSession, folder: str) -> None:
    missing = [
        artifact
        for artifact in _MODEL_ARTIFACTS
        if not folders.exists(spark, f"{folder}/{artifact}")
    ]
    if missing:
        raise InputError(f"the model in {folder} lacks: {', '.join(missing)}")
