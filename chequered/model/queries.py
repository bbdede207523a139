"""Model queries over a directory of input tables. Each builds features and fits from scratch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.features.loading import feature_rows, read_results
from chequered.functions.splits import DEFAULT_SPLIT, TRAIN
from chequered.keys import SERIES_KEY
from chequered.model import encoding
from chequered.model.boosting import QUICK_SETTINGS, FinishModel
from chequered.model.effects import fit_effects
from chequered.model.encoding import ENCODED_INPUTS, INPUTS, TrainingMatrix
from chequered.model.per_series import fit_per_series
from chequered.operators.slicing import repartition_by_size
from chequered.quality.findings import Findings
from chequered.session import run_concurrently
from chequered.sources.scratch import new_scratch_path, pin


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consecutive integer codes for all drivers and for all teams."""
    history_df = read_results(spark, data_dir)

    def build_codes(category_col: str) -> DataFrame:
        return encoding.build_label_codes(history_df, category_col).select(
            F.lit(category_col).alias("kind"), "*"
        )

    driver_codes_df, team_codes_df = run_concurrently(
        spark, *[partial(build_codes, name) for name in ENCODED_INPUTS]
    )
    return driver_codes_df.unionByName(team_codes_df)


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's split, label and 25 numeric inputs, with missing values mean-imputed."""
    matrix = TrainingMatrix.build(pin(feature_rows(spark, data_dir)))
    return matrix.rows.select("row_id", "split", "label", *INPUTS)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and return its input features ranked by importance."""
    return FinishModel.fit_features(
        pin(feature_rows(spark, data_dir)), QUICK_SETTINGS
    ).importances(spark)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every result with a fitted model, before and after a save/load round trip."""
    features = pin(feature_rows(spark, data_dir))
    matrix = TrainingMatrix.build(features)
    model_dir = new_scratch_path(spark, "model")
    model = FinishModel.fit(matrix, QUICK_SETTINGS)
    model.save(spark, model_dir)
    scored_df = FinishModel.load(spark, model_dir).score(features)
    original_df = model.predict(matrix.rows).select("row_id", "split", "prediction")
    reloaded_df = scored_df.selectExpr("row_id", "prediction AS loaded_prediction")
    n_rows = features.count()
    return repartition_by_size(original_df, n_rows, "row_id").join(
        repartition_by_size(reloaded_df, n_rows, "row_id"), "row_id"
    )


def model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model for every series with enough history and check it against the quality gate."""
    return fit_per_series(_build_training_matrix(spark, data_dir))


def fit_driver_team_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate driver skill and team strength as separate effects."""
    return fit_effects(read_results(spark, data_dir))


def _build_training_matrix(spark: SparkSession, data_dir: str) -> TrainingMatrix:
    return TrainingMatrix.build(pin(feature_rows(spark, data_dir))).stored()
