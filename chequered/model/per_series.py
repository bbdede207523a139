"""Train a separate finishing-position model for every series with enough history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.functions.splits import TRAIN, VALIDATION, in_split
from chequered.keys import SERIES_KEY
from chequered.model.checks import MIN_TRAIN_ROWS
from chequered.model.encoding import TrainingMatrix
from chequered.model.metrics import DEFAULT_GATE, errors
from chequered.model.series_trees import predict_held_out
from chequered.model.trees import Settings
from chequered.operators.joins import attach, with_hash_join_hint, semi_join
from chequered.sources.scratch import pin

SHALLOW_SETTINGS = Settings(trees=4, max_depth=2, learning_rate=0.8)


def fit_per_series(
    matrix: TrainingMatrix,
    settings: Settings = SHALLOW_SETTINGS,
    min_train_rows: int = MIN_TRAIN_ROWS,
) -> DataFrame:
    """Fit and evaluate one model per series, and check it against the quality gate.

    Series with too few rows appear in the output but are not fitted.
    """
    train_label = F.when(in_split(TRAIN), F.col("label"))
    series_stats_df = pin(
        matrix.rows.groupBy(*SERIES_KEY)
        .agg(
            F.count(train_label).alias("train_rows"),
            F.count(F.when(in_split(VALIDATION), F.col("label"))).alias(
                "validation_rows"
            ),
            F.avg(train_label).alias("train_mean"),
        )
        .withColumn(
            "fitted", F.expr(f"train_rows >= {min_train_rows} AND validation_rows > 0")
        )
    )
    inputs = matrix.encoding.inputs
    eligible_series_df = with_hash_join_hint(series_stats_df.filter("fitted"))
    labelled_df = semi_join(
        matrix.labelled(TRAIN, VALIDATION), eligible_series_df, SERIES_KEY
    ).select(*SERIES_KEY, "label", in_split(TRAIN).alias("is_train"), *inputs)
    predictions_df = attach(
        predict_held_out(labelled_df, inputs, settings),
        with_hash_join_hint(series_stats_df),
        SERIES_KEY,
    )
    metrics_df = errors(predictions_df, SERIES_KEY, mean_mae=F.col("train_mean"))
    return series_stats_df.join(metrics_df, SERIES_KEY, "left").select(
        *SERIES_KEY,
        "train_rows",
        "validation_rows",
        "fitted",
        "mae",
        "r2",
        "mean_mae",
        DEFAULT_GATE.passes(F.col("mae"), F.col("r2")).alias("passed"),
    )
