"""Model-based scores, as an alternative to list rank and manually configured offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.features import standard
from chequered.features.definitions import CIRCUIT_TYPES
from chequered.features.upcoming import (
    PRE_WEEKEND_FEATURES,
    PRE_WEEKEND_WINDOWS,
    build_upcoming_features,
)
from chequered.keys import RACE_KEY
from chequered.model.boosting import QUICK_SETTINGS, fit_trees, predict
from chequered.model.trees import Settings
from chequered.operators.joins import with_hash_join_hint
from chequered.projection.championship import Championship
from chequered.sources.scratch import pin, stage

# Only features known before the race weekend, so no grid or qualifying data.
INPUTS = [*PRE_WEEKEND_FEATURES, *CIRCUIT_TYPES]


def predict_scores(
    championship: Championship,
    history_df: DataFrame,
    keywords_df: DataFrame,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Train a model and predict each listed driver's finish in every remaining race, as `score`."""
    past_df = stage(
        history_df.join(with_hash_join_hint(championship.events), RACE_KEY, "left_anti")
    )
    train_df = (
        standard.add_circuit_types(
            standard.add_window_features(past_df, *PRE_WEEKEND_WINDOWS), keywords_df
        )
        .filter(F.isnotnull("finish_position"))
        .select(*INPUTS, F.col("finish_position").cast("double").alias("label"))
    )
    model = fit_trees(pin(train_df), INPUTS, settings)

    upcoming_df = build_upcoming_features(
        past_df, championship.drivers, championship.events
    )
    predictions_df = predict(
        model, standard.add_circuit_types(upcoming_df, keywords_df), INPUTS
    )
    return predictions_df.withColumnRenamed("prediction", "score")
