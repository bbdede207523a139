from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chequered.errors import InputError
from chequered.features.loading import feature_rows, read_results
from chequered.model import queries, sql
from chequered.model.boosting import FinishModel, fit_trees, predict
from chequered.model.effects import fit_effects, assign_series_buckets
from chequered.model.encoding import INPUTS, TrainingMatrix
from chequered.model.per_series import fit_per_series
from chequered.model.series_trees import predict_held_out
from chequered.model.trees import Settings
from chequered.session import MAX_GROUP_ROWS_KEY
from chequered.sources.scratch import pin
from tests.builders import values
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_queries,
    run_sql,
)

TINY_SETTINGS = Settings(trees=2, max_depth=3, learning_rate=0.3)


@pytest.fixture(scope="module")
def features(spark, data_dir):
    return pin(feature_rows(spark, data_dir))


@pytest.fixture(scope="module")
def matrix(features):
    return TrainingMatrix.build(features)


@pytest.fixture(scope="module")
def known(data_dir):
    """Return the SQL reference training matrix with the absolute error of a train-mean baseline."""
    matrix_pdf = run_sql(sql.TRAINING_MATRIX, data_dir).to_pandas().set_index("row_id")
    train_mean = matrix_pdf.label[matrix_pdf.split == "train"].mean()
    return matrix_pdf.assign(mean_error=(matrix_pdf.label - train_mean).abs())


@parametrize_queries(
    {
        queries.label_codes: sql.LABEL_CODES,
        queries.training_matrix: sql.TRAINING_MATRIX,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_held_out_labels_do_not_leak_into_training(matrix):
    corrupted_df = matrix.rows.withColumn(
        "label", F.expr("IF(split = 'train', label, 99)")
    )
    expected_df, actual_df = (
        FinishModel.fit(replace(matrix, rows=df), TINY_SETTINGS).predict(matrix.rows)
        for df in (matrix.rows, corrupted_df)
    )
    assert_same_rows(
        expected_df.select("row_id", "prediction"),
        actual_df.select("row_id", "prediction"),
    )


def test_feature_importances_are_normalized_and_ranked(spark, data_dir):
    ranked_pdf = queries.feature_importance(spark, data_dir).toPandas()
    assert sorted(ranked_pdf.feature) == sorted(INPUTS)
    assert ranked_pdf.importance.sum() == pytest.approx(1)
    assert ranked_pdf.sort_values("importance_rank").importance.is_monotonic_decreasing
    assert list(ranked_pdf.top_15) == list(ranked_pdf.importance_rank <= 15)


def test_loaded_model_predictions_match_fitted_model(spark, data_dir):
    scored_pdf = queries.score_with_saved_model(spark, data_dir).toPandas()
    assert (
        len(scored_pdf)
        == scored_pdf.row_id.nunique()
        == read_results(spark, data_dir).count()
    )
    assert np.isfinite(scored_pdf.prediction).all()
    assert list(scored_pdf.prediction) == list(scored_pdf.loaded_prediction)


def test_loading_incomplete_model_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="driver_codes"):
        FinishModel.load(spark, str(tmp_path))


def test_per_series_models_require_minimum_row_count(spark, larger_sample_dir):
    metrics_pdf = queries.model_per_series(spark, larger_sample_dir).toPandas()
    assert list(metrics_pdf.fitted) == list(
        (metrics_pdf.train_rows >= 1000) & (metrics_pdf.validation_rows > 0)
    )
    fitted_pdf = metrics_pdf[metrics_pdf.fitted]
    skipped_pdf = metrics_pdf[~metrics_pdf.fitted]
    assert len(fitted_pdf) > 1
    assert (fitted_pdf.mae < 0.7 * fitted_pdf.mean_mae).all()
    assert list(fitted_pdf.passed) == list(
        (fitted_pdf.mae <= 4.2) & (fitted_pdf.r2 >= 0.24)
    )
    assert skipped_pdf[["mae", "r2", "mean_mae"]].isna().all(axis=None)
    assert not skipped_pdf.passed.any()


def test_per_series_models_are_independent_of_partitioning(matrix, with_conf):
    baseline_df = fit_per_series(matrix, TINY_SETTINGS, min_train_rows=200)
    with with_conf({MAX_GROUP_ROWS_KEY: 10, "spark.sql.shuffle.partitions": 3}):
        repartitioned = replace(matrix, rows=matrix.rows.repartition(5))
        assert_same_rows(
            fit_per_series(repartitioned, TINY_SETTINGS, min_train_rows=200),
            baseline_df,
        )
    fitted_pdf = baseline_df.where("fitted").toPandas()
    assert len(fitted_pdf) > 0
    assert (fitted_pdf.mae < fitted_pdf.mean_mae).all()


def test_per_series_trees_learn_interaction_without_label_leakage(spark):
    rng = np.random.default_rng(0)
    series_pdf = pd.DataFrame(
        rng.integers(0, 10, (2000, 3)).astype(float), columns=["a", "b", "noise"]
    )
    true_labels = 10.0 * ((series_pdf.a > 4) & (series_pdf.b > 2))
    is_train = series_pdf.index < 1500
    series_pdf = series_pdf.assign(
        series_id=1, is_train=is_train, label=true_labels + 99 * ~is_train
    )
    predictions_pdf = predict_held_out(
        spark.createDataFrame(series_pdf), ["a", "b", "noise"], Settings(2, 2, 1.0)
    ).toPandas()
    assert len(predictions_pdf) == 500
    assert list(predictions_pdf.prediction) == pytest.approx(
        list(predictions_pdf.label - 99), abs=0.05
    )


def test_small_input_is_distributed_across_multiple_buckets(spark):
    bucketed_df = assign_series_buckets(spark.range(200).toDF("series_id"))
    assert set(values(bucketed_df, "bundle")) == set(range(8))


def assert_effects_satisfy_their_equations(
    effects_df, history_df, shrinkage, tolerance
):
    finishers_pdf = (
        history_df.where("dnf = 0")
        .dropna(subset=["driver", "team", "finish_position"])
        .toPandas()
    )
    effects_by_key = {tuple(row[:4]): row for row in effects_df.collect()}
    keys = {
        "driver": [
            (r.series_id, "driver", r.driver, 0) for r in finishers_pdf.itertuples()
        ],
        "team": [
            (r.series_id, "team", r.team, r.season) for r in finishers_pdf.itertuples()
        ],
    }
    assert set(effects_by_key) == {*keys["driver"], *keys["team"]}
    series_mean = finishers_pdf.groupby("series_id").finish_position.transform("mean")
    row_effects = {
        kind: [effects_by_key[key].adjusted_finish for key in keys[kind]] - series_mean
        for kind in keys
    }
    for target_kind, other_kind in (("driver", "team"), ("team", "driver")):
        residuals = (
            finishers_pdf.finish_position - series_mean - row_effects[other_kind]
        ).groupby(pd.Series(keys[target_kind]))
        assert (
            np.abs(
                row_effects[target_kind] - shrinkage * residuals.transform("mean")
            ).max()
            < tolerance
        )
        assert [effects_by_key[key].n_rows for key in keys[target_kind]] == list(
            residuals.transform("size")
        )


def test_driver_and_team_effects_converge(spark, data_dir):
    effects_df = queries.fit_driver_team_effects(spark, data_dir)
    assert_effects_satisfy_their_equations(
        effects_df, read_results(spark, data_dir), 0.8, 1e-11
    )


def test_effects_converge_for_series_too_large_for_one_task(
    spark, data_dir, tiny_tasks
):
    history_df = read_results(spark, data_dir)
    effects_df = fit_effects(history_df, shrinkage=0.1, tolerance=1e-8)
    assert_effects_satisfy_their_equations(effects_df, history_df, 0.1, 1e-7)
