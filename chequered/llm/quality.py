"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.llm import arrays
from chequered.llm.frames import make_text_udf
from chequered.llm.labels import clean_binary_labels, prefilter_labelled_docs
from chequered.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from chequered.operators.joins import attach

_NUM_FEATURES = len(STATISTIC_NAMES)
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """A per-class Gaussian. `whitener` is its covariance's precomputed inverse Cholesky factor."""

    log_prior: float
    mean: np.ndarray
    whitener: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density plus the log prior, omitting the constant common to all classes."""
        squared_distances = np.square(
            np.einsum("ij,kj->ik", features - self.mean, self.whitener)
        ).sum(axis=1)
        return (
            self.log_prior
            + np.log(np.diag(self.whitener)).sum()
            - squared_distances / 2
        )


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score`, the probability of good quality, based only on `text`.

        Null text is scored as empty text, whose statistics are all 0, and long text is never
        truncated. Identical texts get identical scores, other columns are preserved regardless of
        their names, and empty input gives an empty result.
        """
        score_udf = make_text_udf(
            lambda texts: self.probabilities(compute_text_statistics(texts)), "double"
        )
        return docs.withColumn("score", score_udf("text"))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds_poor = self.poor.log_density(features) - self.good.log_density(
            features
        )
        return np.exp(-np.logaddexp(0, log_odds_poor))


def fit_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
) -> QualityModel:
    """Fit on all `docs` (`doc_id`, `text`) labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    Tasks emit only partial moment sums. Each class covariance is shrunk towards the overall
    covariance by `pooling`, and towards its diagonal by `shrinkage`. Null and conflicting labels
    are skipped; duplicate documents each count. A class with no rows uses the other's distribution,
    so scores depend only on the smoothed priors. With no labels at all, every score is 0.5.
    """
    valid_labels = clean_binary_labels(labels, "quality")
    features_udf = make_text_udf(
        lambda texts: arrays.matrix_to_list_array(compute_text_statistics(texts)),
        "array<double>",
    )
    features = prefilter_labelled_docs(docs, labels).select(
        "doc_id", features_udf("text").alias("point")
    )
    moment_sums = (
        attach(features, valid_labels, ["doc_id"], "inner")
        .mapInArrow(_compute_partial_moments, "label long, moments array<double>")
        .select("label", F.posexplode("moments"))
        .groupBy("label", "pos")
        .agg(F.sum("col"))
    )
    moments = np.zeros((2, (_NUM_FEATURES + 1) ** 2))
    for label, position, total in moment_sums.collect():
        moments[label, position] = total
    return fit_from_moments(
        moments.reshape(2, _NUM_FEATURES + 1, -1), pooling, shrinkage
    )


def fit_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Fit the model from each class's sum of outer products of (1, features)."""
    total_moments = moments.sum(axis=0)
    _, overall_covariance = _mean_and_covariance(total_moments)
    gaussians = []
    for class_moments in moments:
        count = class_moments[0, 0]
        mean, covariance = _mean_and_covariance(
            class_moments if count else total_moments
        )
        covariance = (1 - pooling) * covariance + pooling * overall_covariance
        covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(
            np.diag(overall_covariance)
        )
        cholesky_factor = np.linalg.cholesky(
            covariance + _MIN_VARIANCE * np.eye(len(mean))
        )
        prior = (count + 1) / (total_moments[0, 0] + 2)
        gaussians.append(Gaussian(np.log(prior), mean, np.linalg.inv(cholesky_factor)))
    return QualityModel(*gaussians)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    moments = moments / max(moments[0, 0], 1)
    mean = moments[0, 1:]
    return mean, moments[1:, 1:] - np.outer(mean, mean)


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for batch in batches:
        features = arrays.flatten_list_array(batch["point"])[0].reshape(
            -1, _NUM_FEATURES
        )
        features = np.column_stack([np.ones(len(features)), features])
        for label in (0, 1):
            class_features = features[batch["label"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    yield pa.record_batch(
        {
            "label": [0, 1],
            "moments": arrays.matrix_to_list_array(moments.reshape(2, -1)),
        }
    )
