"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned from the labels, so it is language-independent. To avoid target leakage, each
training example is featurized with an out-of-fold lexicon. The training set is also augmented with
examples diluted in clean text, so that long documents cannot hide toxicity.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chequered.llm import arrays
from chequered.llm.frames import (
    bounded_sample,
    temp_column_name,
    make_text_udf,
    text_or_empty,
)
from chequered.llm.labels import clean_binary_labels
from chequered.llm.toxic_features import (
    SEED_WORDS,
    Lexicon,
    TextCounts,
    tally,
    count_term_occurrences,
)
from chequered.sources.scratch import workspace
from chequered.sources.tables import create_small_df

_NUM_FOLDS = 5

# Per lexicon grade: the minimum fraction of a term's occurrences that are in toxic texts, and the
# minimum log-likelihood ratio of that fraction against the base rate.
_GRADE_THRESHOLDS = [(0.5, 6.0), (0.6, 8.0), (0.8, 12.0)]

# Number of clean examples mixed into each diluted example, assigned round-robin.
_DILUTION_FACTORS = (1, 3, 10, 30, 100)
_TEXT_COUNTS_SCHEMA = ", ".join(f"{name} array<long>" for name in TextCounts._fields)

# Calibration uses an identity prior with this many points. Each point outweighs an example plus its
# diluted copy, so that no single example can flip a prediction.
_PRIOR_POINTS, _PRIOR_WEIGHT = 11, 3.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. `max_examples` caps the labelled sample, and hence the lexicon size."""

    max_examples: int = 20_000
    trees: int = 20
    depth: int = 3
    seed_words: Sequence[str] = tuple(SEED_WORDS)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Predicts `base_rate` for every text if `trees` is None."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score`, the toxicity probability based only on the full `text`.

        A text of any length is toxic if any passage is. Null text is scored as an empty string,
        whose features are all 0. Identical texts get identical scores, other columns are preserved
        regardless of name, and empty input gives an empty result.
        """
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.base_rate))
        raw_col = temp_column_name()
        calibrated_col = temp_column_name()
        features_udf = make_text_udf(
            partial(_extract_features, self.lexicon), "array<double>"
        )
        vectors = array_to_vector(features_udf(text_or_empty()))
        params = {
            self.calibration.featuresCol: raw_col,
            self.calibration.predictionCol: calibrated_col,
        }
        scored = self.calibration.transform(
            _with_probability(self.trees, docs, vectors, raw_col), params
        )
        return scored.withColumn("score", F.col(calibrated_col)).drop(
            raw_col, calibrated_col
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a classifier on `docs` (`doc_id`, `text`) with 0/1 `labels` (`doc_id`, `toxic`).

    Up to `max_examples` labelled documents are sampled by hash. Four folds are used for training
    and the fifth for calibration. Null and conflicting labels are dropped, and examples are
    deduplicated. If the training folds lack either class, the model always predicts the fraction of
    toxic examples, or 0 if there are no examples.
    """
    valid_labels = clean_binary_labels(labels, "toxic").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    fold = F.pmod(F.xxhash64(text_or_empty()), F.lit(_NUM_FOLDS)).alias("fold")
    with workspace(docs.sparkSession) as materialize:
        sampled_labels = bounded_sample(
            materialize(valid_labels), ["doc_id"], settings.max_examples
        )
        examples = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        examples = materialize(examples.select("text", "label", fold).distinct())
        class_counts = np.zeros((2, _NUM_FOLDS), np.int64)
        for label, fold_id, count in (
            examples.groupBy("label", "fold").count().collect()
        ):
            class_counts[label, fold_id] = count
        base_rate = float(class_counts[1].sum() / max(class_counts.sum(), 1))
        if not class_counts[:, 1:].any(axis=1).all():
            return ToxicityModel(base_rate)

        *out_of_fold_lexicons, lexicon = _fit_lexicons(examples, class_counts, settings)
        # Repartition and sort so that the model does not depend on the input partitioning.
        features_df = _build_training_set(examples, out_of_fold_lexicons).repartition(
            _NUM_FOLDS, "fold"
        )
        features_df = materialize(
            features_df.sortWithinPartitions("features", "label")
        ).coalesce(_NUM_FOLDS)
        classifier = GBTClassifier(
            maxIter=settings.trees,
            maxDepth=settings.depth,
            maxBins=256,
            minInstancesPerNode=6,
            seed=0,
        )
        model = classifier.fit(features_df.filter("fold > 0"))
        return ToxicityModel(
            base_rate,
            lexicon,
            model,
            _fit_calibrator(model, features_df.filter("fold = 0")),
        )


def _fit_lexicons(
    examples: DataFrame, class_counts: np.ndarray, settings: ToxicitySettings
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon fitted on all folds."""
    term_counts = examples.mapInArrow(
        _count_terms, "term long, label long, fold long, uses long"
    )
    grade_cols = []
    for held_out in range(_NUM_FOLDS + 1):
        is_training = F.col("fold") != held_out
        clean_count, toxic_count = (
            F.sum(
                F.when(
                    is_training & (F.col("label") == label), F.col("uses")
                ).otherwise(0)
            )
            for label in (0, 1)
        )
        totals = class_counts[:, np.arange(_NUM_FOLDS) != held_out].sum(axis=1) + 1
        grade_cols.append(
            _grade_term(toxic_count, clean_count, float(totals[1] / totals.sum()))
        )
    terms = (
        term_counts.groupBy("term")
        .agg(F.array(*grade_cols).alias("grades"))
        .filter("array_max(grades) > 0")
        .collect()
    )
    grade_maps = [
        {term: grades[i] for term, grades in terms if grades[i]}
        for i in range(_NUM_FOLDS + 1)
    ]
    return [
        Lexicon.of(term_grades, settings.seed_words, len(_GRADE_THRESHOLDS))
        for term_grades in grade_maps
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch["fold"].to_numpy() * 2 + batch["label"].to_numpy()
        for group in np.unique(groups):
            terms, counts = count_term_occurrences(
                batch["text"].filter(groups == group)
            )
            fold, label = np.divmod(np.full(len(terms), group), 2)
            yield pa.record_batch(
                {"term": terms, "label": label, "fold": fold, "uses": counts}
            )


def _grade_term(toxic_count: Column, clean_count: Column, base_rate: float) -> Column:
    toxic_rate = F.try_divide(toxic_count, toxic_count + clean_count)
    llr = sum(
        F.coalesce(count * F.ln(observed / expected), F.lit(0.0))
        for count, observed, expected in (
            (toxic_count, toxic_rate, base_rate),
            (clean_count, 1 - toxic_rate, 1 - base_rate),
        )
    )
    conditions = [
        (toxic_rate >= max(min_rate, base_rate)) & (llr >= min_llr)
        for min_rate, min_llr in _GRADE_THRESHOLDS
    ]
    return sum(F.when(condition, 1).otherwise(0) for condition in conditions)


def _extract_features(lexicon: Lexicon, texts: pa.Array) -> pa.Array:
    return arrays.matrix_to_list_array(tally(texts, lexicon).features())


def _build_training_set(examples: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    """Compute `features` for the original examples and for copies diluted within their `fold`."""
    counts_udf = make_text_udf(
        partial(_count_texts_by_fold, lexicons), _TEXT_COUNTS_SCHEMA
    )
    sort_key = F.xxhash64("text", "label").alias("draw")
    return (
        examples.select(
            "label",
            "fold",
            sort_key,
            counts_udf(text_or_empty(), "fold").alias("tally"),
        )
        .select("label", "fold", "draw", "tally.*")
        .groupBy("fold")
        .applyInArrow(
            _augment_with_dilutions, "label int, fold long, features array<double>"
        )
        .withColumn("features", array_to_vector("features"))
    )


def _count_texts_by_fold(
    lexicons: list[Lexicon], texts: pa.Array, folds: pa.Array
) -> pa.Array:
    folds = folds.to_numpy()
    fold_counts = [
        tally(texts.filter(folds == fold), lexicon)
        for fold, lexicon in enumerate(lexicons)
    ]
    order = np.argsort(np.argsort(folds, kind="stable"))
    fields = [
        arrays.matrix_to_list_array(np.concatenate(field)[order])
        for field in zip(*fold_counts, strict=True)
    ]
    return pa.StructArray.from_arrays(fields, TextCounts._fields)


def _augment_with_dilutions(fold: pa.Table) -> pa.Table:
    """Return features for a fold's examples plus diluted copies of both toxic and clean ones.

    Counts can be aggregated, so the concatenated texts are never built. Toxic examples with no
    lexicon match are not diluted, as they would look like mislabelled clean text.
    """
    fold = fold.sort_by("draw")
    n_rows = fold.num_rows
    clean_indices = np.flatnonzero(fold["label"].to_numpy() == 0)
    counts = TextCounts(
        *(
            arrays.flatten_list_array(fold[name])[0].reshape(n_rows, -1)
            for name in TextCounts._fields
        )
    )
    offsets = arrays.sizes_to_offsets(
        1 + np.resize(_DILUTION_FACTORS, n_rows) * bool(clean_indices.size)
    )
    row_indices = np.random.default_rng(0).choice(
        clean_indices if clean_indices.size else 1, offsets[-1]
    )
    row_indices[offsets[:-1]] = np.arange(n_rows)
    features = np.concatenate(
        [counts.features(), counts.joined(row_indices, offsets).features()]
    )
    repeated_labels = pa.concat_tables([fold.select(["label", "fold"])] * 2)
    diluted_indices = np.union1d(
        clean_indices, np.flatnonzero(counts.peaks.any(axis=1))
    )
    output_indices = np.concatenate([np.arange(n_rows), n_rows + diluted_indices])
    return repeated_labels.append_column(
        "features", arrays.matrix_to_list_array(features)
    ).take(output_indices)


def _with_probability(
    model: GBTClassificationModel, df: DataFrame, vectors: Column, output_col: str
) -> DataFrame:
    features_col = temp_column_name()
    probability_col = temp_column_name()
    params = {
        model.featuresCol: features_col,
        model.probabilityCol: probability_col,
        model.rawPredictionCol: "",
        model.predictionCol: "",
    }
    scored = model.transform(df.withColumn(features_col, vectors), params)
    return scored.withColumn(
        output_col, vector_to_array(F.col(probability_col))[1]
    ).drop(features_col, probability_col)


def _fit_calibrator(
    model: GBTClassificationModel, holdout_df: DataFrame
) -> IsotonicRegressionModel:
    scored = _with_probability(model, holdout_df, F.col("features"), "raw")
    scored = scored.select(
        "raw", F.col("label").cast("double"), F.lit(1.0).alias("weight")
    )
    probabilities = np.linspace(0, 1, _PRIOR_POINTS).tolist()
    prior = [(p, p, _PRIOR_WEIGHT) for p in probabilities]
    prior = create_small_df(
        holdout_df.sparkSession, prior, dict.fromkeys(scored.columns, "double")
    )
    # The model outputs few distinct scores; aggregate ties so the regression gets one row for each.
    weighted_mean = F.sum(F.col("label") * F.col("weight")) / F.sum("weight")
    pooled = (
        scored.union(prior)
        .groupBy("raw")
        .agg(weighted_mean.alias("label"), F.sum("weight").alias("n"))
    )
    return IsotonicRegression(featuresCol="raw", weightCol="n").fit(pooled)
