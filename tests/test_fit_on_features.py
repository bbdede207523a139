import numpy as np
import pytest

from chequered.model import boosting
from chequered.model import queries as model_queries
from chequered.model.boosting import FinishModel, fit_trees
from chequered.model.encoding import TrainingMatrix
from chequered.model.trees import Settings
from chequered.streaming import queries as stream_queries
from tests.builders import records, table, values
from tests.plans import get_physical_plan


def test_fit_features_matches_fit_on_full_training_matrix(spark):
    entries = [
        (2022 + n % 4, f"D{n % 8}", n % 9 or None, n % 7 or None) for n in range(120)
    ]
    results = records("season driver grid_position finish_position", *entries)
    features = table(spark, "results_history", results)
    settings = Settings(3, 2)
    model = FinishModel.fit_features(features, settings)
    reference = FinishModel.fit(TrainingMatrix.build(features), settings)
    assert all(map(np.array_equal, model.trees, reference.trees))
    scores = [
        values(m.score(features), "row_id prediction") for m in (model, reference)
    ]
    assert scores[0] == scores[1]


@pytest.mark.parametrize(
    "query", [model_queries.feature_importance, stream_queries.stream_score_entries]
)
def test_encodes_only_training_rows_exactly_once(spark, sample_dir, monkeypatch, query):
    fit_inputs = []

    def fit_trees_spy(labelled_df, *args):
        assert "Join" not in get_physical_plan(labelled_df)
        assert (
            spark.read.parquet(*labelled_df.inputFiles()).count() == labelled_df.count()
        )
        fit_inputs.append(labelled_df)
        return fit_trees(labelled_df, *args)

    monkeypatch.setattr(boosting, "fit_trees", fit_trees_spy)
    query(spark, sample_dir)
    assert len(fit_inputs) == 1
