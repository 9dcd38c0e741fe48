"""Tests for scoring with a Naive Bayes model that is too large to broadcast."""

import random

import pytest

from presslens.learning import naive_bayes
from presslens.learning.naive_bayes import NaiveBayes, predicted_class
from presslens.sources.tables import literal_table
from tests.support import physical_plan, collect_sorted_rows

WEIGHTS_SCHEMA = "feature long, fold int, class string, weight double"
EXAMPLES_SCHEMA = "id long, fold int, features array<long>"


def test_scoring_does_not_explode_features(spark, beyond_limits):
    weights = [(0, 1, "a", 1.0), (0, 1, "b", 0.0), (7, 1, "b", 2.0)]
    model = NaiveBayes(literal_table(spark, weights, WEIGHTS_SCHEMA))
    examples = literal_table(
        spark, [(1, 1, [7, 8]), (2, 1, None), (3, 2, [7])], EXAMPLES_SCHEMA
    )
    result = model.predict(examples, predicted_class())
    assert "explode" not in physical_plan(result)
    assert collect_sorted_rows(result) == [(1, "b"), (2, "a"), (3, None)]


@pytest.mark.parametrize("n_features", [20, 10_000])
def test_scores_each_example_with_all_weights_from_its_fold(
    spark, monkeypatch, n_features
):
    monkeypatch.setattr(naive_bayes, "FEATURES_PER_BLOCK", n_features)
    rng = random.Random(3)
    keys = [
        (feature, fold, label)
        for feature in range(30)
        for fold in range(3)
        for label in "abc"
    ]
    weights = {
        key: rng.randint(-3, 3) for key in keys if key[0] == 0 or rng.random() < 0.5
    }
    examples = [
        (i, i % 3, rng.sample(range(1, 40), rng.randrange(12))) for i in range(60)
    ]

    def expected_class(fold: int, features: list[int]) -> str:
        scores = {
            label: sum(weights.get((f, fold, label), 0) for f in features)
            for label in "abc"
        }
        return max(scores, key=scores.get)

    model = NaiveBayes(
        literal_table(spark, [(*k, w) for k, w in weights.items()], WEIGHTS_SCHEMA)
    )
    result = model.predict(
        literal_table(spark, examples, EXAMPLES_SCHEMA), predicted_class()
    )
    assert collect_sorted_rows(result) == [
        (i, expected_class(fold, [0, *features])) for i, fold, features in examples
    ]
