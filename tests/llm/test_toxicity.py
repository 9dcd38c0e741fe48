"""Tests for the toxicity classifier chain on held-out documents. The toxic words are synthetic."""

import random

import numpy as np
import pytest

from presslens.llm import logistic, tables, toxicity
from presslens.sources.tables import literal_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import sample_data_dir

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def make_labelled_corpus(n_docs, seed):
    rng, rows, labels = random.Random(seed), [], []
    for doc_id in range(n_docs):
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.1
        toxic_words = [rng.choice(["Blorg", "“snivvet”", "ÜBELWICHT"])] * is_insult + [
            "smashify"
        ] * is_threat
        rows.append(
            (
                doc_id,
                " ".join(
                    [random_text(rng.randint(5, 200), rng.random()), *toxic_words]
                ),
            )
        )
        labels.append(
            (doc_id, int(is_insult), int(is_threat), int(is_insult or is_threat))
        )
    return rows, labels


@pytest.fixture(scope="module")
def chain(spark):
    rows, labels = make_labelled_corpus(700, seed=1)
    labels += [
        (None, 1, 1, 1),
        (77_777, 1, 1, 1),
        labels[0],
        (9001, None, None, None),
        (-7, 0, 0, 0),
    ]
    labels_df = literal_table(spark, labels, LABEL_SCHEMA)
    return toxicity.fit_chain(
        documents(spark, rows + EDGE_CASE_ROWS), labels_df, CATEGORIES
    )


def test_predicts_every_category_on_unseen_documents(spark, chain):
    rows, labels = make_labelled_corpus(300, seed=2)
    scored_df = toxicity.score_documents(documents(spark, rows), chain).select(
        "doc_id", *CATEGORIES
    )
    assert sorted(map(tuple, scored_df.collect())) == labels


def test_sparsely_labelled_category_learns_from_earlier_categories(spark):
    rows, labels = make_labelled_corpus(700, seed=1)
    strata = [
        [row for row in labels if row[1:3] == flags]
        for flags in [(1, 0), (0, 1), (0, 0)]
    ]
    labelled_subset = strata[0][:6] + strata[1][:3] + strata[2][:9]
    sparse_labels = [
        row if row in labelled_subset else (*row[:3], None) for row in labels
    ]
    docs = documents(spark, rows)
    model = toxicity.fit_chain(
        docs, literal_table(spark, sparse_labels, LABEL_SCHEMA), CATEGORIES
    )
    assert not model.links[-1].strengths.any()
    predictions = toxicity.score_documents(docs, model).collect()
    assert np.mean([row.toxic == labels[row.doc_id][3] for row in predictions]) > 0.95


def test_learns_stem_that_is_toxic_only_when_repeated(spark):
    def make_text(doc_id):
        forms = random.Random(doc_id).sample(
            [f"grumbl{suffix}" for suffix in "abcdefghijklmnop"], 3
        )
        return " ".join(
            [random_text(40, doc_id), *forms[: 3 if doc_id % 7 == 0 else 1]]
        )

    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(300)])
    labels = literal_table(
        spark, [(n, 0, 0, int(n % 7 == 0)) for n in range(150)], LABEL_SCHEMA
    )
    scored_df = toxicity.score_documents(
        docs, toxicity.fit_chain(docs, labels, ["toxic"])
    )
    assert sorted(row.doc_id for row in scored_df.collect() if row.toxic) == list(
        range(0, 300, 7)
    )


def test_edge_cases_are_not_flagged_and_long_texts_are_not_truncated(spark, chain):
    rows = [
        *EDGE_CASE_ROWS,
        (1, random_text(400_000, 0)),
        (2, random_text(400_000, 0) + " blorg"),
    ]
    predictions = toxicity.score_documents(documents(spark, rows), chain).collect()
    assert len(predictions) == len(rows) and [
        row.doc_id for row in predictions if row.toxic
    ] == [2]
    assert toxicity.score_documents(documents(spark, []), chain).collect() == []


def test_later_models_learn_from_out_of_fold_predictions(spark, monkeypatch):
    fits, original_fit = [], toxicity._fit_link

    def record_fit(features, target, train_mask, penalty):
        fits.append(
            (features, train_mask, original_fit(features, target, train_mask, penalty))
        )
        return fits[-1][-1]

    monkeypatch.setattr(toxicity, "_fit_link", record_fit)
    rows, labels = make_labelled_corpus(400, seed=3)
    labels_df = with_conflicting_columns(literal_table(spark, labels, LABEL_SCHEMA))
    toxicity.fit_chain(
        documents(spark, rows),
        labels_df,
        CATEGORIES[:2],
        max_labelled_rows=250,
        n_folds=2,
    )
    chained_feature = fits[-1][0].dense[:, -1]
    assert len(chained_feature) == 250 and (fits[0][1] != fits[1][1]).all()
    for features, train_mask, model in fits[:2]:
        assert np.array_equal(
            chained_feature[~train_mask], model.predict(features)[~train_mask]
        )


@pytest.mark.parametrize(
    "labels", [[], [(9003, 0, 0, 0)]], ids=["no labels", "no positives"]
)
def test_chain_without_positive_examples_flags_nothing(spark, labels):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = toxicity.fit_chain(
        docs, literal_table(spark, labels, LABEL_SCHEMA), CATEGORIES
    )
    assert not any(row.toxic for row in toxicity.score_documents(docs, model).collect())


def test_best_threshold_separates_classes_without_splitting_ties():
    scores = np.array([0.1, 0.2, 0.2, 0.8, 0.8, 0.8])
    target = np.array([0, 0, 0, 1, 1, 0], bool)
    assert logistic.find_best_threshold(scores, target) == pytest.approx(0.5)


def test_held_out_precision_and_recall_on_sample_data(spark):
    docs, labels = (
        tables.read(spark, sample_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity_chain(docs, labels.filter("doc_id % 4 > 0"))
    ground_truth = dict(
        labels.filter("doc_id % 4 = 0").select("doc_id", "toxic").collect()
    )
    flagged_ids = {
        row.doc_id
        for row in toxicity.score_documents(docs, model).filter("toxic").collect()
    }
    true_positives = sum(ground_truth.get(doc_id, 0) for doc_id in flagged_ids)
    assert true_positives >= 0.9 * sum(
        ground_truth.values()
    ) and true_positives >= 0.9 * len(flagged_ids & ground_truth.keys())
