"""Tests for the ML models: held-out metrics, data leakage, and reuse of saved models."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from presslens.functions.numbers import (
    G_CRITICAL_VALUE,
    g_statistic,
    may_be_significant,
)
from presslens.learning import classifiers, clustering, forecast, related_terms, themes
from presslens.learning.naive_bayes import NaiveBayes
from presslens.plans import models
from presslens.sources.csv_files import read_csv
from presslens.sources.tables import literal_table, read_table, read_tables
from tests import plain
from tests.support import (
    articles,
    assert_same_rows,
    make_dataframe,
    collect_sorted_rows,
    read_table_rows,
)


def read_quality_metric(spark, output_dir) -> float:
    return float(read_csv(spark, str(output_dir / "quality")).first().value)


def load_saved_model(spark, output_dir) -> NaiveBayes:
    return NaiveBayes.load(spark, str(output_dir / "model"))


def test_name_gender_classifier_is_accurate_and_reloadable(spark, given_dir, tmp_path):
    result = models.learn_name_gender(spark, given_dir, str(tmp_path))
    labelled = result.filter("label IS NOT NULL").collect()
    accuracy = np.mean([row.label == row.predicted for row in labelled])
    assert accuracy > 0.83 and read_quality_metric(spark, tmp_path) == pytest.approx(
        accuracy
    )
    bias = np.mean([row.p_female - (row.label == "F") for row in labelled])
    assert abs(bias) < 0.03
    unlabelled_df = result.filter("label IS NULL").drop("label")
    rescored_df = classifiers.predict_name_gender(
        unlabelled_df, load_saved_model(spark, tmp_path)
    )
    assert_same_rows(rescored_df, unlabelled_df)


def test_name_gender_prediction_has_no_label_leakage(spark, given_dir, tmp_path):
    names_df, articles_df = read_tables(
        spark, given_dir, "names_by_language", "articles"
    )
    probabilities = []
    for label in "FM":
        train_df = names_df.union(
            make_dataframe(spark, "names_by_language", [("zzessa", "en", label)])
        )
        result = classifiers.train_name_gender_classifier(
            train_df, articles_df, str(tmp_path / label)
        )
        probabilities.append(result.filter("name = 'zzessa'").first().p_female)
    assert probabilities[0] == pytest.approx(probabilities[1], rel=1e-12)


def test_topic_classifier_ranks_matches_higher_with_terms_masked(
    spark, given_dir, tmp_path
):
    result = models.learn_topic_articles(spark, given_dir, str(tmp_path)).collect()
    scores = plain.group_by_key((row.on_topic, row.score) for row in result)
    auc = (np.sign(np.subtract.outer(scores[True], scores[False])).mean() + 1) / 2
    assert auc > 0.88 and read_quality_metric(spark, tmp_path) == pytest.approx(
        auc, abs=0.005
    )

    term = plain.terms(given_dir)["en"][0]
    rows = [
        {"language": "en", "plain_text": text}
        for text in ("tolile", f"{term}ish tolile")
    ]
    lexicon = read_table(spark, given_dir, "lexicon")
    rescored_df = classifiers.predict_topic(
        articles(spark, rows), lexicon, load_saved_model(spark, tmp_path)
    )
    (_, base_label, base_score), (_, term_label, term_score) = collect_sorted_rows(
        rescored_df
    )
    assert (base_label, term_label, base_score) == (False, True, term_score)


def test_category_classifier_is_accurate_and_reloadable(spark, given_dir, tmp_path):
    result = models.learn_article_category(spark, given_dir, str(tmp_path))
    accuracy = np.mean(
        [row[1] == row[2] for row in result.collect() if row.category is not None]
    )
    assert accuracy > 0.65 and read_quality_metric(spark, tmp_path) == pytest.approx(
        accuracy
    )
    unlabelled_df = read_table(spark, given_dir, "articles").filter("category IS NULL")
    rescored_df = classifiers.predict_category(
        unlabelled_df, load_saved_model(spark, tmp_path)
    )
    assert_same_rows(rescored_df, result.filter("category IS NULL"))


def test_classifiers_score_every_edge_case_row(spark, awkward_dir, beyond_limits):
    labels = plain.labels(awkward_dir)
    lexicon = plain.terms(awkward_dir)
    text_rows = [
        row for row in plain.read_distinct_articles(awkward_dir) if row["plain_text"]
    ]
    first_names = {
        plain.first_name(row["author"])
        for row in plain.read_distinct_articles(awkward_dir)
    }

    names_df = models.learn_name_gender(spark, awkward_dir).filter(
        "p_female BETWEEN 0 AND 1"
    )
    expected = [(name, label) for name, label in labels.items() if label in ("M", "F")]
    expected += [(name, None) for name in first_names - set(labels) if name]
    assert_same_rows(names_df.select("name", "label"), expected)

    scores_df = models.learn_topic_articles(spark, awkward_dir).filter(
        "score BETWEEN 0 AND 1"
    )
    covered_rows = [row for row in text_rows if row["language"] in lexicon]
    expected = [
        (row["article_id"], plain.on_topic(row, lexicon)) for row in covered_rows
    ]
    assert_same_rows(scores_df.drop("score"), expected)

    categories_df = models.learn_article_category(spark, awkward_dir).filter(
        "predicted IS NOT NULL"
    )
    expected = [(row["article_id"], row["category"]) for row in text_rows]
    assert_same_rows(categories_df.drop("predicted"), expected)


@pytest.mark.parametrize("category", ["sport", None])
def test_category_classifier_handles_one_or_no_labelled_articles(
    spark, tmp_path, category
):
    df = articles(
        spark, [{"plain_text": "goal", "category": category}, {"plain_text": "42"}]
    )
    result = classifiers.train_category_classifier(df, str(tmp_path))
    assert collect_sorted_rows(result) == [(1, category, category), (2, None, category)]


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, given_dir):
    df = read_table(spark, given_dir, "articles")
    result = forecast.forecast_monthly_volume(df)
    previous_year_df = forecast.forecast_monthly_volume(df, range(2016, 2024))
    baseline = Counter({row[:2]: row.actual for row in previous_year_df.collect()})
    errors = [
        (r.actual - r.forecast, r.actual - baseline[r[:2]]) for r in result.collect()
    ]
    model_error, baseline_error = np.abs(errors).sum(axis=0)
    assert model_error < 0.9 * baseline_error
    no_holdout_df = forecast.forecast_monthly_volume(
        df.filter(F.col("published_date") < "2024")
    )
    assert collect_sorted_rows(no_holdout_df.drop("actual")) == collect_sorted_rows(
        result.drop("actual")
    )


def test_forecast_extrapolates_linear_trend_and_clips_at_zero(spark):
    monthly_counts = {"up": [1, 2, 3], "down": [9, 1, 0]}
    rows = [
        {"language": language, "published_date": f"{year}-{month:02}-01"}
        for language, counts in monthly_counts.items()
        for year, n in enumerate(counts, start=2021)
        for month in list(range(1, 13)) * n
    ]
    rows.append({"language": "new", "published_date": "2024-01-01"})
    result = forecast.forecast_monthly_volume(
        articles(spark, rows), range(2021, 2025)
    ).collect()
    assert Counter((row.language, round(row.forecast, 4)) for row in result) == {
        ("up", 4.0): 12,
        ("down", 0.0): 12,
    }


def test_clusters_are_compact_and_report_distance_to_centroid(spark, given_dir):
    rows = read_table_rows(given_dir, "articles")
    pairs = [(row["publisher"], row["category"]) for row in rows]
    by_host = plain.group_by_key(pair for pair in pairs if None not in pair)
    categories = sorted(
        {category for labels in by_host.values() for category in labels}
    )
    result = models.cluster_publishers(spark, given_dir).collect()
    expected_counts = [
        (host, len(labels)) for host, labels in by_host.items() if len(labels) >= 10
    ]
    assert_same_rows([row[:2] for row in result], expected_counts)

    profiles = np.array(
        [[by_host[r[0]].count(c) / r.n_articles for c in categories] for r in result]
    )
    clusters = np.array([row.cluster for row in result])
    centroids = np.array(
        [profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), clusters]
    assert [row.distance for row in result] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (assigned_distances**2).sum() <= (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() / 2


def test_fewer_profiles_than_clusters(spark):
    rows = [
        {"publisher": host, "category": ""}
        for host in ["a.de", "b.de"] * 10 + ["small.de"]
    ]
    result = clustering.cluster_publishers(articles(spark, rows))
    assert collect_sorted_rows(result) == [("a.de", 10, 0, 0.0), ("b.de", 10, 0, 0.0)]


def generate_words(stem: str, n: int) -> list[str]:
    return [stem + letter for letter in "abcdefghijklmnopqrstuvwxyz"[:n]]


def test_recovers_synthetic_themes_and_yearly_weights(spark):
    rng = random.Random(3)
    theme_mix = {
        2016: ["ice"] * 3 + ["coal", "law"],
        2024: ["ice", "coal"] + ["law"] * 3,
    }
    rows = [
        {
            "partition_year": year,
            "language": "en",
            "plain_text": " the ".join(
                ["Climate", *rng.choices(generate_words(stem, 12), k=8)]
            ),
        }
        for year, stems in theme_mix.items()
        for stem in stems * 60
    ]
    rows += [{"language": "en", "plain_text": text} for text in ["icea lawa", "", None]]
    lexicon = make_dataframe(spark, "lexicon", [("EN", "climate")])
    weights = {}
    for row in themes.discover_themes(
        articles(spark, rows), lexicon, n_themes=3
    ).collect():
        (stem,) = {word[:-1] for word in row.top_words.split()}
        weights[row.year, stem] = row.weight
    expected = {
        (year, s): stems.count(s) / 5
        for year, stems in theme_mix.items()
        for s in stems
    }
    assert weights == pytest.approx(expected)


def test_discovers_rare_word_theme_without_dropping_articles(spark):
    rng = random.Random(4)
    common_words = [
        word for stem in generate_words("any", 18) for word in generate_words(stem, 25)
    ]
    rare_samples = [rng.choices(generate_words("peat", 12), k=8) for _ in range(60)]
    texts = [
        ["climate", *rng.choices(common_words, k=30), *rare]
        for rare in rare_samples + [[]] * 900
    ]
    rows = [{"language": "en", "plain_text": " ".join(text)} for text in texts]
    doc_freq = Counter(word for text in texts for word in set(text))
    assert not any(word.startswith("peat") for word, _ in doc_freq.most_common(400))

    rows += [{"language": "sv", "plain_text": "klimat", "article_id": 0}] * 2
    lexicon = make_dataframe(spark, "lexicon", [("EN", "climate"), ("SV", "klimat")])
    result = themes.discover_themes(
        articles(spark, rows), lexicon, n_themes=40
    ).collect()
    (peat_theme,) = [row for row in result if (row.top_words or "").count("peat") == 8]
    assert 55 <= peat_theme.n_articles <= 65
    assert sum(row.n_articles for row in result if row.language == "en") == len(texts)
    assert ("sv", themes.UNASSIGNED, None, 2020, 1, 1.0) in result


@pytest.mark.parametrize(
    ("synonym", "max_words"),
    [("ocean height", 3), ("mean ocean height", 3), ("waterline", 1)],
)
def test_finds_synonym_that_never_cooccurs_with_lexicon_term(spark, synonym, max_words):
    rng = random.Random(5)
    context_stems = {
        "sea level": "tide",
        synonym: "tide",
        "coal": "mine",
        "cup final": "goal",
    }
    rows = []
    for phrase, stem in [*context_stems.items()] * 40:
        context = rng.choices(generate_words(stem, 20), k=4)
        filler = rng.choices(generate_words("any", 20), k=20)
        text = " ".join(
            [*filler[:10], *context[:2], phrase.title(), *context[2:], *filler[10:]]
        )
        rows.append({"language": "en", "plain_text": text})
    lexicon = make_dataframe(spark, "lexicon", [("EN", "sea level"), ("EN", "coal")])
    result = related_terms.learn_related_terms(
        articles(spark, rows), lexicon, k=60, reach=3, max_words=max_words
    )
    candidates = {row.candidate: row for row in result.collect()}
    assert "cup final" not in candidates and "sea" not in candidates
    assert candidates[synonym][1:4] == (1, synonym, 40)
    assert candidates[synonym].closest_term == "sea level"


def test_themes_and_related_terms_are_well_formed(spark, data_dir):
    result = models.discover_themes(spark, data_dir).collect()
    for weights in plain.group_by_key(
        ((r.language, r.year), r.weight) for r in result
    ).values():
        assert sum(weights) == pytest.approx(1)
    lexicon = plain.terms(data_dir)
    hits = [
        row
        for row in plain.read_distinct_articles(data_dir)
        if plain.on_topic(row, lexicon)
    ]
    group_keys = [
        (row.language, row.year) for row in result for _ in range(row.n_articles)
    ]
    assert Counter(group_keys) == Counter(
        (row["language"], row["partition_year"]) for row in hits
    )
    candidates = models.learn_related_terms(spark, data_dir).collect()
    for language, rows in plain.group_by_key(
        (row.language, row) for row in candidates
    ).items():
        assert sorted(row.rank for row in rows) == list(range(1, len(rows) + 1))
        assert not {row.candidate for row in rows} & set(lexicon[language])


def test_saved_model_scores_out_of_vocabulary_name(spark, tmp_path):
    names_df = make_dataframe(
        spark, "names_by_language", [("ann", "en", "F"), ("bob", "en", "M")]
    )
    classifiers.train_name_gender_classifier(
        names_df, articles(spark, []), str(tmp_path)
    )
    unseen_df = literal_table(spark, [("気",)], "name string")
    result = classifiers.predict_name_gender(
        unseen_df, load_saved_model(spark, tmp_path)
    )
    assert result.collect() == [("気", 0.5, "F")]


def test_significance_prefilter_prunes_without_false_negatives(spark):
    rates = [1e-6, 0.01, 0.1, 0.5, 0.9, 0.999]
    grid = [
        (hits, n, rate)
        for n in (1, 2, 3, 10, 400)
        for hits in range(n + 1)
        for rate in rates
    ]
    counts_df = literal_table(spark, grid, "hits long, trials long, rate double")
    columns = list(map(F.col, counts_df.columns))
    result = counts_df.select(
        g_statistic(*columns) > G_CRITICAL_VALUE, may_be_significant(*columns)
    )
    assert set(result.collect()) == {(True, True), (False, True), (False, False)}
