"""Naive Bayes classifiers for name gender, article topic and news category.

Each ``train_*`` function writes its ``model``, ``predictions`` and held-out ``quality`` metric to
an output directory. Predictions for labelled examples are always out-of-fold. The ``predict_*``
functions apply a saved model to new rows.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.functions.text import tokens, remove_terms
from presslens.learning.evaluation import accuracy, compute_roc_auc
from presslens.learning.naive_bayes import (
    NaiveBayes,
    predicted_class,
    class_probability,
    assign_fold,
)
from presslens.operators.articles import distinct_article_texts
from presslens.operators.matching import TermMatcher
from presslens.operators.names import count_first_names, name_labels
from presslens.sources import files
from presslens.sources.csv_files import write_csv
from presslens.sources.tables import literal_table, save_table
from presslens.sources.workspace import materialize

log = logging.getLogger(__name__)

SUFFIX_LENGTHS = (1, 2, 3, 4)

# Name suffixes are correlated, as are the words of a text. Naive Bayes treats them as independent
# and is overconfident, so its log odds are divided by this before conversion to a probability.
TEMPERATURE = 3.0


def train_name_gender_classifier(
    names: DataFrame, articles: DataFrame, output_dir: str
) -> DataFrame:
    """Train on character n-grams and predict ``p_female`` for labelled and unlisted first names."""
    labels = name_labels(names).toDF("name", "label").withColumn("listed", F.lit(True))
    observed_names = count_first_names(articles).select(
        F.col("first_name").alias("name")
    )
    is_eligible = F.col("label").isin("M", "F") | (
        F.col("listed").isNull() & (F.col("name") != "")
    )
    examples = materialize(
        labels.join(observed_names, "name", "full")
        .filter(is_eligible)
        .select(
            "name",
            "label",
            _char_ngram_features(),
            assign_fold(F.col("label"), "name").alias("fold"),
        ),
        "examples",
    )
    predictions = _save_predictions(
        _score_name_examples(_train(examples, output_dir), examples), output_dir
    )
    _report(names.sparkSession, output_dir, "accuracy", accuracy(predictions, "label"))
    return predictions


def predict_name_gender(names: DataFrame, model: NaiveBayes) -> DataFrame:
    """Return ``name, p_female, predicted`` for each distinct lower-case ``name``."""
    return _score_name_examples(
        model, names.select("name").distinct().select("name", _char_ngram_features())
    )


def train_topic_classifier(
    articles: DataFrame, lexicon: DataFrame, output_dir: str
) -> DataFrame:
    """Train with lexicon matches as labels and score each article, with matched terms removed.

    High scores for articles that are not ``on_topic`` indicate coverage the lexicon misses.
    """
    label = F.col("on_topic").cast("string")
    examples = materialize(
        _build_topic_examples(articles, lexicon).withColumn(
            "fold", assign_fold(label, "features")
        ),
        "examples",
    )
    model = _train(examples.withColumn("label", label), output_dir)
    predictions = _save_predictions(_score_topic_examples(model, examples), output_dir)
    _report(
        articles.sparkSession,
        output_dir,
        "auc",
        compute_roc_auc(predictions, "on_topic"),
    )
    return predictions


def predict_topic(
    articles: DataFrame, lexicon: DataFrame, model: NaiveBayes
) -> DataFrame:
    """Return ``article_id, on_topic, score`` for each article with text in a lexicon language."""
    return _score_topic_examples(model, _build_topic_examples(articles, lexicon))


def train_category_classifier(articles: DataFrame, output_dir: str) -> DataFrame:
    """Train on titles and bodies and predict the news category of every article with text."""
    examples = materialize(
        _build_category_examples(articles).withColumn(
            "fold", assign_fold(F.col("category"), "features")
        ),
        "examples",
    )
    model = _train(examples.withColumnRenamed("category", "label"), output_dir)
    predictions = _save_predictions(
        _score_category_examples(model, examples), output_dir
    )
    _report(
        articles.sparkSession, output_dir, "accuracy", accuracy(predictions, "category")
    )
    return predictions


def predict_category(articles: DataFrame, model: NaiveBayes) -> DataFrame:
    """Return ``article_id, category, predicted`` for each article with text."""
    return _score_category_examples(model, _build_category_examples(articles))


def _char_ngram_features() -> Column:
    """Hash a name's suffixes and all of its character trigrams except the last."""
    suffix_hashes = [
        F.xxhash64(F.lit(length), F.right("name", F.lit(length)))
        for length in SUFFIX_LENGTHS
    ]
    trigrams = F.regexp_extract_all("name", F.lit(r"(?s)(?=(...).)"), 1)
    trigram_hashes = F.transform(trigrams, lambda trigram: F.xxhash64(trigram))
    return F.array_union(F.array(suffix_hashes), trigram_hashes).alias("features")


def _hashed_word_features(text: Column) -> Column:
    hashes = F.transform(tokens(text), lambda word: F.xxhash64("language", word))
    return F.array_distinct(hashes).alias("features")


def _build_topic_examples(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    matcher = TermMatcher(lexicon)
    texts = distinct_article_texts(matcher.covered(articles))
    matches = matcher.find(texts, "article_id", "plain_text", terms="plain_text")
    masked_text = remove_terms(F.col("plain_text"), F.col("terms"))
    return matches.select(
        "article_id",
        (F.size("terms") > 0).alias("on_topic"),
        _hashed_word_features(masked_text),
    )


def _build_category_examples(articles: DataFrame) -> DataFrame:
    texts = distinct_article_texts(articles, "title", "category")
    return texts.select(
        "article_id",
        "category",
        _hashed_word_features(F.concat_ws(" ", "title", "plain_text")),
    )


def _score_name_examples(model: NaiveBayes, examples: DataFrame) -> DataFrame:
    probabilities = model.predict(
        examples, class_probability("F", "M", TEMPERATURE).alias("p_female")
    )
    return probabilities.withColumn(
        "predicted", F.when(F.col("p_female") >= 0.5, "F").otherwise("M")
    )


def _score_topic_examples(model: NaiveBayes, examples: DataFrame) -> DataFrame:
    return model.predict(
        examples, class_probability("true", "false", TEMPERATURE).alias("score")
    )


def _score_category_examples(model: NaiveBayes, examples: DataFrame) -> DataFrame:
    return model.predict(examples, predicted_class().alias("predicted"))


def _train(examples: DataFrame, output_dir: str) -> NaiveBayes:
    return NaiveBayes.train(examples, files.join(output_dir, "model"))


def _save_predictions(predictions: DataFrame, output_dir: str) -> DataFrame:
    return save_table(predictions, files.join(output_dir, "predictions"))


def _report(
    spark: SparkSession, output_dir: str, metric: str, value: float | None
) -> None:
    log.info("held-out %s of the model in %s: %s", metric, output_dir, value)
    metric_df = literal_table(spark, [(metric, value)], "measure string, value double")
    write_csv(metric_df, files.join(output_dir, "quality"))
