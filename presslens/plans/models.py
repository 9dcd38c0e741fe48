"""Analyses that train a model on the corpus. See ``learning`` for the methods."""

from pyspark.sql import DataFrame, SparkSession

from presslens.learning import classifiers, clustering, forecast, related_terms, themes
from presslens.sources.tables import read_table, read_tables
from presslens.sources.workspace import new_scratch_path


def learn_name_gender(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict gender labels from spelling for first names missing from the dictionary."""
    names, articles = read_tables(spark, data_dir, "names_by_language", "articles")
    return classifiers.train_name_gender_classifier(
        names, articles, output or new_scratch_path(spark, "name-model")
    )


def learn_topic_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each article with a topic classifier to find on-topic articles the lexicon misses."""
    tables = read_tables(spark, data_dir, "articles", "lexicon")
    return classifiers.train_topic_classifier(
        *tables, output or new_scratch_path(spark, "topic-model")
    )


def learn_article_category(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each article's category with a classifier trained on publisher-assigned labels."""
    articles = read_table(spark, data_dir, "articles")
    return classifiers.train_category_classifier(
        articles, output or new_scratch_path(spark, "sections")
    )


def forecast_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly volume per language for the last study year from trend and seasonality."""
    return forecast.forecast_monthly_volume(read_table(spark, data_dir, "articles"))


def cluster_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster publishers by their distribution of article categories."""
    return clustering.cluster_publishers(read_table(spark, data_dir, "articles"))


def discover_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes from each language's on-topic articles, with their weights over the years."""
    return themes.discover_themes(*read_tables(spark, data_dir, "articles", "lexicon"))


def learn_related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate synonyms: words and phrases used in similar contexts to lexicon terms."""
    return related_terms.learn_related_terms(
        *read_tables(spark, data_dir, "articles", "lexicon")
    )
