"""Author-level analyses, including co-authors. Identical names are treated as one person."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslens.functions.bylines import first_name, gender_or_unknown, persons
from presslens.operators.articles import (
    with_partition_year,
    filter_not_null,
    with_country,
)
from presslens.operators.grouping import count_by, explode_non_null
from presslens.operators.joins import lookup
from presslens.operators.names import name_labels


def explode_authors(articles: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each byline into one row per ``person``, with ``n_persons`` and ``keep_cols``."""
    parsed = filter_not_null(articles, "author").withColumn(
        "persons", persons(F.col("author"))
    )
    with_counts = parsed.withColumn("n_persons", F.size("persons"))
    return explode_non_null(with_counts, "persons", "person", *keep_cols, "n_persons")


def filter_multi_author_bylines(articles: DataFrame) -> DataFrame:
    """Keep bylines containing a separator, a cheap prefilter that retains all co-authored rows."""
    return articles.filter(F.col("author").rlike("(?i)[;,]| and "))


def gender_counts_all_coauthors(articles: DataFrame, names: DataFrame) -> DataFrame:
    """Count author mentions and fractional credit per partition year and gender.

    Each article's credit is split equally among its authors.
    """
    mentions = explode_authors(with_partition_year(articles), "year")
    first_name_col = first_name(F.col("person")).alias("first_name")
    return (
        _with_gender(count_by(mentions, "year", "n_persons", first_name_col), names)
        .groupBy("year", "gender")
        .agg(
            F.sum("n").alias("n_mentions"),
            F.sum(F.col("n") / F.col("n_persons")).alias("credit"),
        )
    )


def distinct_authors_by_gender(
    articles: DataFrame, names: DataFrame, countries: DataFrame
) -> DataFrame:
    """Count distinct authors per country and gender, with their median and max article counts.

    The exact median is computed from a histogram of article counts rather than per-author rows.
    """
    country_articles = with_country(filter_not_null(articles, "author"), countries)
    bylines = country_articles.select("article_id", "country", "author").distinct()
    counts = count_by(
        explode_authors(bylines, "country"), "country", "person", into="n_articles"
    )
    first_name_col = first_name(F.col("person")).alias("first_name")
    return (
        _with_gender(count_by(counts, "country", "n_articles", first_name_col), names)
        .groupBy("country", "gender")
        .agg(
            F.sum("n").alias("n_persons"),
            F.percentile("n_articles", 0.5, F.col("n")).alias("median_articles"),
            F.max("n_articles").alias("max_articles"),
        )
    )


def author_retention(articles: DataFrame, names: DataFrame) -> DataFrame:
    """Compute the share of each yearly cohort of women and men with a byline in each later year."""
    active = (
        explode_authors(with_partition_year(articles), "year")
        .select("person", "year")
        .distinct()
    )
    with_cohort = active.withColumn(
        "cohort", F.min("year").over(Window.partitionBy("person"))
    )
    first_name_col = first_name(F.col("person")).alias("first_name")
    # Every member is active in the cohort's first year, so the maximum count is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort", "gender"))
    return (
        count_by(with_cohort, "cohort", "year", first_name_col)
        .join(name_labels(names).filter(F.col("gender").isin("M", "F")), "first_name")
        .groupBy("cohort", "gender", "year")
        .agg(F.sum("n").alias("n_active"))
        .withColumn("retention", F.col("n_active") / cohort_size)
    )


def coauthor_gender_mix(articles: DataFrame, names: DataFrame) -> DataFrame:
    """Count male, female and mixed-gender co-author pairs per partition year.

    ``expected_mixed`` is the number of mixed pairs expected under random pairing. Pair counts are
    derived from the number of men and women on each article, without enumerating the pairs.
    """
    bylines = filter_multi_author_bylines(with_partition_year(articles)).select(
        "article_id", "year", "author"
    )
    coauthors = explode_authors(bylines.distinct(), "article_id", "year").withColumn(
        "first_name", first_name(F.col("person"))
    )
    men, women = F.col("men"), F.col("women")
    pair_counts = (
        lookup(coauthors, name_labels(names), "first_name", costly=True)
        .groupBy("article_id", "year")
        .agg(
            F.count_if(F.col("gender") == "M").alias("men"),
            F.count_if(F.col("gender") == "F").alias("women"),
        )
        .filter(men + women > 1)
        .groupBy("year")
        .agg(
            F.shiftright(F.sum(men * (men - 1)), 1).alias("male_pairs"),
            F.shiftright(F.sum(women * (women - 1)), 1).alias("female_pairs"),
            F.sum(men * women).alias("mixed_pairs"),
        )
    )
    n_pairs = F.col("male_pairs") + F.col("female_pairs") + F.col("mixed_pairs")
    p_female = (2 * F.col("female_pairs") + F.col("mixed_pairs")) / (2 * n_pairs)
    return pair_counts.withColumn(
        "expected_mixed", n_pairs * 2 * p_female * (1 - p_female)
    )


def _with_gender(counts: DataFrame, names: DataFrame) -> DataFrame:
    labelled = counts.join(name_labels(names), "first_name", "left")
    return labelled.withColumn("gender", gender_or_unknown(F.col("gender")))
