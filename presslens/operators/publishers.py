"""Corpus composition by publisher and country.

Publishers are compared without normalization. Each analysis first aggregates articles to counts,
so even a host with a third of the corpus causes no data skew in later stages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslens.defaults import STUDY_YEARS
from presslens.functions.dates import year_prefix
from presslens.functions.hosts import host_suffix
from presslens.functions.numbers import zero_if_null
from presslens.operators.articles import (
    with_partition_year,
    filter_not_null,
    filter_by_publication_year,
    with_country,
)
from presslens.operators.grouping import count_by, weighted_mode, top_k_per_group


def top_countries_per_year(
    articles: DataFrame, countries: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` countries by article count per year, breaking ties alphabetically.

    The year is the first four characters of the date, so malformed dates appear as separate years.
    """
    year = year_prefix(F.col("published_date")).alias("year")
    counts = count_by(with_country(articles, countries), year, "country", into="count")
    sort_cols = [F.desc("count"), "country"]
    return (
        top_k_per_group(counts, ["year"], sort_cols, k)
        .drop("rank")
        .orderBy(F.desc("year"), *sort_cols)
    )


def unique_publishers_by_language(articles: DataFrame) -> DataFrame:
    """Count distinct publishers per language, and those that publish only in that language."""
    counts = count_by(
        filter_not_null(articles, "language", "publisher"), "language", "publisher"
    )
    return (
        counts.withColumn(
            "n_languages", F.count("*").over(Window.partitionBy("publisher"))
        )
        .groupBy("language")
        .agg(
            F.count("*").alias("n_publishers"),
            F.count_if(F.col("n_languages") == 1).alias("n_exclusive"),
            F.sum("n").alias("n_articles"),
        )
    )


def country_share_change(
    articles: DataFrame, countries: DataFrame, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """Compare each country's share and rank per publication year with the previous year."""
    articles_with_country = with_country(
        filter_by_publication_year(articles, years), countries
    )
    yearly_counts = (
        count_by(articles_with_country, "country", F.year("published").alias("year"))
        .groupBy("country")
        .agg(F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("by_year"))
        .withColumn("year", F.explode(F.lit(list(years))))
        .select(
            "country",
            "year",
            zero_if_null(F.col("by_year")[F.col("year")]).alias("n_articles"),
        )
    )
    year_window = Window.partitionBy("year")
    ranked = yearly_counts.withColumns(
        {
            "share": F.try_divide("n_articles", F.sum("n_articles").over(year_window)),
            "rank": F.rank().over(year_window.orderBy(F.desc("n_articles"))),
        }
    )
    country_window = Window.partitionBy("country").orderBy("year")
    return ranked.withColumns(
        {
            "previous_share": F.lag("share").over(country_window),
            "rank_gain": F.lag("rank").over(country_window) - F.col("rank"),
        }
    )


def publisher_concentration(articles: DataFrame, countries: DataFrame) -> DataFrame:
    """Measure publisher concentration per country and partition year.

    Returns the top publisher, the Herfindahl-Hirschman index and the minimum number of publishers
    that account for half of the articles. The running total is computed over distinct publisher
    sizes (at most sqrt(2n) for n articles) rather than over individual publishers.
    """
    counts = with_country(
        count_by(with_partition_year(articles), "publisher", "year"), countries
    )
    size_histogram = counts.groupBy("country", "year", "n").agg(
        F.count("*").alias("n_alike"), F.min("publisher").alias("publisher")
    )
    size, total = F.col("n"), F.col("n_articles")
    article_sum = F.sum(size * F.col("n_alike"))
    country_year_window = Window.partitionBy("country", "year")
    larger_sizes_window = country_year_window.orderBy(size.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    publishers_needed = F.ceil((total - 2 * F.col("held_by_larger")) / (2 * size))
    return (
        size_histogram.withColumns(
            {
                "n_articles": article_sum.over(country_year_window),
                "held_by_larger": zero_if_null(article_sum.over(larger_sizes_window)),
            }
        )
        .groupBy("country", "year", "n_articles")
        .agg(
            F.sum("n_alike").alias("n_publishers"),
            F.max_by("publisher", size).alias("top_publisher"),
            F.max(size / total).alias("top_share"),
            F.sum(F.col("n_alike") * (size / total) ** 2).alias("hhi"),
            F.sum(F.least("n_alike", F.greatest(publishers_needed, F.lit(0)))).alias(
                "n_for_half"
            ),
        )
    )


def unmapped_suffixes(articles: DataFrame, countries: DataFrame) -> DataFrame:
    """Return host suffixes missing from the country map, with article and publisher counts."""
    counts = count_by(articles, "publisher", "language")
    # Flag one row per publisher so that summing across languages gives a distinct count.
    is_first_row = (
        F.row_number().over(Window.partitionBy("publisher").orderBy("language")) == 1
    )
    suffixes = (
        counts.withColumn("counts_once", is_first_row & F.col("publisher").isNotNull())
        .groupBy(host_suffix(F.col("publisher")).alias("suffix"), "language")
        .agg(F.sum("n").alias("n"), F.count_if("counts_once").alias("n_publishers"))
        .withColumn(
            "votes", F.when(F.col("language").isNull(), 0).otherwise(F.col("n"))
        )
        .groupBy("suffix")
        .agg(
            F.sum("n").alias("n_articles"),
            F.sum("n_publishers").alias("n_publishers"),
            weighted_mode("language", "votes").alias("top_language"),
        )
    )
    mapped_domains = countries.select(F.col("domain").alias("lowered"))
    return (
        suffixes.join(countries, F.col("suffix") == F.col("domain"), "left_anti")
        .join(mapped_domains, F.lower("suffix") == F.col("lowered"), "left")
        .select(
            "suffix",
            "n_articles",
            "n_publishers",
            (F.col("n_articles") / articles.select(F.count("*")).scalar()).alias(
                "share"
            ),
            "top_language",
            F.col("lowered").isNotNull().alias("maps_if_lowered"),
        )
    )


def publisher_turnover(articles: DataFrame, countries: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned publishers in the crawl, per country and year."""
    year = F.col("year")
    publisher_window = Window.partitionBy("publisher").orderBy("year")
    active_publishers = with_country(
        with_partition_year(articles).select("publisher", year).distinct(), countries
    )
    turnover = (
        active_publishers.withColumns(
            {
                "before": F.lag(year).over(publisher_window),
                "after": F.lead(year).over(publisher_window),
            }
        )
        .groupBy("country", "year")
        .agg(
            F.count("*").alias("n_active"),
            F.count_if(F.col("before").isNull()).alias("n_new"),
            F.count_if(F.col("before") == year - 1).alias("n_stayed"),
            F.count_if(F.col("before") < year - 1).alias("n_returned"),
            F.count_if(~F.col("after").eqNullSafe(year + 1)).alias("n_leaving"),
        )
    )
    max_year = articles.select(F.max("partition_year")).scalar()
    return turnover.withColumn("n_leaving", F.when(year < max_year, F.col("n_leaving")))
