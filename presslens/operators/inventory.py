"""Corpus profiling and data quality checks to review before relying on the reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslens.functions.dates import strict_date, week_start
from presslens.operators.articles import with_partition_year, filter_not_null
from presslens.operators.grouping import count_by
from presslens.sources import schemas
from presslens.sources.corpus import conform_to_schema


def column_completeness_by_year(articles: DataFrame) -> DataFrame:
    """Count rows and non-null author, category and text values per partition year."""
    return (
        with_partition_year(conform_to_schema(articles, schemas.ARTICLES))
        .groupBy("year")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("author").alias("n_author"),
            F.count("category").alias("n_category"),
            F.count("plain_text").alias("n_text"),
        )
    )


def languages_by_year(articles: DataFrame) -> DataFrame:
    """Count rows, distinct publishers and dated rows per partition year and language.

    ``max_date`` is the lexicographic maximum of the unparsed publication date strings.
    """
    return (
        with_partition_year(articles)
        .groupBy("year", "language")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("publisher").alias("n_publishers"),
            F.count("published_date").alias("n_dated"),
            F.max("published_date").alias("max_date"),
        )
    )


def year_disagreement(articles: DataFrame) -> DataFrame:
    """Count rows per partition year whose publication or crawl date falls in a different year.

    Some reports group by partition year and others by publication date, so this shows how much
    they can differ.
    """
    partition_year = F.col("year")
    published_year = F.year(strict_date(F.col("published_date")))
    return (
        with_partition_year(articles)
        .groupBy(partition_year)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(published_year.isNull()).alias("n_undated"),
            F.count_if(published_year < partition_year).alias("n_published_earlier"),
            F.count_if(published_year > partition_year).alias("n_published_later"),
            F.count_if(F.year("crawled_at") != partition_year).alias(
                "n_crawled_in_other_year"
            ),
        )
    )


def crawl_gaps(
    articles: DataFrame, reach: int = 6, min_deviations: float = 3.0
) -> DataFrame:
    """Detect weeks with less than half the crawl volume expected from the surrounding weeks.

    These gaps come from truncated or missing shards and would look like low-activity months in
    seasonal reports. Every week between the first and last crawl is checked. Its baseline is the
    mean of the nearest ``reach`` non-empty weeks on each side, however distant. To be reported, it
    must also be at least ``min_deviations`` Poisson standard deviations below that baseline.
    """
    weekly = count_by(
        filter_not_null(articles, "crawled_at"),
        week_start(F.col("crawled_at")).alias("seen"),
    )
    # A single window partition is safe because there is at most one row per calendar week.
    week_window = Window.partitionBy(F.lit(0)).orderBy("seen")
    rolling = week_window.rowsBetween(-reach, reach)
    baseline = F.try_divide(
        F.sum("n").over(rolling) - F.col("n"), F.count("n").over(rolling) - 1
    )
    intervals = weekly.select(
        "*",
        F.when(F.row_number().over(week_window) > 1, baseline).alias("expected_here"),
        F.avg("n")
        .over(week_window.rowsBetween(1 - reach, reach))
        .alias("expected_after"),
        F.date_sub(F.lead("seen").over(week_window), 7).alias("until"),
    )
    has_crawls = F.col("week") == F.col("seen")
    n_articles = F.col("n_articles")
    n_expected = F.col("n_expected")
    return (
        intervals.withColumn(
            "week", F.explode(F.sequence("seen", "until", F.expr("INTERVAL 7 DAY")))
        )
        .select(
            "week",
            F.when(has_crawls, F.col("n")).otherwise(0).alias("n_articles"),
            F.when(has_crawls, F.col("expected_here"))
            .otherwise(F.col("expected_after"))
            .alias("n_expected"),
        )
        .filter(2 * n_articles < n_expected)
        .filter(n_expected - n_articles >= min_deviations * F.sqrt(n_expected))
    )
