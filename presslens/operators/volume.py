"""Article volume metrics by time period and language."""

import calendar
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslens.defaults import STUDY_YEARS
from presslens.functions import dates
from presslens.functions.numbers import zero_if_null, sum_if
from presslens.operators.articles import (
    with_partition_year,
    filter_not_null,
    filter_by_publication_year,
    with_country,
)
from presslens.operators.grouping import count_by, weighted_mode

MONTHS = range(1, 13)

# The 95th percentile of the chi-square distribution with eleven degrees of freedom.
CHI_SQUARE_CRITICAL = 19.675


def count_months(articles: DataFrame, *keys: str) -> DataFrame:
    """Compute ``total_article_count`` by leniently parsed ``month``, ``language`` and ``keys``."""
    month = F.month(dates.lenient_date(F.col("published_date"))).alias("month")
    return count_by(articles, *keys, month, "language", into="total_article_count")


def monthly_language_counts(articles: DataFrame) -> DataFrame:
    """Count articles by month and language across all years. Unparseable dates get a null month."""
    return count_months(articles).orderBy("language", "month")


def parse_published_dates(articles: DataFrame) -> DataFrame:
    """Return each distinct date string with its row count and the results of all four parsers."""
    raw_date = F.col("published_date")
    return count_by(articles, raw_date, into="n_rows").withColumns(
        {
            "year_prefix": dates.year_prefix(raw_date),
            "strict_date": dates.strict_date(raw_date),
            "repaired_date": dates.repaired_date(raw_date),
            "lenient_date": dates.lenient_date(raw_date),
        }
    )


def monthly_series(
    articles: DataFrame, years: Collection[int] = STUDY_YEARS
) -> DataFrame:
    """Return twelve monthly counts for each language and publication year with any articles.

    Columns: ``language, year, n_year`` (yearly total), ``month, n`` (monthly count, zero-filled).
    """
    in_range = filter_by_publication_year(filter_not_null(articles, "language"), years)
    counts = count_by(
        in_range,
        "language",
        F.year("published").alias("year"),
        F.month("published").alias("month"),
    )
    per_year = counts.groupBy("language", "year").agg(
        F.sum("n").alias("n_year"),
        F.array([sum_if(F.col("month") == month) for month in MONTHS]).alias(
            "by_month"
        ),
    )
    per_month = per_year.select("language", "year", "n_year", F.posexplode("by_month"))
    return per_month.select(
        "language",
        "year",
        "n_year",
        (F.col("pos") + 1).alias("month"),
        F.col("col").alias("n"),
    )


def language_seasonality(
    articles: DataFrame, years: Collection[int] = STUDY_YEARS
) -> DataFrame:
    """Compute each month's mean share of a language's yearly volume, scaled so that uniform is 1.

    Averaging shares instead of pooling counts keeps the large, recent years from dominating.
    """
    return (
        monthly_series(articles, years)
        .groupBy("language", "month")
        .agg(
            F.sum("n").alias("n_articles"),
            F.count("*").cast("int").alias("n_years"),
            (12 * F.avg(F.col("n") / F.col("n_year"))).alias("season_index"),
        )
    )


def month_effect_test(
    articles: DataFrame, years: Collection[int] = STUDY_YEARS
) -> DataFrame:
    """Run a chi-square test of each language's monthly counts against a uniform daily rate."""
    days = [
        sum(calendar.monthrange(year, month)[1] for year in years) for month in MONTHS
    ]
    monthly_totals = (
        monthly_series(articles, years)
        .groupBy("language", "month")
        .agg(F.sum("n").alias("n"), F.sum("n_year").alias("n_articles"))
        .withColumn("days", F.element_at(F.lit(days), F.col("month")))
        .withColumn("per_day", F.col("n") / F.col("days"))
    )
    expected = F.col("n_articles") * F.col("days") / sum(days)
    chi_square = F.sum((F.col("n") - expected) ** 2 / expected)
    return monthly_totals.groupBy("language", "n_articles").agg(
        chi_square.alias("chi_square"),
        F.sqrt(chi_square / F.col("n_articles")).alias("effect_size"),
        (chi_square > CHI_SQUARE_CRITICAL).alias("significant"),
        weighted_mode("month", "per_day").alias("peak_month"),
    )


def daily_volume_trend(
    articles: DataFrame, years: Collection[int] = STUDY_YEARS
) -> DataFrame:
    """Return zero-filled daily counts per language, with a 28-day rolling mean and 52-week lag.

    The windows run over one row per day, so they are unaffected by data skew across languages.
    """
    counts = count_by(
        filter_by_publication_year(filter_not_null(articles, "language"), years),
        "language",
        "published",
    )
    next_date = F.lead("published").over(
        Window.partitionBy("language").orderBy("published")
    )
    gap_days = F.coalesce(F.datediff(next_date, "published") - 1, F.lit(0))
    daily_counts = (
        counts.withColumn("silent_days", gap_days)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), "silent_days")))
        .select(
            "language",
            F.date_add("published", "ahead").alias("day"),
            F.when(F.col("ahead") == 0, F.col("n")).otherwise(0).alias("n_articles"),
        )
    )
    day_window = Window.partitionBy("language").orderBy("day")
    return daily_counts.withColumns(
        {
            "mean_28_days": F.avg("n_articles").over(day_window.rowsBetween(-27, 0)),
            "n_year_before": F.lag("n_articles", 364).over(day_window),
        }
    )


def volume_cube(articles: DataFrame, countries: DataFrame) -> DataFrame:
    """Count articles and publishers by partition year, language and country, with all subtotals.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for language and 1 for
    country. The cube runs on pre-aggregated publisher counts to avoid expanding article rows.
    """
    counts = count_by(with_partition_year(articles), "year", "language", "publisher")
    return (
        with_country(counts, countries, how="left")
        .cube("year", "language", "country")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            zero_if_null(F.sum("n")).alias("n_articles"),
            F.count_distinct("publisher").alias("n_publishers"),
        )
        .select("level", "year", "language", "country", "n_articles", "n_publishers")
    )
