"""Approximate aggregations using fixed-size sketches, to avoid shuffling every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.functions.dates import hours_between, strict_date
from presslens.operators.articles import with_partition_year, filter_not_null

# 2**14 registers give a standard error of under 1% in 16 KiB.
SKETCH_PRECISION = 14

_SKETCHED_COLUMNS = {"publishers": "publisher", "bylines": "author", "urls": "url"}


def build_source_sketches(articles: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of publishers, bylines and URLs by language and partition year."""
    # Hash the values first because the sketches ignore empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_PRECISION
        ).alias(name)
        for name, column in _SKETCHED_COLUMNS.items()
    ]
    grouped = with_partition_year(articles).groupBy("language", "year")
    return grouped.agg(F.count("*").alias("n_articles"), *sketches)


def estimate_sources(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per language and year from :func:`build_source_sketches`.

    Rows with a null year hold each language's counts across all years.
    """
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"n_{name}")
        for name in _SKETCHED_COLUMNS
    ]
    grouped = sketches.groupingSets(
        [["language", "year"], ["language"]], "language", "year"
    )
    return grouped.agg(F.sum("n_articles").alias("n_articles"), *estimates)


def crawl_lag_quantiles(articles: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the p50, p90 and p99 lag in hours from publication date to crawl.

    Each percentile is an observed lag with a relative rank error of at most ``1 / accuracy``.
    """
    lag = hours_between(strict_date(F.col("published_date")), F.col("crawled_at"))
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "lag", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        filter_not_null(with_partition_year(articles), "crawled_at", "published_date")
        .withColumn("lag", lag)
        .groupBy("year", "language")
        .agg(
            F.count("lag").alias("n_articles"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
        .filter(F.col("n_articles") > 0)
    )
