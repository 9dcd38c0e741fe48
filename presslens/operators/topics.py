"""Topic coverage metrics.

An article is on topic if its text contains a term for its language, using a case-insensitive
literal match. Rows are filtered before matching and aggregated immediately afterwards to avoid
shuffling article text.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslens.defaults import STUDY_YEARS
from presslens.functions.dates import month_start, week_start
from presslens.operators.articles import (
    with_partition_year,
    filter_not_null,
    filter_by_publication_year,
    with_country,
)
from presslens.operators.matching import TermMatcher


def count_on_topic(flagged: DataFrame, *keys: Column | str) -> DataFrame:
    """Count all rows (``n_articles``) and ``on_topic`` rows (``n_topic``), grouped by ``keys``."""
    return flagged.groupBy(*keys).agg(
        F.count("*").alias("n_articles"), F.count_if("on_topic").alias("n_topic")
    )


def with_share(counts: DataFrame) -> DataFrame:
    """Add the on-topic ``share`` to the result of :func:`count_on_topic`."""
    return counts.withColumn("share", F.col("n_topic") / F.col("n_articles"))


def topic_share_by_language(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the on-topic share per partition year for each language in the lexicon."""
    matcher = TermMatcher(lexicon)
    flagged = matcher.flag(matcher.covered(with_partition_year(articles)), "year")
    return with_share(count_on_topic(flagged, "year", "language"))


def topic_share_by_country_month(
    articles: DataFrame,
    lexicon: DataFrame,
    countries: DataFrame,
    years: Collection[int] = STUDY_YEARS,
) -> DataFrame:
    """Compute each country's on-topic share by publication month and trailing 12-month window."""
    matcher = TermMatcher(lexicon)
    enriched = with_country(
        filter_by_publication_year(matcher.covered(articles), years), countries
    )
    flagged = matcher.flag(
        enriched, "country", month_start(F.col("published")).alias("month")
    )
    month_index = 12 * F.year("month") + F.month("month")
    trailing = Window.partitionBy("country").orderBy(month_index).rangeBetween(-11, 0)
    return with_share(count_on_topic(flagged, "country", "month")).withColumn(
        "share_12_months",
        F.sum("n_topic").over(trailing) / F.sum("n_articles").over(trailing),
    )


def topic_bursts(
    articles: DataFrame,
    lexicon: DataFrame,
    years: Collection[int] = STUDY_YEARS,
    baseline_weeks: int = 12,
    factor: int = 2,
    min_hits: int = 3,
) -> DataFrame:
    """Find runs of weeks where a language's on-topic share is at least ``factor`` times baseline.

    The baseline is the share over the preceding ``baseline_weeks`` calendar weeks. A week also
    needs at least ``min_hits`` on-topic articles, so that a single match in a low-volume language
    does not count as a burst.
    """
    matcher = TermMatcher(lexicon)
    filtered = filter_by_publication_year(matcher.covered(articles), years)
    flagged = matcher.flag(filtered, week_start(F.col("published")).alias("week"))
    week_window = Window.partitionBy("language").orderBy(F.unix_date("week"))
    baseline_window = week_window.rangeBetween(-7 * baseline_weeks, -7)
    weekly_counts = count_on_topic(flagged, "language", "week").withColumns(
        {
            "recent_articles": F.sum("n_articles")
            .over(baseline_window)
            .cast("decimal(18)"),
            "recent_topic": F.sum("n_topic").over(baseline_window).cast("decimal(18)"),
        }
    )
    # Cross-multiply as decimals to compare the shares exactly without overflow.
    meets_threshold = F.col("n_topic") * F.col("recent_articles") >= (
        factor * F.col("n_articles") * F.col("recent_topic")
    )
    return (
        weekly_counts.filter((F.col("n_topic") >= min_hits) & meets_threshold)
        .withColumn("run", F.date_sub("week", 7 * F.row_number().over(week_window)))
        .groupBy("language", "run")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.sum("n_articles").alias("n_articles"),
            F.sum("n_topic").alias("n_topic"),
        )
        .drop("run")
    )


def topic_share_steady_publishers(
    articles: DataFrame, lexicon: DataFrame, years: Collection[int] = STUDY_YEARS
) -> DataFrame:
    """Compare the yearly on-topic share of all publishers with that of those active every year.

    The steady publishers form a balanced panel, so their trend is unaffected by sites entering or
    leaving the crawl.
    """
    matcher = TermMatcher(lexicon)
    filtered = filter_not_null(with_partition_year(articles), "publisher").filter(
        F.col("year").isin(list(years))
    )
    flagged = matcher.flag(matcher.covered(filtered), "publisher", "year")
    is_steady = F.count("*").over(Window.partitionBy("publisher")) == len(set(years))

    def if_steady(column: str) -> Column:
        return F.when(F.col("steady"), F.col(column))

    return (
        with_share(count_on_topic(flagged, "publisher", "year"))
        .withColumn("steady", is_steady)
        .groupBy("year")
        .agg(
            (F.sum("n_topic") / F.sum("n_articles")).alias("share_all"),
            F.count_if("steady").alias("n_steady"),
            (F.sum(if_steady("n_topic")) / F.sum(if_steady("n_articles"))).alias(
                "share_steady"
            ),
            F.avg(if_steady("share")).alias("mean_steady_share"),
        )
    )


def multi_topic_counts(articles: DataFrame, topic_lexicons: DataFrame) -> DataFrame:
    """Count articles that mention each topic in the body, title or either, in a single pass."""
    matcher = TermMatcher(filter_not_null(topic_lexicons, "topic"), label="topic")
    return (
        matcher.hits(
            with_partition_year(articles),
            "year",
            in_body="plain_text",
            in_title="title",
        )
        .withColumn("topic", F.explode(F.array_union("in_body", "in_title")))
        .groupBy("topic", "year", "language")
        .agg(
            F.count_if(F.array_contains("in_body", F.col("topic"))).alias("n_body"),
            F.count_if(F.array_contains("in_title", F.col("topic"))).alias("n_title"),
            F.count("*").alias("n_either"),
        )
    )


def topic_reach(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count on-topic articles and distinct matched terms per partition year and language."""
    hits = TermMatcher(lexicon).hits(
        with_partition_year(articles), "year", terms="plain_text"
    )
    return (
        hits.select("year", "language", F.posexplode("terms").alias("nth", "term"))
        .groupBy("year", "language")
        .agg(
            F.count_if(F.col("nth") == 0).alias("n_articles"),
            F.count_distinct("term").alias("n_terms"),
        )
    )
