"""Publishers and their countries. See ``operators.publishers`` for the definitions."""

from pyspark.sql import DataFrame, SparkSession

from presslens.operators import networks, publishers
from presslens.plans.sql import FACTS, IN_STUDY
from presslens.sources.tables import read_table, read_tables


def unique_publishers_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct publishers per language, and those exclusive to that language."""
    return publishers.unique_publishers_by_language(
        read_table(spark, data_dir, "articles")
    )


UNIQUE_PUBLISHERS_BY_LANGUAGE_SQL = """
SELECT language, count(DISTINCT publisher) AS n_publishers,
    count(DISTINCT publisher) FILTER (n_languages = 1) AS n_exclusive, count(*) AS n_articles
FROM articles
    JOIN (SELECT publisher, count(DISTINCT language) AS n_languages FROM articles GROUP BY ALL)
        USING (publisher)
WHERE language IS NOT NULL GROUP BY ALL"""


def country_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's share and rank in the corpus year over year."""
    return publishers.country_share_change(
        *read_tables(spark, data_dir, "articles", "countries")
    )


COUNTRY_SHARE_CHANGE_SQL = f"""
WITH {FACTS},
counts AS (
    SELECT country, year(strict_date) AS year, count(*) AS n
    FROM facts WHERE country IS NOT NULL AND year(strict_date) {IN_STUDY} GROUP BY ALL
),
ranked AS (
    SELECT country, year::INT AS year, coalesce(n, 0) AS n_articles,
        coalesce(n, 0) / sum(n) OVER (PARTITION BY year) AS share,
        rank() OVER (PARTITION BY year ORDER BY coalesce(n, 0) DESC)::INT AS rank
    FROM (SELECT DISTINCT country, unnest(range(2016, 2025)) AS year FROM counts)
        LEFT JOIN counts USING (country, year)
)
SELECT ranked.*, earlier.share AS previous_share, earlier.rank - ranked.rank AS rank_gain
FROM ranked LEFT JOIN ranked AS earlier
    ON earlier.country = ranked.country AND earlier.year = ranked.year - 1"""


def publisher_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute publisher concentration metrics, including HHI, per country and year."""
    articles, countries = read_tables(spark, data_dir, "articles", "countries")
    return publishers.publisher_concentration(articles, countries)


PUBLISHER_CONCENTRATION_SQL = f"""
WITH {FACTS},
sizes AS (
    SELECT *, sum(n) OVER market AS total,
        sum(n) OVER (market ORDER BY n DESC, publisher) - n AS held_before
    FROM (
        SELECT country, folder_year AS year, publisher, count(*) AS n
        FROM facts WHERE country IS NOT NULL GROUP BY ALL
    )
    WINDOW market AS (PARTITION BY country, year)
)
SELECT country, year, sum(n)::BIGINT AS n_articles, count(*) AS n_publishers,
    first(publisher ORDER BY n DESC, publisher) AS top_publisher, max(n / total) AS top_share,
    sum((n / total) ** 2) AS hhi, count(*) FILTER (2 * held_before < total) AS n_for_half
FROM sizes GROUP BY ALL"""


def unmapped_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domain suffixes missing from the country lookup, with their article counts."""
    return publishers.unmapped_suffixes(
        *read_tables(spark, data_dir, "articles", "countries")
    )


UNMAPPED_SUFFIXES_SQL = f"""
WITH {FACTS}
SELECT suffix, count(*) AS n_articles, count(DISTINCT publisher) AS n_publishers,
    count(*) / (SELECT count(*) FROM articles) AS share,
    first(language ORDER BY votes DESC, language) AS top_language,
    coalesce(lower(suffix) IN (SELECT domain FROM countries), false) AS maps_if_lowered
FROM (SELECT *, count(language) OVER (PARTITION BY suffix, language) AS votes FROM facts)
WHERE country IS NULL GROUP BY suffix"""


def publisher_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churning publishers in the crawl per country and year."""
    return publishers.publisher_turnover(
        *read_tables(spark, data_dir, "articles", "countries")
    )


PUBLISHER_TURNOVER_SQL = f"""
WITH {FACTS},
active AS (
    SELECT *, unnest(years) AS year
    FROM (
        SELECT country, publisher, list(DISTINCT folder_year) AS years
        FROM facts WHERE country IS NOT NULL GROUP BY ALL
    )
)
SELECT country, year, count(*) AS n_active, count(*) FILTER (year = list_min(years)) AS n_new,
    count(*) FILTER (list_contains(years, year - 1)) AS n_stayed,
    n_active - n_new - n_stayed AS n_returned,
    CASE WHEN year < (SELECT max(partition_year) FROM articles)
        THEN count(*) FILTER (NOT list_contains(years, year + 1)) END AS n_leaving
FROM active GROUP BY country, year"""


def propagate_publisher_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the country of publishers with generic domain suffixes from shared authors."""
    articles, countries = read_tables(spark, data_dir, "articles", "countries")
    return networks.propagate_publisher_country(articles, countries)
