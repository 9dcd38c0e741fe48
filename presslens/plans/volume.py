"""Article volume by time and language. See ``operators.volume`` and ``operators.inventory``."""

from pyspark.sql import DataFrame, SparkSession

from presslens.operators import inventory, volume
from presslens.plans.sql import FACTS, IN_STUDY
from presslens.sources.tables import read_table, read_tables

_DATED = f"""{FACTS},
dated AS (
    SELECT language, strict_date AS day, year(strict_date) AS year, month(strict_date) AS month
    FROM facts WHERE language IS NOT NULL AND year(strict_date) {IN_STUDY}
)"""


def parse_published_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct date string with the prefix, strict, repaired and lenient rules."""
    return volume.parse_published_dates(read_table(spark, data_dir, "articles"))


PARSE_PUBLISHED_DATES_SQL = f"""
WITH {FACTS}
SELECT published_date, count(*) AS n_rows, left(published_date, 4) AS year_prefix,
    strict_date, repaired_date, lenient_date
FROM facts GROUP BY ALL"""


def language_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly seasonal index per language, weighting all years equally."""
    return volume.language_seasonality(read_table(spark, data_dir, "articles"))


LANGUAGE_SEASONALITY_SQL = f"""
WITH {_DATED},
years AS (SELECT language, year, count(*) AS n_year FROM dated GROUP BY ALL),
months AS (SELECT language, year, month, count(*) AS n FROM dated GROUP BY ALL)
SELECT language, month::INT AS month, sum(coalesce(n, 0))::BIGINT AS n_articles,
    count(*)::INT AS n_years, 12 * avg(coalesce(n, 0) / n_year) AS season_index
FROM (SELECT *, unnest(range(1, 13)) AS month FROM years)
    LEFT JOIN months USING (language, year, month)
GROUP BY ALL"""


def month_effect_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test per language for a month-of-year effect on article volume."""
    return volume.month_effect_test(read_table(spark, data_dir, "articles"))


MONTH_EFFECT_TEST_SQL = f"""
WITH {_DATED},
calendar AS (
    SELECT month(DATE '2016-01-01' + nth::INT) AS month, count(*) AS days
    FROM range(3288) AS t(nth) GROUP BY ALL
),
cells AS (
    SELECT language, month, days, n_articles, coalesce(n, 0) AS seen,
        n_articles * days / 3288 AS expected
    FROM (
        SELECT language, count(*) AS n_articles, unnest(range(1, 13)) AS month FROM dated GROUP BY 1
    )
        JOIN calendar USING (month)
        LEFT JOIN (SELECT language, month, count(*) AS n FROM dated GROUP BY ALL)
            USING (language, month)
)
SELECT language, n_articles, sum((seen - expected) ** 2 / expected) AS chi_square,
    sqrt(chi_square / n_articles) AS effect_size, chi_square > 19.675 AS significant,
    first(month ORDER BY seen / days DESC, month)::INT AS peak_month
FROM cells GROUP BY language, n_articles"""


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-filled daily counts per language, with a moving average and prior-year count."""
    return volume.daily_volume_trend(read_table(spark, data_dir, "articles"))


DAILY_VOLUME_TREND_SQL = f"""
WITH {_DATED},
days AS (
    SELECT language, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM dated GROUP BY language
),
series AS (
    SELECT language, day, count(year) AS n_articles
    FROM days LEFT JOIN dated USING (language, day) GROUP BY ALL
)
SELECT *, avg(n_articles) OVER (by_day ROWS 27 PRECEDING) AS mean_28_days,
    lag(n_articles, 364) OVER by_day AS n_year_before
FROM series WINDOW by_day AS (PARTITION BY language ORDER BY day)"""


def volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles and publishers by partition year, language and country, with all subtotals."""
    return volume.volume_cube(*read_tables(spark, data_dir, "articles", "countries"))


VOLUME_CUBE_SQL = f"""
WITH {FACTS}
SELECT grouping(folder_year, language, country)::INT AS level, folder_year AS year, language,
    country, count(*) AS n_articles, count(DISTINCT publisher) AS n_publishers
FROM facts GROUP BY CUBE (folder_year, language, country) HAVING n_articles > 0"""


def year_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per partition whose publication or crawl year differs from the partition year."""
    return inventory.year_disagreement(read_table(spark, data_dir, "articles"))


YEAR_DISAGREEMENT_SQL = f"""
WITH {FACTS}
SELECT folder_year AS year, count(*) AS n_rows, count(*) - count(strict_date) AS n_undated,
    count(*) FILTER (year(strict_date) < folder_year) AS n_published_earlier,
    count(*) FILTER (year(strict_date) > folder_year) AS n_published_later,
    count(*) FILTER (year(crawled_at) <> folder_year) AS n_crawled_in_other_year
FROM facts GROUP BY 1"""


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks with abnormally low crawl volume, a sign of a truncated or missing shard."""
    return inventory.crawl_gaps(read_table(spark, data_dir, "articles"))


CRAWL_GAPS_SQL = """
WITH weekly AS (
    SELECT date_trunc('week', crawled_at)::DATE AS seen, count(*) AS n
    FROM articles WHERE crawled_at IS NOT NULL GROUP BY 1
),
weeks AS (
    SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 7 DAY))::DATE AS week FROM weekly
),
nearest AS (
    FROM weeks, weekly
    QUALIFY row_number() OVER (PARTITION BY week, sign(seen - week) ORDER BY abs(seen - week)) <= 6
)
SELECT week, sum(if(seen = week, n, 0))::BIGINT AS n_articles,
    avg(n) FILTER (seen <> week) AS n_expected
FROM nearest
GROUP BY week
HAVING min(seen) < week AND max(seen) > week AND 2 * n_articles < n_expected
    AND n_expected - n_articles >= 3 * sqrt(n_expected)"""
