"""Author-level and co-authorship analyses. See ``operators.authors`` and ``operators.networks``."""

from pyspark.sql import DataFrame, SparkSession

from presslens.operators import authors, networks
from presslens.plans.sql import LABELS_BY_LANGUAGE, PERSONS
from presslens.sources.tables import read_table, read_tables

_GENDER = "if(labels.gender IN ('M', 'F'), recoded, 'unknown')"


def _read_inputs(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "articles", "names_by_language", *extra_tables)


def gender_counts_all_coauthors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all authors in each byline by gender and year, with full and fractional credit."""
    return authors.gender_counts_all_coauthors(*_read_inputs(spark, data_dir))


GENDER_COUNTS_ALL_COAUTHORS_SQL = f"""
WITH {PERSONS}, {LABELS_BY_LANGUAGE}
SELECT folder_year AS year, {_GENDER} AS gender, count(*) AS n_mentions,
    sum(1 / n_persons) AS credit
FROM mentions LEFT JOIN labels USING (first_name) GROUP BY 1, 2"""


def distinct_authors_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct authors by country and gender, with median and max articles per author."""
    return authors.distinct_authors_by_gender(
        *_read_inputs(spark, data_dir, "countries")
    )


DISTINCT_AUTHORS_BY_GENDER_SQL = f"""
WITH {PERSONS}, {LABELS_BY_LANGUAGE}
SELECT country, gender, count(*) AS n_persons, median(n)::DOUBLE AS median_articles,
    max(n) AS max_articles
FROM (
    SELECT country, {_GENDER} AS gender, person, count(DISTINCT article_id) AS n
    FROM mentions LEFT JOIN labels USING (first_name) WHERE country IS NOT NULL GROUP BY 1, 2, 3
)
GROUP BY ALL"""


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute author retention by yearly cohort and gender."""
    return authors.author_retention(*_read_inputs(spark, data_dir))


AUTHOR_RETENTION_SQL = f"""
WITH {PERSONS}, {LABELS_BY_LANGUAGE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort, gender) AS size
    FROM (
        SELECT person, gender, min(folder_year) AS cohort
        FROM mentions JOIN labels USING (first_name) WHERE gender IN ('M', 'F') GROUP BY ALL
    )
)
SELECT cohort, gender, folder_year AS year, count(DISTINCT person) AS n_active,
    n_active / size AS retention
FROM mentions JOIN members USING (person) GROUP BY cohort, gender, folder_year, size"""


def coauthor_gender_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the gender mix of co-author pairs with the mix expected under random pairing."""
    return authors.coauthor_gender_mix(*_read_inputs(spark, data_dir))


COAUTHOR_GENDER_MIX_SQL = f"""
WITH {PERSONS}, {LABELS_BY_LANGUAGE},
members AS (
    SELECT DISTINCT article_id, folder_year, person, gender
    FROM mentions JOIN labels USING (first_name) WHERE gender IN ('M', 'F')
),
pairs AS (
    SELECT a.folder_year, (a.gender = 'F')::INT + (b.gender = 'F')::INT AS women
    FROM members AS a JOIN members AS b ON a.article_id = b.article_id AND a.person < b.person
)
SELECT folder_year AS year, count(*) FILTER (women = 0) AS male_pairs,
    count(*) FILTER (women = 2) AS female_pairs, count(*) FILTER (women = 1) AS mixed_pairs,
    count(*) * 2 * avg(women / 2) * (1 - avg(women / 2)) AS expected_mixed
FROM pairs GROUP BY 1"""


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-authorship graph."""
    return networks.coauthor_groups(read_table(spark, data_dir, "articles"))


def coauthor_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's centrality in the co-authorship graph."""
    return networks.coauthor_centrality(read_table(spark, data_dir, "articles"))
