"""The gender balance of bylines. See ``operators.bylines`` and ``operators.names``."""

from pyspark.sql import DataFrame, SparkSession

from presslens.operators import bylines, names
from presslens.operators.articles import filter_study_partitions
from presslens.plans import sql
from presslens.plans.sql import (
    LABELS_BY_COUNTRY,
    LABELS_BY_LANGUAGE,
    FACTS,
    IN_STUDY,
    RATIO,
)
from presslens.sources.tables import read_tables


def _read_language_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "articles", "names_by_language")


def _read_country_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "articles", "names_by_country", "countries")


def matched_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join bylines to the dictionary's gender labels on first name."""
    return bylines.matched_authors(*_read_language_inputs(spark, data_dir))


MATCHED_AUTHORS_SQL = f"""
WITH {FACTS}, {LABELS_BY_LANGUAGE}
SELECT folder_year AS year, author, first_name, gender
FROM facts JOIN labels USING (first_name) ORDER BY year, author"""


def unmatched_first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the byline first names missing from the dictionary, per partition year."""
    return names.unmatched_first_names(*_read_language_inputs(spark, data_dir))


UNMATCHED_FIRST_NAMES_SQL = f"""
WITH {FACTS}, {LABELS_BY_LANGUAGE}
SELECT DISTINCT folder_year AS year, first_name
FROM facts ANTI JOIN labels USING (first_name) WHERE author IS NOT NULL"""


def author_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and dictionary-matched bylines per partition year."""
    return names.author_match_coverage(*_read_language_inputs(spark, data_dir))


AUTHOR_MATCH_COVERAGE_SQL = f"""
WITH {FACTS}, {LABELS_BY_LANGUAGE}
SELECT folder_year AS year, count(*) AS n_before, count(n_rows) AS n_after
FROM facts LEFT JOIN labels USING (first_name) WHERE author IS NOT NULL GROUP BY ALL"""


def frequent_first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first names found in at least 0.5% of bylines, flagging those in the dictionary."""
    return names.frequent_first_names(*_read_language_inputs(spark, data_dir))


FREQUENT_FIRST_NAMES_SQL = f"""
WITH {FACTS}, {LABELS_BY_LANGUAGE}
SELECT first_name, count(*) AS n_bylines, count(n_rows) > 0 AS in_dictionary
FROM facts LEFT JOIN labels USING (first_name) WHERE author IS NOT NULL
GROUP BY first_name HAVING 200 * count(*) >= (SELECT count(author) FROM articles)"""


def gender_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched bylines per partition year and gender label. Each byline counts once."""
    return bylines.gender_counts_by_year(*_read_language_inputs(spark, data_dir))


GENDER_COUNTS_BY_YEAR_SQL = f"""
WITH {FACTS}, {LABELS_BY_LANGUAGE}
SELECT folder_year AS year, gender, count(*) AS count
FROM facts JOIN labels USING (first_name) GROUP BY ALL"""


def gender_counts_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched bylines per gender label across all years. Each byline counts once."""
    return bylines.gender_counts_total(*_read_language_inputs(spark, data_dir))


GENDER_COUNTS_TOTAL_SQL = f"""
WITH {FACTS}, {LABELS_BY_LANGUAGE}
SELECT gender, count(*) AS count FROM facts JOIN labels USING (first_name) GROUP BY ALL"""


def gender_counts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched bylines per publisher country and recoded gender label."""
    return bylines.gender_counts_by_country(*_read_country_inputs(spark, data_dir))


GENDER_COUNTS_BY_COUNTRY_SQL = f"""
WITH {FACTS}, {LABELS_BY_COUNTRY}
SELECT country, recoded AS gender, count(*) AS count
FROM facts JOIN labels USING (first_name) WHERE country IS NOT NULL GROUP BY 1, 2"""


def gender_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct gender labels after recoding, to check for unmapped dictionary values."""
    return bylines.gender_labels(*_read_country_inputs(spark, data_dir))


GENDER_LABELS_SQL = f"""
SELECT DISTINCT gender FROM ({GENDER_COUNTS_BY_COUNTRY_SQL}) ORDER BY gender NULLS LAST"""


def gender_ratio_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the byline gender ratio and its counts per country and publication year."""
    return bylines.gender_ratio_by_country_year(*_read_country_inputs(spark, data_dir))


GENDER_RATIO_BY_COUNTRY_YEAR_SQL = f"""
WITH {FACTS}, {LABELS_BY_COUNTRY}
SELECT country, year(strict_date)::INT AS year, {RATIO}
FROM facts JOIN labels USING (first_name)
WHERE country IS NOT NULL AND year(strict_date) {IN_STUDY} GROUP BY 1, 2"""


def gender_ratio_repaired_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender ratio per country and year, including dates without zero padding."""
    return bylines.gender_ratio_by_country_year(
        *_read_country_inputs(spark, data_dir), repair_dates=True
    )


GENDER_RATIO_REPAIRED_DATES_SQL = f"""
WITH {FACTS}, {LABELS_BY_COUNTRY}
SELECT country, year(repaired_date)::INT AS year,
    count(*) FILTER (strict_date IS NULL) AS n_repaired, {RATIO}
FROM facts JOIN labels USING (first_name)
WHERE country IS NOT NULL AND year(repaired_date) {IN_STUDY} GROUP BY 1, 2"""


def gender_ratio_matrix_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country-by-year matrix of gender ratios, including dates without zero padding."""
    articles, *lookups = _read_country_inputs(spark, data_dir)
    return bylines.gender_ratio_matrix(
        filter_study_partitions(articles), *lookups, repair_dates=True
    )


GENDER_RATIO_MATRIX_REPAIRED_SQL = sql.ratio_matrix(
    "repaired_date", f"folder_year {sql.IN_STUDY}"
)


def gender_ratio_local_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender ratio per country, preferring that country's label for each name."""
    return bylines.gender_ratio_local_names(*_read_country_inputs(spark, data_dir))


GENDER_RATIO_LOCAL_NAMES_SQL = f"""
WITH {FACTS},
votes AS (
    SELECT first_name, domain, coalesce(lower(code) = domain, false) AS is_local, gender,
        count(*) AS n
    FROM (SELECT DISTINCT first_name, domain FROM facts)
        JOIN names_by_country ON first_name = lower(trim(name, ' '))
    GROUP BY ALL
),
labels AS (
    SELECT *, CASE gender WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' ELSE gender END AS recoded
    FROM votes QUALIFY 1 = row_number() OVER (
        PARTITION BY first_name, domain ORDER BY is_local DESC, n DESC, gender NULLS LAST)
)
SELECT country, count(*) AS n_matched, count(*) FILTER (is_local) AS n_local, {RATIO}
FROM facts JOIN labels USING (first_name, domain) GROUP BY country"""


def dictionary_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the two name dictionaries' gender labels, with name and byline counts."""
    tables = read_tables(
        spark, data_dir, "articles", "names_by_language", "names_by_country"
    )
    return names.dictionary_agreement(*tables)


_GENDER_CATEGORY = """CASE WHEN {0}.n_rows IS NULL THEN 'absent'
    WHEN {0}.recoded IN ('male', 'female') THEN {0}.recoded ELSE 'other' END"""

DICTIONARY_AGREEMENT_SQL = f"""
WITH {FACTS}, {sql.labels("names_by_language", "one")}, {sql.labels("names_by_country", "two")}
SELECT {_GENDER_CATEGORY.format("one")} AS by_language, {_GENDER_CATEGORY.format("two")} AS by_country,
    count(DISTINCT first_name) AS n_names, count(article_id) AS n_bylines
FROM one FULL JOIN two USING (first_name) LEFT JOIN facts USING (first_name) GROUP BY 1, 2"""
