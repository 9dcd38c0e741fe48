"""The female share of bylines and its uncertainty. See ``operators.shares``."""

from pyspark.sql import DataFrame, SparkSession

from presslens.operators import shares
from presslens.plans.sql import LABELS_BY_LANGUAGE, FACTS, TOPICS
from presslens.sources.tables import read_tables

_COUNTS = """count(*) FILTER (gender = 'M') AS male, count(*) FILTER (gender = 'F') AS female,
    female / count(*) AS female_share"""
_LABELLED = "JOIN labels USING (first_name) WHERE gender IN ('M', 'F')"


def _read_inputs(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "articles", "names_by_language", *extra_tables)


def publisher_female_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's female share of bylines, with a 95% Wilson confidence interval."""
    return shares.publisher_female_share(*_read_inputs(spark, data_dir))


PUBLISHER_FEMALE_SHARE_SQL = f"""
WITH {FACTS}, {LABELS_BY_LANGUAGE},
outlets AS (
    SELECT publisher, {_COUNTS}, count(*) AS n, 1.96::DOUBLE AS z,
        z * sqrt(female_share * (1 - female_share) / n + z * z / (4 * n * n)) AS margin
    FROM facts {_LABELLED} AND publisher IS NOT NULL GROUP BY publisher
)
SELECT publisher, male, female, female_share,
    if(female = 0, 0, (female_share + z * z / (2 * n) - margin) / (1 + z * z / n)) AS share_low,
    if(male = 0, 1, (female_share + z * z / (2 * n) + margin) / (1 + z * z / n)) AS share_high
FROM outlets"""


def topic_gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the female share of bylines in on-topic and off-topic articles, per category."""
    articles, names, lexicon = _read_inputs(spark, data_dir, "lexicon")
    return shares.topic_gender_gap(articles, lexicon, names)


TOPIC_GENDER_GAP_SQL = f"""
WITH {TOPICS}, {LABELS_BY_LANGUAGE}
SELECT category, on_topic, {_COUNTS} FROM flagged {_LABELLED} AND covered GROUP BY 1, 2"""


def female_share_fixed_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's female share year over year, controlling for publisher mix."""
    return shares.female_share_fixed_mix(*_read_inputs(spark, data_dir, "countries"))


FEMALE_SHARE_FIXED_MIX_SQL = f"""
WITH {FACTS}, {LABELS_BY_LANGUAGE},
outlets AS (
    SELECT country, publisher, folder_year AS year, {_COUNTS}, count(*) AS n
    FROM facts {_LABELLED} AND country IS NOT NULL GROUP BY 1, 2, 3
)
SELECT now.country, now.year, count(*) AS n_publishers,
    sum(past.female) / sum(past.n) AS share_before, sum(now.female) / sum(now.n) AS share_now,
    sum(past.n * now.female_share) / sum(past.n) AS share_fixed_mix
FROM outlets AS now JOIN outlets AS past
    ON past.publisher = now.publisher AND past.year = now.year - 1
GROUP BY 1, 2"""


def estimate_female_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly female share per country, assigning ambiguous names probabilistically."""
    return shares.estimate_female_share(*_read_inputs(spark, data_dir, "countries"))


ESTIMATE_FEMALE_SHARE_SQL = f"""
WITH RECURSIVE {FACTS},
kept AS MATERIALIZED (
    SELECT country, folder_year AS year, f, m
    FROM facts JOIN (
        SELECT lower(trim(name, ' ')) AS first_name,
            count(*) FILTER (gender = 'F') AS f, count(*) FILTER (gender = 'M') AS m
        FROM names_by_language GROUP BY 1
    ) USING (first_name)
    WHERE country IS NOT NULL AND f + m > 0
),
estimates AS (
    SELECT DISTINCT country, year, 0 AS step, 0.5::DOUBLE AS p FROM kept
    UNION ALL
    SELECT country, year, step + 1, avg(p * f / (p * f + (1 - p) * m))
    FROM estimates JOIN kept USING (country, year) WHERE step < 20 GROUP BY 1, 2, 3
)
SELECT country, year, count(*) AS n_bylines, count(*) FILTER (f > 0 AND m > 0) AS n_ambiguous,
    p AS female_share
FROM kept JOIN estimates USING (country, year) WHERE step = 20 GROUP BY ALL"""


def bootstrap_female_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly female share and its uncertainty with a publisher-clustered bootstrap."""
    return shares.bootstrap_female_share(*_read_inputs(spark, data_dir))


def fit_female_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the yearly trend in the odds of a female byline for each publisher."""
    return shares.fit_female_trend(*_read_inputs(spark, data_dir))
