"""Corpus maintenance. See ``operators.manifests`` and ``jobs.upkeep``."""

from pyspark.sql import DataFrame, SparkSession

from presslens.jobs import upkeep
from presslens.operators import manifests
from presslens.plans.sql import LABELS_BY_COUNTRY, FACTS, MANIFEST, TOPICS
from presslens.sources.tables import read_table, read_tables, table_path
from presslens.sources.workspace import new_scratch_path


def plan_ingest(
    spark: SparkSession, data_dir: str, start: str = "2020_0006.parquet"
) -> DataFrame:
    """Return the ordered manifest, flagging requested shards and those from ``start`` onward."""
    listings, requests = read_tables(
        spark, data_dir, "shard_listings", "reload_requests"
    )
    return manifests.plan_ingest(manifests.full_manifest(listings), requests, start)


PLAN_INGEST_SQL = f"""
WITH {MANIFEST}
SELECT *, coalesce(path IN (SELECT file_name FROM reload_requests), false) AS requested,
    bool_or(path = '2020_0006.parquet') OVER (ORDER BY pos) AS resumed
FROM manifest"""


def reconcile_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile listed, stored and redelivered shards to find those that need reloading."""
    tables = read_tables(
        spark, data_dir, "shard_listings", "articles", "redelivered_articles"
    )
    return upkeep.reconcile_shards(
        *tables, output or new_scratch_path(spark, "requests")
    )


RECONCILE_SHARDS_SQL = f"""
WITH {MANIFEST},
names AS (
    SELECT shard, bool_or(side = 'listed') AS listed, count(*) FILTER (side = 'stored') AS n_stored,
        count(*) FILTER (side = 'offered') AS n_offered
    FROM (
        SELECT path AS shard, 'listed' AS side FROM manifest WHERE partition_year IS NOT NULL
        UNION ALL SELECT shard, 'stored' FROM articles
        UNION ALL SELECT shard, 'offered' FROM redelivered_articles
    )
    GROUP BY shard
),
differences AS (
    SELECT shard, count(*) FILTER (sides = ['offered']) AS n_missing,
        count(*) FILTER (sides = ['stored']) AS n_withdrawn,
        count(*) FILTER (n_versions = 2) AS n_changed
    FROM (
        SELECT shard, article_id, list(DISTINCT side) AS sides, count(DISTINCT record) AS n_versions
        FROM (
            SELECT shard, article_id, 'stored' AS side, articles AS record FROM articles
            UNION ALL
            SELECT shard, article_id, 'offered', redelivered_articles FROM redelivered_articles
        )
        GROUP BY ALL
    )
    GROUP BY shard
)
SELECT names.*, n_missing, n_withdrawn, n_changed,
    listed AND (n_stored = 0 OR coalesce(n_missing + n_withdrawn + n_changed, 0) > 0)
        AS needs_reload
FROM names LEFT JOIN differences ON differences.shard = names.shard AND n_offered > 0"""


def validate_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split rows into clean and quarantine outputs and count failures per partition year."""
    # Infer the schema from the files, because the schema itself is also validated.
    articles = spark.read.parquet(table_path(data_dir, "articles"))
    return upkeep.validate_corpus(
        articles, output or new_scratch_path(spark, "validated")
    )


VALIDATE_CORPUS_SQL = rf"""
WITH {FACTS},
checked AS (
    SELECT folder_year, strict_date IS NULL AS undated,
        coalesce(strict_date > crawled_at::DATE + 1, false) AS early,
        NOT coalesce(regexp_full_match(language, '[a-z]{{2,3}}'), false) AS odd_language,
        NOT coalesce(regexp_matches(publisher, '\.[a-z]+$'), false) AS odd_host,
        coalesce(plain_text, '') = '' AS blank,
        undated OR early OR odd_language OR odd_host OR blank AS faulty
    FROM facts
)
SELECT folder_year AS year, count(*) AS n_rows, count(*) FILTER (undated) AS bad_date,
    count(*) FILTER (early) AS future_date, count(*) FILTER (odd_language) AS bad_language,
    count(*) FILTER (odd_host) AS bad_publisher, count(*) FILTER (blank) AS no_text,
    count(*) FILTER (faulty) AS n_quarantined, count(*) FILTER (NOT faulty) AS n_clean
FROM checked GROUP BY 1"""


def upsert_latest_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert articles in yearly batches, keeping the latest crawl of each URL."""
    articles = read_table(spark, data_dir, "articles")
    latest = upkeep.upsert_latest_articles(
        articles, output or new_scratch_path(spark, "pages")
    )
    return latest.drop("crawled_at")


UPSERT_LATEST_ARTICLES_SQL = """
SELECT url, article_id, author, length(plain_text)::INT AS n_chars,
    min(partition_year) OVER (PARTITION BY url) AS first_year
FROM articles WHERE url IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY url ORDER BY crawled_at DESC NULLS LAST, article_id DESC)"""


def refresh_monthly_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return counts by month and language before and after replacing redelivered shards."""
    articles, redelivered = read_tables(
        spark, data_dir, "articles", "redelivered_articles"
    )
    counts_path = output or new_scratch_path(spark, "monthly-counts")
    upkeep.store_monthly_counts(articles, counts_path)
    return upkeep.refresh_monthly_counts(redelivered, counts_path)


REFRESH_MONTHLY_COUNTS_SQL = f"""
WITH versions AS (
    SELECT *, true AS is_before, shard NOT IN (SELECT shard FROM redelivered_articles) AS is_after
    FROM articles
    UNION ALL SELECT *, false, true FROM redelivered_articles
)
FROM (
    WITH articles AS (FROM versions), {FACTS}
    SELECT month(lenient_date)::INT AS month, language,
        count(*) FILTER (is_before) AS count_before, count(*) FILTER (is_after) AS count_after
    FROM facts GROUP BY 1, 2
)"""


def enrich_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an analysis table with each article's date, country, byline gender and topic flag."""
    tables = read_tables(
        spark, data_dir, "articles", "names_by_country", "countries", "lexicon"
    )
    return upkeep.enrich_articles(
        *tables, output or new_scratch_path(spark, "enriched")
    )


ENRICH_ARTICLES_SQL = f"""
WITH {TOPICS}, {LABELS_BY_COUNTRY}
SELECT DISTINCT article_id, partition_year, repaired_date AS published, country, first_name,
    recoded AS gender, on_topic
FROM flagged LEFT JOIN labels USING (first_name)"""
