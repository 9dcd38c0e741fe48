"""Maintenance jobs for the corpus and its derived tables."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.defaults import SEED
from presslens.functions.numbers import sum_if
from presslens.operators import manifests, records, sampling, sketches
from presslens.operators.articles import filter_not_null
from presslens.operators.volume import count_months
from presslens.sources import files, schemas
from presslens.sources.corpus import (
    BY_YEAR,
    read_articles,
    replace_corpus,
    write_corpus,
)
from presslens.sources.csv_files import write_csv
from presslens.sources.snapshots import BucketedTable
from presslens.sources.workspace import materialize

log = logging.getLogger(__name__)

_VALIDATED_COLUMNS = (
    "partition_year",
    "crawled_at",
    "publisher",
    "published_date",
    "language",
    "plain_text",
)
_PAGE_INDEX_SCHEMA = (
    "url string, crawled_at timestamp_ntz, article_id long, author string, n_chars int, "
    "first_year int"
)
_SHARD_COUNTS_SCHEMA = (
    "month int, language string, total_article_count long, shard string"
)


def validate_corpus(articles: DataFrame, output: str) -> DataFrame:
    """Split the rows into ``status=clean`` and ``status=quarantined``, and count the faults.

    Each of the two folders below ``output`` is a corpus with year folders, and quarantined rows
    list all their ``faults``. One pass writes both.
    """
    required_fields = [schemas.ARTICLES[column] for column in _VALIDATED_COLUMNS]
    schemas.require_columns(articles.schema, required_fields, "articles")
    status = F.when(F.size("faults") == 0, "clean").otherwise("quarantined")
    validated = records.with_validation_errors(articles).withColumn("status", status)
    replace_corpus(validated, output, ("status", *BY_YEAR))
    return records.count_validation_errors(
        articles.sparkSession.read.schema(validated.schema).parquet(output)
    )


def reconcile_shards(
    manifest_df: DataFrame,
    stored_df: DataFrame,
    source_df: DataFrame,
    requests_file: str,
) -> DataFrame:
    """Reconcile the copies of each shard and write those needing a reload to ``requests_file``."""
    shards = materialize(
        manifests.reconcile_shards(manifest_df, stored_df, source_df), "shards"
    )
    reload_requests = shards.filter("needs_reload").select(
        F.col("shard").alias("file_name")
    )
    write_csv(reload_requests, requests_file)
    return shards


def get_page_index(spark: SparkSession, store_path: str) -> BucketedTable:
    """Return the table of latest crawls by ``url`` maintained by :func:`upsert_latest_articles`."""
    root = files.join(store_path, "pages")
    return BucketedTable(spark, root, _PAGE_INDEX_SCHEMA, "url", records.latest_per_url)


def upsert_latest_articles(articles: DataFrame, store_path: str) -> DataFrame:
    """Upsert each year partition into the page index as a separate batch and return the index.

    Batches are identified by a checksum of their records, so a restart skips completed batches but
    reprocesses any year that has changed. Rows with a null url are written to
    ``quarantine/delivery=<year>``. The index references the latest record and leaves its text in
    the corpus, so merges only move narrow rows.
    """
    index = get_page_index(articles.sparkSession, store_path)
    merged = index.progress() or []
    row_hash = F.xxhash64("article_id", "url", "crawled_at", "author").cast(
        "decimal(38, 0)"
    )
    checksums = sorted(
        articles.groupBy("partition_year").agg(F.sum(row_hash)).collect()
    )
    pending = {
        year: batch_id
        for year, checksum in checksums
        if (batch_id := f"{year}:{checksum}") not in merged
    }
    log.info("merging the deliveries of %s; all others are merged", list(pending))

    year_col = F.col("partition_year")
    null_url_rows = articles.filter(
        year_col.isin(list(pending)) & F.col("url").isNull()
    )
    quarantine_path = files.join(store_path, "quarantine")
    write_corpus(
        null_url_rows.withColumn("delivery", year_col), quarantine_path, ["delivery"]
    )
    for year, batch_id in pending.items():
        merged.append(batch_id)
        index.merge(
            records.build_crawl_index(
                filter_not_null(articles.filter(year_col == year), "url")
            ),
            merged,
        )
    return index.read()


def store_monthly_counts(articles: DataFrame, store_path: str) -> None:
    """Write counts by month and language, overwriting the partition of each shard in the input."""
    counts = count_months(articles, "shard").repartition("shard")
    write_corpus(counts, files.join(store_path, "by_shard"), ["shard"])


def refresh_monthly_counts(redelivered: DataFrame, store_path: str) -> DataFrame:
    """Recount only the redelivered shards, and write the refreshed report to ``report``.

    Returns ``month, language, count_before, count_after``.
    """
    spark = redelivered.sparkSession

    def snapshot_totals(is_new: bool) -> DataFrame:
        by_shard = spark.read.schema(_SHARD_COUNTS_SCHEMA).parquet(
            files.join(store_path, "by_shard")
        )
        totals = by_shard.groupBy("month", "language").agg(
            F.sum("total_article_count").alias("n")
        )
        return materialize(totals.withColumn("is_new", F.lit(is_new)), "monthly-counts")

    before = snapshot_totals(is_new=False)
    store_monthly_counts(redelivered, store_path)
    after = snapshot_totals(is_new=True)
    report = after.select("month", "language", F.col("n").alias("total_article_count"))
    write_csv(report.orderBy("language", "month"), files.join(store_path, "report"))
    return (
        before.unionByName(after)
        .groupBy("month", "language")
        .agg(
            sum_if(~F.col("is_new")).alias("count_before"),
            sum_if(F.col("is_new")).alias("count_after"),
        )
    )


def enrich_articles(
    articles: DataFrame,
    names: DataFrame,
    countries: DataFrame,
    lexicon: DataFrame,
    output: str,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Write enriched articles partitioned by year. If ``years`` is set, overwrite only those."""
    if years is not None:
        articles = articles.filter(F.col("partition_year").isin(list(years)))
    enriched = records.enrich_articles(articles, names, countries, lexicon)
    write_corpus(enriched, output, BY_YEAR)
    return read_articles(articles.sparkSession, output, schema=enriched.schema)


def write_sample_corpus(
    articles: DataFrame, output: str, fraction: float = 0.05, seed: int = SEED
) -> DataFrame:
    """Write a stratified sample as a year-partitioned corpus for testing reports."""
    replace_corpus(sampling.stratified_sample(articles, fraction, seed), output)
    return read_articles(articles.sparkSession, output, schema=articles.schema)


def estimate_distinct_sources(articles: DataFrame, store_path: str) -> DataFrame:
    """Write sketches for the input years and estimate distinct sources from all stored sketches."""
    new_sketches = sketches.build_source_sketches(articles)
    write_corpus(new_sketches, store_path, ["year"])
    all_sketches = articles.sparkSession.read.schema(new_sketches.schema).parquet(
        store_path
    )
    return sketches.estimate_sources(all_sketches)
