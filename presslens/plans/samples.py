"""Samples and estimates. See ``operators.sampling`` and ``operators.sketches``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.defaults import SEED
from presslens.jobs import upkeep
from presslens.operators import sampling, sketches
from presslens.sources.tables import read_table, read_tables
from presslens.sources.workspace import new_scratch_path


def sample_corpus_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the language distribution of the listed sample shards with the full corpus."""
    return sampling.sample_corpus_bias(
        *read_tables(spark, data_dir, "articles", "shard_listings")
    )


SAMPLE_CORPUS_BIAS_SQL = """
WITH counts AS (
    SELECT partition_year AS year, language, count(*) AS n_full,
        count(*) FILTER (EXISTS (
            FROM shard_listings WHERE corpus = 'sample' AND contains(body, '/' || shard || '"')
        )) AS n_sample
    FROM articles GROUP BY 1, 2
)
SELECT *, n_full / sum(n_full) OVER (PARTITION BY year) AS full_share,
    n_sample / nullif(sum(n_sample) OVER (PARTITION BY year), 0) AS sample_share
FROM counts"""


def rake_sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights to match the sample to the corpus by publisher, language and year."""
    return sampling.rake_sample_weights(
        *read_tables(spark, data_dir, "articles", "shard_listings")
    )


def draw_stratified_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = 0.05,
    seed: int = SEED,
) -> DataFrame:
    """Write a stratified sample covering every year and language, and return its records."""
    articles = read_table(spark, data_dir, "articles")
    sample = upkeep.write_sample_corpus(
        articles, output or new_scratch_path(spark, "trial"), fraction, seed
    )
    return sample.select("article_id", "partition_year", "language", "shard")


def sampled_topic_share(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = SEED
) -> DataFrame:
    """Estimate the yearly on-topic share from a random sample of articles."""
    articles, lexicon = read_tables(spark, data_dir, "articles", "lexicon")
    row_key = F.struct("article_id", "_metadata.file_name", "_metadata.row_index")
    return sampling.sampled_topic_share(articles, lexicon, row_key, fraction, seed)


def approx_distinct_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct publisher, byline and page counts from stored yearly sketches."""
    articles = read_table(spark, data_dir, "articles")
    return upkeep.estimate_distinct_sources(
        articles, output or new_scratch_path(spark, "sketches")
    )


def approx_crawl_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate publication-to-crawl lag quantiles, which indicate when a period is complete."""
    return sketches.crawl_lag_quantiles(read_table(spark, data_dir, "articles"))
