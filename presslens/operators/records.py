"""Row-level validation and enrichment of crawl records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.functions.bylines import first_name, recode_gender
from presslens.functions.dates import repaired_date, strict_date
from presslens.operators.articles import with_partition_year, with_country
from presslens.operators.joins import lookup
from presslens.operators.matching import TermMatcher
from presslens.operators.names import name_labels


def validation_checks() -> dict[str, Column]:
    """Return named conditions that are true for invalid rows that reports would misinterpret."""

    def has_invalid_format(column: str, pattern: str) -> Column:
        return F.col(column).isNull() | ~F.col(column).rlike(pattern)

    published = strict_date(F.col("published_date"))
    return {
        "bad_date": published.isNull(),
        "future_date": F.datediff(published, F.col("crawled_at").cast("date")) > 1,
        "bad_language": has_invalid_format("language", r"\A[a-z]{2,3}\z"),
        "bad_publisher": has_invalid_format("publisher", r"\.[a-z]+\z"),
        "no_text": F.col("plain_text").isNull() | (F.col("plain_text") == ""),
    }


def with_validation_errors(articles: DataFrame) -> DataFrame:
    """Add a ``faults`` column listing the validation checks that each row fails."""
    errors = [
        F.when(condition, name).otherwise("")
        for name, condition in validation_checks().items()
    ]
    return articles.withColumn("faults", F.array_remove(F.array(errors), ""))


def count_validation_errors(validated: DataFrame) -> DataFrame:
    """Count rows with each error, with any error and with no errors, per partition year.

    Expects the output of :func:`with_validation_errors`.
    """
    return (
        with_partition_year(validated)
        .groupBy("year")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.count_if(F.array_contains("faults", name)).alias(name)
                for name in validation_checks()
            ],
            F.count_if(F.size("faults") > 0).alias("n_quarantined"),
            F.count_if(F.size("faults") == 0).alias("n_clean"),
        )
    )


def enrich_articles(
    articles: DataFrame, names: DataFrame, countries: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return one row per record with its repaired date, country, gender label and topic flag.

    Rows are deduplicated after the text has been searched and dropped, to reduce shuffle size.
    """
    flagged = TermMatcher(lexicon).flag(
        articles,
        "article_id",
        "partition_year",
        "publisher",
        repaired_date(F.col("published_date")).alias("published"),
        first_name(F.col("author")).alias("first_name"),
    )
    labels = name_labels(names).withColumn("gender", recode_gender(F.col("gender")))
    base_cols = ["article_id", "partition_year", "published", "country", "first_name"]
    records = with_country(flagged, countries, how="left").select(
        *base_cols, "on_topic"
    )
    labelled = lookup(records, labels, "first_name", how="left", costly=True)
    return labelled.select(*base_cols, "gender", "on_topic").distinct()


def build_crawl_index(articles: DataFrame) -> DataFrame:
    """Project records to the crawl index schema used by :func:`latest_per_url`."""
    return articles.select(
        "url",
        "crawled_at",
        "article_id",
        "author",
        F.length("plain_text").alias("n_chars"),
        F.col("partition_year").alias("first_year"),
    )


def latest_per_url(index: DataFrame) -> DataFrame:
    """Return the latest crawl and earliest partition year per URL, breaking ties by highest ID.

    The output has the same columns as the input and is unaffected by row order or duplicates.
    Applying it to the union of a stored index and new rows is therefore an idempotent upsert.
    """
    latest = F.max(F.struct("crawled_at", "article_id", "author", "n_chars"))
    return (
        index.groupBy("url")
        .agg(latest.alias("latest"), F.min("first_year").alias("first_year"))
        .select("url", "latest.*", "first_year")
    )
