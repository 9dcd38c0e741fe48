"""Derived columns used to group articles: date, country and first name."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.defaults import STUDY_YEARS
from presslens.functions.bylines import first_name
from presslens.functions.dates import repaired_date, strict_date
from presslens.functions.hosts import host_suffix
from presslens.operators.grouping import count_by
from presslens.operators.joins import lookup
from presslens.sources.workspace import materialize

# Maximum number of 64-bit words in the duplicate id bitset, keeping it small enough to broadcast.
REPEAT_CELLS = 1 << 22


def filter_not_null(articles: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, pushes down to the scan."""
    for column in columns:
        articles = articles.filter(F.col(column).isNotNull())
    return articles


def filter_by_publication_year(
    articles: DataFrame,
    years: Collection[int] = STUDY_YEARS,
    repair_dates: bool = False,
) -> DataFrame:
    """Keep rows with a valid date in one of ``years``, adding the parsed date as ``published``."""
    parse_date = repaired_date if repair_dates else strict_date
    with_date = articles.withColumn("published", parse_date(F.col("published_date")))
    return with_date.filter(F.year("published").isin(list(years)))


def with_country(
    rows: DataFrame, countries: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the publisher's host suffix as ``domain`` and look up its ``country``.

    Suffixes are matched case-sensitively. Rows without a country are dropped unless ``how`` is
    ``left``.
    """
    with_domain = rows.withColumn("domain", host_suffix(F.col("publisher")))
    return lookup(with_domain, countries.select("domain", "country"), "domain", how=how)


def with_first_name(articles: DataFrame) -> DataFrame:
    """Keep rows with a non-null author and add the author's ``first_name``."""
    return filter_not_null(articles, "author").withColumn(
        "first_name", first_name(F.col("author"))
    )


def distinct_article_texts(articles: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated non-empty texts: ``article_id, language, plain_text, *extra_cols``."""
    texts = deduplicate_by_article_id(
        articles.select("article_id", "language", "plain_text", *extra_cols)
    )
    return texts.filter(F.col("plain_text") != "")


def deduplicate_by_article_id(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Drop duplicate rows, shuffling only the few whose ``article_id`` may be duplicated.

    A pass over the ids records the duplicated ones in a bounded bitset. A hash collision only
    causes a row to be shuffled unnecessarily. Rows with the same id are duplicates unless they
    differ in one of the ``extra_keys`` columns.
    """
    id_hash = F.xxhash64("article_id")
    word_index = F.pmod(F.shiftright(id_hash, 6), REPEAT_CELLS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(id_hash, 64).cast("int")
    )
    duplicate_ids = count_by(rows, "article_id").filter(F.col("n") > 1)
    bitset = duplicate_ids.groupBy(word_index.alias("repeat_cell")).agg(
        F.bit_or(bit_mask).alias("repeat_bits")
    )
    bitset = materialize(bitset, "repeats")
    is_candidate = (word_index == F.col("repeat_cell")) & (
        bit_mask.bitwiseAND(F.col("repeat_bits")) != 0
    )
    candidates = rows.join(F.broadcast(bitset), is_candidate, "left_semi")
    deduplicated = candidates.dropDuplicates(["article_id", *extra_keys])
    return rows.join(F.broadcast(bitset), is_candidate, "left_anti").unionByName(
        deduplicated
    )


def filter_study_partitions(
    articles: DataFrame, years: Collection[int] = STUDY_YEARS
) -> DataFrame:
    """Keep rows from the year partitions that the study reports read."""
    return articles.filter(F.col("partition_year").isin(list(years)))


def with_partition_year(articles: DataFrame) -> DataFrame:
    """Rename the ``partition_year`` column to ``year``."""
    return articles.withColumnRenamed("partition_year", "year")
