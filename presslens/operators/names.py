"""First-name dictionary preparation and byline coverage metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.functions.bylines import normalize_name, recode_gender
from presslens.functions.numbers import zero_if_null
from presslens.operators.articles import (
    with_partition_year,
    filter_not_null,
    with_first_name,
)
from presslens.operators.grouping import count_by, weighted_mode


def prepare_names(names: DataFrame, normalize_first: bool = True) -> DataFrame:
    """Aggregate a dictionary to ``name, gender, n_rows, n_labels`` with one label per name.

    The most frequent label is used. Ties are broken alphabetically, so a name listed equally often
    as ``F`` and ``M`` gets ``F``, which biases ratios slightly towards women. With
    ``normalize_first=False`` each spelling is aggregated before it is trimmed and lower-cased, so
    the result may contain duplicate names and a byline is then counted once per duplicate.
    """
    valid_names = filter_not_null(names, "name")
    if normalize_first:
        valid_names = valid_names.withColumn("name", normalize_name(F.col("name")))
    prepared = (
        count_by(valid_names, "name", "gender")
        .groupBy("name")
        .agg(
            weighted_mode("gender").alias("gender"),
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_labels"),
        )
    )
    return (
        prepared
        if normalize_first
        else prepared.withColumn("name", normalize_name(F.col("name")))
    )


def name_labels(names: DataFrame, normalize_first: bool = True) -> DataFrame:
    """Return a ``first_name, gender`` lookup table to join to bylines."""
    return prepare_names(names, normalize_first).select(
        F.col("name").alias("first_name"), "gender"
    )


def known_names(names: DataFrame) -> DataFrame:
    """Return each distinct ``first_name`` in the dictionary, regardless of label."""
    return (
        filter_not_null(names, "name")
        .select(normalize_name(F.col("name")).alias("first_name"))
        .distinct()
    )


def count_first_names(articles: DataFrame, *keys: Column | str) -> DataFrame:
    """Count bylines as ``n``, grouped by ``keys`` and ``first_name``.

    Aggregating before the dictionary join reduces a common name to one row per group, so the join
    has no hot key and works for a dictionary of any size.
    """
    return count_by(with_first_name(articles), *keys, "first_name")


def yearly_first_names(articles: DataFrame) -> DataFrame:
    """Count bylines per partition year and first name, returning ``year, first_name, n``."""
    return count_first_names(with_partition_year(articles), "year")


def unknown_names(yearly_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``year, first_name`` rows of :func:`yearly_first_names` not in ``labels``."""
    return yearly_counts.join(labels, "first_name", "left_anti").select(
        "year", "first_name"
    )


def coverage(yearly_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum :func:`yearly_first_names` counts per year, before and after joining to ``labels``."""
    return (
        yearly_counts.join(
            count_by(labels, "first_name", into="n_entries"), "first_name", "left"
        )
        .groupBy("year")
        .agg(
            F.sum("n").alias("n_before"),
            F.sum(F.col("n") * zero_if_null("n_entries")).alias("n_after"),
        )
    )


def unmatched_first_names(articles: DataFrame, names: DataFrame) -> DataFrame:
    """Return the distinct first names missing from the dictionary, per partition year."""
    return unknown_names(yearly_first_names(articles), known_names(names))


def author_match_coverage(articles: DataFrame, names: DataFrame) -> DataFrame:
    """Count bylines per partition year before and after matching them to the dictionary."""
    return coverage(yearly_first_names(articles), known_names(names))


def frequent_first_names(
    articles: DataFrame, names: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return first names on at least ``min_share`` of bylines, with an ``in_dictionary`` flag.

    The counts are exact: a task's partial counts are no larger than a frequent-items sketch would
    be, and they merge in parallel instead of in one task.
    """
    n_bylines = articles.select(F.count("author")).scalar()
    frequent = count_first_names(articles).filter(F.col("n") / n_bylines >= min_share)
    known = known_names(names).withColumn("in_dictionary", F.lit(True))
    flagged = frequent.join(known, "first_name", "left").fillna(False, "in_dictionary")
    return flagged.withColumnRenamed("n", "n_bylines")


def dictionary_agreement(
    articles: DataFrame, names_by_language: DataFrame, names_by_country: DataFrame
) -> DataFrame:
    """Count names and bylines per label pair: ``male``, ``female``, ``other`` or ``absent``."""
    label = recode_gender(F.col("gender"))
    category = F.when(label.isin("male", "female"), label).otherwise("other")
    by_language = name_labels(names_by_language).select(
        "first_name", category.alias("by_language")
    )
    by_country = name_labels(names_by_country).select(
        "first_name", category.alias("by_country")
    )
    return (
        by_language.join(by_country, "first_name", "full")
        .fillna("absent", ["by_language", "by_country"])
        .join(count_first_names(articles), "first_name", "left")
        .groupBy("by_language", "by_country")
        .agg(F.count("*").alias("n_names"), zero_if_null(F.sum("n")).alias("n_bylines"))
    )
