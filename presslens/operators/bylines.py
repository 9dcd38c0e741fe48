"""Byline gender counts and ratios, inferred from the first name that starts each byline.

These analyses count articles, not people; see ``operators.authors`` for author-level counts.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.defaults import STUDY_YEARS
from presslens.functions.bylines import normalize_name, recode_gender
from presslens.functions.numbers import rounded_ratio, sum_if
from presslens.operators.articles import (
    with_partition_year,
    filter_by_publication_year,
    with_country,
    with_first_name,
)
from presslens.operators.grouping import mode_per_group
from presslens.operators.joins import lookup
from presslens.operators.names import count_first_names, name_labels


def count_labelled_bylines(
    articles: DataFrame, labels: DataFrame, *keys: Column | str
) -> DataFrame:
    """Count bylines as ``n`` per ``keys`` and ``first_name``, inner-joined to gender ``labels``."""
    return count_first_names(articles, *keys).join(labels, "first_name")


def gender_ratio_aggregates() -> list[Column]:
    """Return the ``male``, ``female`` and ``male_female_ratio`` aggregates for labelled counts."""
    gender = recode_gender(F.col("gender"))
    male = sum_if(gender == "male")
    female = sum_if(gender == "female")
    ratio = rounded_ratio(male, female)
    return [
        male.alias("male"),
        female.alias("female"),
        ratio.alias("male_female_ratio"),
    ]


def matched_authors(
    articles: DataFrame, names: DataFrame, normalize_first: bool = True
) -> DataFrame:
    """Return bylines with a known first name and their gender label, sorted by year and author."""
    return label_bylines(articles, name_labels(names, normalize_first))


def label_bylines(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Like :func:`matched_authors`, but take precomputed labels instead of a name dictionary."""
    bylines = with_first_name(with_partition_year(articles)).select(
        "year", "author", "first_name"
    )
    # Sorting by input partition ID last lets the range partitioner split skewed year/author keys.
    matched = lookup(
        bylines.withColumn("origin", F.spark_partition_id()), labels, "first_name"
    )
    return matched.orderBy("year", "author", "origin").select(
        *bylines.columns, "gender"
    )


def gender_counts_by_year(
    articles: DataFrame, names: DataFrame, normalize_first: bool = True
) -> DataFrame:
    """Count matched bylines per partition year and gender label, without recoding the labels."""
    counts = count_labelled_bylines(
        with_partition_year(articles), name_labels(names, normalize_first), "year"
    )
    return counts.groupBy("year", "gender").agg(F.sum("n").alias("count"))


def gender_counts_total(
    articles: DataFrame, names: DataFrame, normalize_first: bool = True
) -> DataFrame:
    """Count matched bylines per gender label across all years."""
    counts = count_labelled_bylines(articles, name_labels(names, normalize_first))
    return counts.groupBy("gender").agg(F.sum("n").alias("count"))


def yearly_counts_with_totals(yearly_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum first-name counts per year and gender, adding per-gender totals with a null year."""
    return (
        yearly_counts.join(labels, "first_name")
        .groupingSets([["year", "gender"], ["gender"]], "year", "gender")
        .agg(F.sum("n").alias("count"))
    )


def gender_counts_by_country(
    articles: DataFrame, names: DataFrame, countries: DataFrame
) -> DataFrame:
    """Count matched bylines per publisher country and recoded gender label."""
    return (
        count_labelled_bylines(
            with_country(articles, countries), name_labels(names), "country"
        )
        .groupBy("country", recode_gender(F.col("gender")).alias("gender"))
        .agg(F.sum("n").alias("count"))
    )


def distinct_labels(country_counts: DataFrame) -> DataFrame:
    """Return the distinct gender labels in the output of :func:`gender_counts_by_country`."""
    return (
        country_counts.select("gender").distinct().orderBy(F.asc_nulls_last("gender"))
    )


def ratio_by_country(country_counts: DataFrame) -> DataFrame:
    """Aggregate :func:`gender_counts_by_country` into male, female, other and ratio columns."""
    return (
        country_counts.withColumnRenamed("count", "n")
        .groupBy("country")
        .agg(*gender_ratio_aggregates(), F.sum("n").alias("n"))
        .withColumn("other", F.col("n") - F.col("male") - F.col("female"))
        .select("country", "male", "female", "other", "male_female_ratio")
        .orderBy("country")
    )


def pivot_labels(
    country_counts: DataFrame, labels: Sequence[str] | None = None
) -> DataFrame:
    """Pivot :func:`gender_counts_by_country` to one zero-filled column per label, plus the ratio.

    ``male`` and ``female`` always come first. If ``labels`` is omitted, the rest are inferred from
    the data, which evaluates ``country_counts`` an extra time. The column for the null label is
    named ``null``, and column name collisions are resolved by appending underscores.
    """
    counts = country_counts.fillna("null", "gender")
    if labels is None:
        labels = counts.groupBy().pivot("gender").count().columns
    labels = list(dict.fromkeys(["male", "female", *labels]))
    column_names = ["country"]
    for label in labels:
        while label.lower() in {"", "male_female_ratio", *map(str.lower, column_names)}:
            label += "_"
        column_names.append(label)
    position = F.array_position(F.lit(labels), F.col("gender"))
    return (
        counts.withColumn("position", position)
        .groupBy("country")
        .pivot("position", list(range(1, len(labels) + 1)))
        .sum("count")
        .fillna(0)
        .toDF(*column_names)
        .withColumn("male_female_ratio", rounded_ratio(F.col("male"), F.col("female")))
        .orderBy("country")
    )


def gender_labels(
    articles: DataFrame, names: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the distinct recoded gender labels of bylines that have a country."""
    return distinct_labels(gender_counts_by_country(articles, names, countries))


def gender_ratio_by_country(
    articles: DataFrame, names: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return male, female and other byline counts and the male-to-female ratio per country.

    The ratio is null for countries with no female bylines.
    """
    return ratio_by_country(gender_counts_by_country(articles, names, countries))


def gender_ratio_by_country_year(
    articles: DataFrame,
    names: DataFrame,
    countries: DataFrame,
    years: Collection[int] = STUDY_YEARS,
    repair_dates: bool = False,
) -> DataFrame:
    """Return male and female byline counts and their ratio per country and publication year.

    With ``repair_dates``, dates missing leading zeros are included and counted in ``n_repaired``.
    """
    counts = count_labelled_bylines(
        with_country(
            filter_by_publication_year(articles, years, repair_dates), countries
        ),
        name_labels(names),
        "country",
        F.year("published").alias("year"),
        (F.length("published_date") < len("yyyy-MM-dd")).alias("repaired"),
    )
    repair_aggs = (
        [sum_if(F.col("repaired")).alias("n_repaired")] if repair_dates else []
    )
    return counts.groupBy("country", "year").agg(
        *repair_aggs, *gender_ratio_aggregates()
    )


def gender_ratio_matrix(
    articles: DataFrame,
    names: DataFrame,
    countries: DataFrame,
    years: Sequence[int] = STUDY_YEARS,
    repair_dates: bool = False,
) -> DataFrame:
    """Pivot the male-to-female ratio to one row per country and one column per publication year."""
    return (
        gender_ratio_by_country_year(articles, names, countries, years, repair_dates)
        .groupBy("country")
        .pivot("year", list(years))
        .agg(F.first("male_female_ratio"))
        .orderBy("country")
    )


def gender_ratio_local_names(
    articles: DataFrame, names: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute the ratio per country, preferring gender labels specific to the publisher's country.

    ``names`` must have a ``code`` column holding the domain suffix that each row applies to.
    """
    by_domain = names.select(
        normalize_name(F.col("name")).alias("first_name"),
        F.lower("code").alias("domain"),
        F.col("gender").alias("local_gender"),
    )
    local_labels = mode_per_group(by_domain, ["first_name", "domain"], "local_gender")
    is_local = F.col("is_local")
    return (
        count_labelled_bylines(
            with_country(articles, countries), name_labels(names), "country", "domain"
        )
        .join(
            local_labels.withColumn("is_local", F.lit(True)),
            ["first_name", "domain"],
            "left",
        )
        .withColumn(
            "gender", F.when(is_local, F.col("local_gender")).otherwise(F.col("gender"))
        )
        .groupBy("country")
        .agg(
            F.sum("n").alias("n_matched"),
            sum_if(is_local).alias("n_local"),
            *gender_ratio_aggregates()
        )
    )
