"""Estimates of the female share of bylines, with uncertainty and trends.

Only bylines whose first name is labelled ``M`` or ``F`` are included.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslens.defaults import SEED
from presslens.functions.bylines import normalize_name
from presslens.functions.numbers import hashed_uniform, sum_if, wilson_interval
from presslens.kernels import solvers
from presslens.operators.articles import (
    with_partition_year,
    filter_not_null,
    with_country,
)
from presslens.operators.grouping import repartition_by_keys
from presslens.operators.joins import lookup
from presslens.operators.matching import TermMatcher
from presslens.operators.names import count_first_names, name_labels


def count_genders(articles: DataFrame, names: DataFrame, *keys: str) -> DataFrame:
    """Count ``male`` and ``female`` bylines and compute ``female_share``, grouped by ``keys``."""
    labels = name_labels(names).filter(F.col("gender").isin("M", "F"))
    # When the keys include publisher, a common name has many rows even after aggregation.
    return (
        lookup(count_first_names(articles, *keys), labels, "first_name", costly=True)
        .groupBy(*keys)
        .agg(
            sum_if(F.col("gender") == "M").alias("male"),
            sum_if(F.col("gender") == "F").alias("female"),
        )
        .withColumn("female_share", F.col("female") / _n_bylines())
    )


def publisher_female_share(
    articles: DataFrame, names: DataFrame, z: float = 1.96
) -> DataFrame:
    """Return each publisher's female share and Wilson interval, which is wide for small outlets."""
    low, high = wilson_interval(F.col("female"), F.col("male"), z)
    counts = count_genders(filter_not_null(articles, "publisher"), names, "publisher")
    return counts.withColumns({"share_low": low, "share_high": high})


def topic_gender_gap(
    articles: DataFrame, lexicon: DataFrame, names: DataFrame
) -> DataFrame:
    """Compute the female share of on-topic and off-topic articles per news category."""
    matcher = TermMatcher(lexicon)
    flagged = matcher.flag(
        matcher.covered(filter_not_null(articles, "author")), "category", "author"
    )
    return count_genders(flagged, names, "category", "on_topic")


def female_share_fixed_mix(
    articles: DataFrame, names: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compare year-on-year female shares per country, using publishers present in both years.

    ``share_fixed_mix`` weights this year's shares by last year's byline counts. Its difference from
    ``share_before`` is the within-publisher change, and its difference from ``share_now`` is the
    effect of the changing publisher mix.
    """
    counts = count_genders(
        with_country(with_partition_year(articles), countries),
        names,
        "country",
        "publisher",
        "year",
    )
    current_counts = F.struct("year", "female", _n_bylines().alias("n"))
    previous_counts = F.lag(current_counts).over(
        Window.partitionBy("publisher").orderBy("year")
    )
    weight = F.col("before.n")
    return (
        counts.withColumn("before", previous_counts)
        .filter(F.col("before.year") == F.col("year") - 1)
        .groupBy("country", "year")
        .agg(
            F.count("*").alias("n_publishers"),
            (F.sum("before.female") / F.sum(weight)).alias("share_before"),
            (F.sum("female") / F.sum(_n_bylines())).alias("share_now"),
            (F.sum(weight * F.col("female_share")) / F.sum(weight)).alias(
                "share_fixed_mix"
            ),
        )
    )


def estimate_female_share(
    articles: DataFrame, names: DataFrame, countries: DataFrame, steps: int = 20
) -> DataFrame:
    """Estimate the female share per country and partition year, soft-assigning ambiguous names.

    Uses expectation maximisation (EM), initialized at 0.5. Bylines are first grouped by how often
    the dictionary lists their name as female and as male, so each estimate iterates over a
    histogram whose size depends on the dictionary's distinct count pairs, not on the corpus.
    """
    label_counts = (
        names.filter(F.col("gender").isin("M", "F"))
        .groupBy(normalize_name(F.col("name")).alias("first_name"))
        .agg(
            F.count_if(F.col("gender") == "F").alias("f"),
            F.count_if(F.col("gender") == "M").alias("m"),
        )
    )
    histograms = (
        count_first_names(
            with_country(with_partition_year(articles), countries), "country", "year"
        )
        .join(label_counts, "first_name")
        .groupBy("country", "year", "f", "m")
        .agg(F.sum("n").alias("n"))
        .groupBy("country", "year")
        .agg(
            F.sum("n").alias("n_bylines"),
            sum_if((F.col("f") > 0) & (F.col("m") > 0)).alias("n_ambiguous"),
            F.sort_array(F.collect_list(F.struct("f", "m", "n"))).alias("bins"),
        )
    )

    def run_em_step(share: Column, _: Column) -> Column:
        def add_expected_female_count(acc: Column, bucket: Column) -> Column:
            female_weight = share * bucket["f"]
            male_weight = (1 - share) * bucket["m"]
            return acc + bucket["n"] * (female_weight / (female_weight + male_weight))

        return F.aggregate("bins", F.lit(0.0), add_expected_female_count) / F.col(
            "n_bylines"
        )

    estimate = F.aggregate(F.array_repeat(F.lit(0), steps), F.lit(0.5), run_em_step)
    return histograms.withColumn("female_share", estimate).drop("bins")


def bootstrap_female_share(
    articles: DataFrame,
    names: DataFrame,
    replicates: int = 1000,
    min_publishers: int = 30,
    seed: int = SEED,
) -> DataFrame:
    """Compute the yearly female share, with a standard error from resampling whole publishers.

    Uses the Poisson bootstrap: each publisher gets an independent weight in each replicate, so no
    task needs a year's full publisher list. The standard error is null for years with fewer than
    ``min_publishers`` publishers.
    """
    eligible = filter_not_null(with_partition_year(articles), "publisher")
    counts = count_genders(eligible, names, "year", "publisher").select(
        "year", "male", "female", F.xxhash64("year", "publisher").alias("ticket")
    )
    is_observed = F.col("replicate") == 0
    replicate_shares = (
        repartition_by_keys(counts, "ticket")
        .withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates))))
        .withColumn("draw", hashed_uniform(seed, "ticket", "replicate"))
        .withColumn(
            "times",
            F.when(is_observed, 1).otherwise(_poisson_inverse_cdf(F.col("draw"))),
        )
        .groupBy("year", "replicate")
        .agg(
            F.count("*").alias("n_publishers"),
            F.try_divide(
                F.sum(F.col("times") * F.col("female")),
                F.sum(F.col("times") * _n_bylines()),
            ).alias("share"),
        )
    )
    std_error = F.stddev(F.when(~is_observed, F.col("share")))
    return replicate_shares.groupBy("year", "n_publishers").agg(
        F.max(F.when(is_observed, F.col("share"))).alias("female_share"),
        F.when(F.col("n_publishers") >= min_publishers, std_error).alias("std_error"),
    )


def fit_female_trend(
    articles: DataFrame, names: DataFrame, base_year: int = 2020
) -> DataFrame:
    """Fit a logistic trend per publisher, giving the base-year female share and yearly odds ratio.

    A unit ridge penalty keeps the fit finite for outlets with few bylines or a single gender. Each
    publisher is passed to the solver as a single row containing its yearly counts.
    """

    @F.arrow_udf("share double, odds_ratio double")
    def fit(series: pa.Array) -> pa.Array:
        intercept, slope = solvers.fit_ridge_logistic(series)
        results = [1 / (1 + np.exp(-intercept)), np.exp(slope)]
        return pa.StructArray.from_arrays(results, ["share", "odds_ratio"])

    observation = F.struct(F.col("partition_year") - base_year, _n_bylines(), "female")
    return (
        count_genders(
            filter_not_null(articles, "publisher"), names, "publisher", "partition_year"
        )
        .groupBy("publisher")
        .agg(
            F.sum(_n_bylines()).alias("n_bylines"),
            F.sort_array(F.collect_list(observation)).alias("series"),
        )
        .withColumn("fit", fit("series"))
        .select(
            "publisher",
            "n_bylines",
            F.col("fit.share").alias(f"share_{base_year}"),
            F.col("fit.odds_ratio").alias("yearly_odds_ratio"),
        )
    )


def _n_bylines() -> Column:
    return F.col("male") + F.col("female")


def _poisson_inverse_cdf(uniform: Column) -> Column:
    """Map a uniform value to a Poisson(1) variate, capped at 12 (tail probability about 1e-9)."""
    thresholds = accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    return sum((uniform >= threshold).cast("int") for threshold in thresholds)
