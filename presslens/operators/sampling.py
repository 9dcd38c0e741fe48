"""Corpus sampling for cheap trial runs, with bias diagnostics and reweighting."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslens.defaults import SEED
from presslens.functions.numbers import hashed_uniform
from presslens.operators.articles import with_partition_year, filter_not_null
from presslens.operators.grouping import count_by
from presslens.operators.joins import lookup
from presslens.operators.manifests import with_sample_flag
from presslens.operators.matching import TermMatcher
from presslens.sources.workspace import materialize

# Number of sampling-key buckets per stratum. Only the bucket containing the cutoff is sorted.
LOT_RANGES = 4096

_MARGINS = ("publisher", "language", "year")


def sample_corpus_bias(articles: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare each language's share of a partition year in the corpus and in the listed sample."""
    year_window = Window.partitionBy("year")
    return (
        with_sample_flag(with_partition_year(articles), listings)
        .groupBy("year", "language")
        .agg(F.count("*").alias("n_full"), F.count_if("in_sample").alias("n_sample"))
        .withColumns(
            {
                "full_share": F.col("n_full") / F.sum("n_full").over(year_window),
                "sample_share": F.try_divide(
                    "n_sample", F.sum("n_sample").over(year_window)
                ),
            }
        )
    )


def rake_sample_weights(
    articles: DataFrame, listings: DataFrame, steps: int = 10
) -> DataFrame:
    """Compute weights that match the listed sample to the corpus by publisher, language and year.

    Uses iterative proportional fitting. Each weight is a publisher factor times a language-year
    factor, and the former can be derived from the latter. Only the small language-year table is
    therefore carried between iterations, and the cells are never repartitioned by language or year.
    """
    if steps < 1:
        raise ValueError("raking needs at least one step")
    cells = materialize(_build_raking_cells(articles, listings), "cells")
    groups = cells.select("language", "year", "language_rows", "year_rows").distinct()
    factors = groups.select("language", "year", F.lit(1.0).alias("factor"))
    weighted_count = F.col("mass")

    def scale_to_margin(margin: str) -> Column:
        return (
            weighted_count
            * F.col(f"{margin}_rows")
            / F.sum(weighted_count).over(Window.partitionBy(margin))
        )

    for _ in range(steps):
        publisher_scaled = (
            lookup(
                cells, factors.select("language", "year", "factor"), "language", "year"
            )
            .withColumn("mass", F.col("n_sample") * F.col("factor"))
            .withColumn("mass", scale_to_margin("publisher"))
        )
        rescaled = (
            publisher_scaled.groupBy(*groups.columns, "factor")
            .agg(
                F.sum(weighted_count).alias("mass"),
                F.sum(weighted_count).alias("mass_before"),
            )
            .withColumn("mass", scale_to_margin("language"))
            .withColumn("gain", scale_to_margin("year") / F.col("mass_before"))
            .withColumn("factor", F.col("factor") * F.col("gain"))
        )
        factors = materialize(
            rescaled.select("language", "year", "factor", "gain"), "factors"
        )
    weighted = lookup(publisher_scaled, factors.drop("factor"), "language", "year")
    weight = weighted_count * F.col("gain") / F.col("n_sample")
    return weighted.select(*_MARGINS, "n_sample", weight.alias("weight"))


def _build_raking_cells(articles: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the sampled cells with population totals for their publisher, language and year."""
    cells = materialize(
        with_sample_flag(
            filter_not_null(with_partition_year(articles), "publisher", "language"),
            listings,
        )
        .groupBy(*_MARGINS)
        .agg(F.count("*").alias("n_rows"), F.count_if("in_sample").alias("n_sample")),
        "cells",
    )
    sampled = cells.filter(F.col("n_sample") > 0).drop("n_rows")
    population = cells
    for margin in _MARGINS:
        population = lookup(
            population, sampled.select(margin).distinct(), margin, how="left_semi"
        )
    for margin in _MARGINS:
        totals = population.groupBy(margin).agg(F.sum("n_rows").alias(f"{margin}_rows"))
        sampled = lookup(sampled, totals, margin)
    return sampled


def stratified_sample(
    articles: DataFrame, fraction: float = 0.05, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``fraction`` of the records per partition year and language, rounded up.

    Each record's ID is hashed with the seed into a sampling key (``lot``). The lowest keys in each
    stratum are selected, so the sample is independent of row order, file layout and duplicates. A
    histogram of the keys locates each cutoff without sorting the whole stratum, and only the text
    of selected records is shuffled.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    keyed_articles = articles.withColumns(
        {
            "stratum": F.struct("partition_year", "language"),
            "lot": hashed_uniform(seed, "article_id"),
        }
    )
    return (
        lookup(
            keyed_articles, _find_stratum_cutoffs(keyed_articles, fraction), "stratum"
        )
        .filter(F.struct("lot", "article_id") <= F.col("last_winner"))
        .select(articles.columns)
        .distinct()
    )


def _find_stratum_cutoffs(keyed_articles: DataFrame, fraction: float) -> DataFrame:
    sampling_keys = keyed_articles.select("stratum", "lot", "article_id").distinct()
    sampling_keys = sampling_keys.withColumn(
        "range", F.floor(F.col("lot") * LOT_RANGES)
    )
    stratum_window = Window.partitionBy("stratum")
    sample_size = F.ceil(
        F.sum("n").over(stratum_window) * F.lit(Decimal(str(fraction)))
    )
    n_in_lower_buckets = F.sum("n").over(stratum_window.orderBy("range")) - F.col("n")
    cutoff_buckets = (
        count_by(sampling_keys, "stratum", "range")
        .withColumn("places_left", sample_size - n_in_lower_buckets)
        .filter(F.col("places_left").between(1, F.col("n")))
    )
    return (
        lookup(sampling_keys, cutoff_buckets, "stratum", "range")
        .withColumn(
            "place", F.row_number().over(stratum_window.orderBy("lot", "article_id"))
        )
        .filter(F.col("place") == F.col("places_left"))
        .select("stratum", F.struct("lot", "article_id").alias("last_winner"))
    )


def sampled_topic_share(
    articles: DataFrame,
    lexicon: DataFrame,
    row_key: Column,
    fraction: float = 0.05,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the yearly on-topic share from a Bernoulli sample with probability ``fraction``.

    ``row_key`` must distinguish duplicate rows so that each is sampled independently.
    """
    flagged = with_partition_year(
        articles.withColumn("drawn", hashed_uniform(seed, row_key) < fraction)
    )
    sampled_text = F.when(F.col("drawn"), F.col("plain_text"))
    return (
        TermMatcher(lexicon)
        .flag(flagged, "year", "drawn", text=sampled_text)
        .groupBy("year")
        .agg(
            F.count("*").alias("n_articles"),
            F.count_if("drawn").alias("n_sampled"),
            F.try_divide(F.count_if("on_topic"), F.count_if("drawn")).alias("share"),
        )
    )
