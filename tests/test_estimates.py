"""Test samples, sketches and fitted statistics against exact or brute-force values."""

import math
import re
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from presslens.kernels import solvers
from presslens.operators import sampling
from presslens.plans import samples, shares
from presslens.sources.corpus import read_articles
from presslens.sources.tables import read_table
from tests import plain
from tests.support import (
    articles,
    assert_same_rows,
    collect_sorted_rows,
    read_table_rows,
)


def gradient(
    a: float, b: float, points: list[tuple[int, int, int]]
) -> tuple[float, float]:
    """Return the penalised log-likelihood gradient; by concavity it is 0 only at the maximum."""
    residuals = [
        (x, hits - trials / (1 + math.exp(-a - b * x))) for x, trials, hits in points
    ]
    return sum(r for _, r in residuals) - a, sum(x * r for x, r in residuals) - b


def test_trend_fits_converge_to_the_optimum(spark, data_dir):
    bylines = plain.gendered_bylines(data_dir)
    points = plain.group_by_key(
        (host, (year - 2020, 1, female)) for host, year, female in bylines
    )
    actual = shares.fit_female_trend(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (h, len(p)) for h, p in points.items()
    )
    for host, _, share, odds_ratio in actual:
        grad = gradient(
            math.log(share / (1 - share)), math.log(odds_ratio), points[host]
        )
        assert grad == pytest.approx((0, 0), abs=1e-8)


def test_solver_converges_on_large_counts_and_separable_data():
    series = [
        [(-4, 10**9, 0), (4, 10**9, 10**9)],
        [(-2020, 5, 5)],
        [(3, 10**9, 1), (4, 2, 2)],
    ]
    batch = pa.array(
        [[dict(zip(["x", "trials", "hits"], p)) for p in points] for points in series]
    )
    batch = batch.cast(
        pa.list_(pa.struct(dict.fromkeys(["x", "trials", "hits"], pa.int64())))
    )
    for a, b, points in zip(*solvers.fit_ridge_logistic(batch), series):
        assert gradient(a, b, points) == pytest.approx((0, 0), abs=1e-4)


def test_bootstrap_standard_error_approximates_publisher_resampling(spark, data_dir):
    by_year = plain.group_by_key(
        (year, (h, f)) for h, year, f in plain.gendered_bylines(data_dir)
    )
    actual = shares.bootstrap_female_share(spark, data_dir).collect()
    assert sorted(row.year for row in actual) == sorted(by_year)
    for year, n_publishers, share, std_error in actual:
        female, total = np.array(
            [(sum(f), len(f)) for f in plain.group_by_key(by_year[year]).values()]
        ).T
        indices = np.random.default_rng(0).integers(
            len(total), size=(20_000, len(total))
        )
        expected_error = (
            female[indices].sum(axis=1) / total[indices].sum(axis=1)
        ).std()
        assert (n_publishers, share) == (len(total), female.sum() / total.sum())
        assert std_error == (
            pytest.approx(expected_error, rel=0.15) if len(total) >= 30 else None
        )


def test_raking_matches_reference_iterative_proportional_fitting(spark, data_dir):
    listings = read_table_rows(data_dir, "shard_listings")
    bodies = " ".join(
        row["body"] or "" for row in listings if row["corpus"] == "sample"
    )
    rows = [
        (
            (row["publisher"], row["language"], row["partition_year"]),
            f'/{row["shard"]}"' in bodies,
        )
        for row in read_table_rows(data_dir, "articles")
    ]
    sample_counts = Counter(
        cell for cell, sampled in rows if sampled and None not in cell
    )
    sampled_levels = [set(values) for values in zip(*sample_counts)]
    population = [
        cell for cell, _ in rows if all(map(set.__contains__, sampled_levels, cell))
    ]
    weights = dict.fromkeys(sample_counts, 1.0)
    for margin in [0, 1, 2] * 10:
        targets, weighted_sums = Counter(cell[margin] for cell in population), Counter()
        for cell, weight in weights.items():
            weighted_sums[cell[margin]] += weight * sample_counts[cell]
        weights = {
            c: w * targets[c[margin]] / weighted_sums[c[margin]]
            for c, w in weights.items()
        }
    expected = [
        (*cell, sample_counts[cell], weight) for cell, weight in weights.items()
    ]
    assert_same_rows(samples.rake_sample_weights(spark, data_dir), expected)


def test_stratified_sample_fills_each_quota_with_complete_records(
    spark, data_dir, tmp_path
):
    records = {row["article_id"]: row for row in plain.read_distinct_articles(data_dir)}
    sizes = Counter(
        (row["partition_year"], row["language"]) for row in records.values()
    )
    sample = samples.draw_stratified_sample(spark, data_dir, str(tmp_path)).collect()
    assert Counter(row[1:3] for row in sample) == {
        key: -(-n // 20) for key, n in sizes.items()
    }
    expected_rows = {tuple(records[row.article_id].values()) for row in sample}
    assert_same_rows(read_articles(spark, str(tmp_path)), expected_rows)

    expected_per_shard = Counter()
    per_shard = Counter(row.shard for row in sample)
    for row in records.values():
        stratum_size = sizes[row["partition_year"], row["language"]]
        expected_per_shard[row["shard"]] += -(-stratum_size // 20) / stratum_size
    assert all(
        abs(per_shard[shard] - e) <= 4 * math.sqrt(e) + 1
        for shard, e in expected_per_shard.items()
    )


def test_stratified_sample_depends_on_seed_not_row_order_or_duplicates(
    spark, awkward_dir
):
    df = read_table(spark, awkward_dir, "articles")
    shuffled_df = df.union(df.filter("article_id > 300")).repartition(5, "author")

    def sample_ids(source_df, seed):
        return collect_sorted_rows(
            sampling.stratified_sample(source_df, 0.3, seed).select("article_id")
        )

    assert sample_ids(df, 1) == sample_ids(shuffled_df, 1) != sample_ids(df, 2)


def test_stratum_quota_avoids_floating_point_error(spark):
    df = articles(spark, [{}] * 100)
    assert sampling.stratified_sample(df, 0.07).count() == 7


def test_sampled_topic_share_is_within_sampling_error(spark, data_dir):
    lexicon = plain.terms(data_dir)
    rows = read_table_rows(data_dir, "articles")
    by_year = plain.group_by_key(
        (row["partition_year"], plain.on_topic(row, lexicon)) for row in rows
    )
    actual = samples.sampled_topic_share(spark, data_dir, fraction=0.25).collect()
    assert_same_rows(
        samples.sampled_topic_share(spark, data_dir, fraction=0.25), actual
    )
    assert sorted(row[:2] for row in actual) == sorted(
        (y, len(f)) for y, f in by_year.items()
    )
    for year, n_articles, n_sampled, share in actual:
        true_share = sum(by_year[year]) / n_articles
        assert abs(n_sampled - n_articles / 4) <= 4 * math.sqrt(n_articles * 3 / 16)
        assert abs(share - true_share) <= 4 * math.sqrt(
            true_share * (1 - true_share) / n_sampled
        )


def test_approx_distinct_counts_are_close_and_not_double_counted_across_years(
    spark, data_dir
):
    rows = read_table_rows(data_dir, "articles")
    groups = plain.group_by_key(
        ((row["language"], year), row)
        for row in rows
        for year in (row["partition_year"], None)
    )
    actual = samples.approx_distinct_sources(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in actual], [(*key, len(g)) for key, g in groups.items()]
    )
    for row in actual:
        for estimate, column in zip(row[3:], ["publisher", "author", "url"]):
            exact = len({member[column] for member in groups[row[:2]]} - {None})
            assert estimate == pytest.approx(exact, rel=0.03)


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    def lag_hours(row: dict) -> float | None:
        try:
            day = re.fullmatch(r"\d{4}-\d\d-\d\d", row["published_date"])[0]
            return (
                row["crawled_at"] - datetime.fromisoformat(day)
            ).total_seconds() / 3600
        except (TypeError, ValueError):
            return None

    rows = [
        row
        for row in read_table_rows(data_dir, "articles")
        if lag_hours(row) is not None
    ]
    groups = plain.group_by_key(
        ((row["partition_year"], row["language"]), lag_hours(row)) for row in rows
    )
    actual = samples.approx_crawl_lag(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in actual], [(*key, len(g)) for key, g in groups.items()]
    )
    for row in actual:
        for quantile, value in zip([0.5, 0.9, 0.99], row[3:]):
            deltas = np.array(groups[row[:2]]) - value
            assert np.abs(deltas).min() < 1e-10
            assert (
                (deltas < -1e-10).mean() - 0.001
                <= quantile
                <= (deltas < 1e-10).mean() + 0.001
            )


def test_duplicate_rows_are_sampled_independently(spark):
    duplicates_df = spark.range(2000).selectExpr(
        "id", "2020 AS partition_year", "'en' AS language", "'sea' AS plain_text"
    )
    lexicon_df = spark.sql("SELECT 'EN' AS language, 'sea' AS term")
    (row,) = sampling.sampled_topic_share(
        duplicates_df, lexicon_df, F.col("id")
    ).collect()
    assert 60 < row.n_sampled < 140 and row.share == 1.0
