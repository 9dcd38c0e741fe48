"""Test lookup joins and grouping helpers, with a focus on data skew."""

import pytest
from pyspark.sql import functions as F

from presslens.operators import joins
from presslens.operators.bylines import matched_authors
from presslens.operators.grouping import mode_per_group, count_by, merge_counts
from presslens.session import session_settings
from presslens.sources.tables import literal_table
from tests.support import (
    assert_same_rows,
    make_dataframe,
    physical_plan,
    collect_sorted_rows,
)

NO_COALESCE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame whose rows are split evenly between key 0, null keys and unique keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(3000, numPartitions=24).select(key.alias("key"))


@pytest.fixture
def table(spark):
    return literal_table(
        spark, [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "key long, v string"
    )


def largest_partition_fraction(df) -> float:
    sizes = [n for _, n in count_by(df, F.spark_partition_id()).collect()]
    return max(sizes) / sum(sizes)


def test_lookup_broadcasts_only_tables_within_size_threshold(spark, skewed, table):
    large_df = spark.range(100_000).select(F.xxhash64("id").alias("key"))
    overestimated_df = large_df.select((F.col("key") % 5).alias("key")).distinct()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        for lookup_df, is_broadcast in [
            (table, True),
            (overestimated_df, True),
            (large_df, False),
        ]:
            plan = physical_plan(joins.lookup(skewed, lookup_df, "key", how="left"))
            assert ("Broadcast" in plan) == is_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_regular_join(beyond_limits, skewed, table, how):
    result_df = joins.lookup(skewed, table, "key", how=how)
    assert "salt" in physical_plan(result_df)
    assert_same_rows(result_df, skewed.join(table, "key", how))


def test_salted_lookup_distributes_hot_and_null_keys(
    spark, beyond_limits, skewed, table
):
    with session_settings(spark, NO_COALESCE_CONF):
        assert largest_partition_fraction(skewed.join(table, "key", "left")) > 0.5
        assert (
            largest_partition_fraction(joins.lookup(skewed, table, "key", how="left"))
            < 0.15
        )


def test_matched_authors_sort_splits_hot_key_across_partitions(spark, tmp_path):
    duplicates_df = spark.range(2400, numPartitions=24).select(
        F.when(F.col("id") >= 0, 2020).alias("partition_year"),
        F.when(F.col("id") >= 0, "Anna Berg").alias("author"),
    )
    names_df = make_dataframe(spark, "names_by_language", [("anna", "sv", "F")])
    with session_settings(spark, NO_COALESCE_CONF):
        matched_authors(duplicates_df, names_df).write.parquet(
            str(tmp_path / "matched")
        )
    rows_per_file_df = count_by(
        spark.read.parquet(str(tmp_path / "matched")), "_metadata.file_name"
    )
    assert max(n for _, n in rows_per_file_df.collect()) <= 300


def test_mode_per_group_breaks_ties_by_value_with_nulls_last(spark):
    rows = [(1, "M"), (1, "F"), (2, None), (2, "M"), (3, None), (3, None), (3, "F")]
    result_df = mode_per_group(
        literal_table(spark, rows, "key int, value string"), ["key"], "value"
    )
    assert collect_sorted_rows(result_df) == [(1, "F"), (2, "M"), (3, None)]


def test_partial_counts_merge_by_column_name(spark):
    left_df = literal_table(spark, [("de", 1), (None, 2)], "language string, n long")
    right_df = literal_table(spark, [(3, None), (4, "fr")], "n long, language string")
    assert collect_sorted_rows(merge_counts([left_df, right_df], "language")) == [
        (None, 5),
        ("de", 1),
        ("fr", 4),
    ]
