"""Grouped count, mode and top-k helpers. Each reduces its input before the shuffle."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslens.sources.corpus import union_all


def count_by(df: DataFrame, *keys: Column | str, into: str = "n") -> DataFrame:
    """Count rows grouped by ``keys``."""
    return df.groupBy(*keys).agg(F.count("*").alias(into))


def merge_counts(partial_counts: Iterable[DataFrame], *keys: str) -> DataFrame:
    """Merge partial counts by grouping on ``keys`` and summing every other column."""
    combined = union_all(partial_counts)
    sums = [
        F.sum(column).alias(column) for column in combined.columns if column not in keys
    ]
    return combined.groupBy(*keys).agg(*sums)


def weighted_mode(value_col: str, count_col: str = "n") -> Column:
    """Aggregate to the value with the highest count, breaking ties by lowest value, nulls last."""
    sort_key = F.struct(
        -F.col(count_col), F.col(value_col).isNull(), F.col(value_col).alias("value")
    )
    return F.min(sort_key)["value"]


def mode_per_group(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent value per group, counting null as a value."""
    return (
        count_by(df, *keys, value_col)
        .groupBy(*keys)
        .agg(weighted_mode(value_col).alias(value_col))
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``, pruning rows before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so Spark does not coalesce small, compute-heavy data."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def apply_cogrouped(
    df: DataFrame,
    other: DataFrame,
    kernel: Callable[..., pa.Table],
    schema: str,
    *args: object
) -> DataFrame:
    """Cogroup two DataFrames by ``block`` and run ``kernel(left, right, *args)`` on each group.

    The kernel receives two Arrow tables without the ``block`` column, and either may be empty.
    Each block must fit in a task's memory.
    """

    def apply_kernel(left: pa.Table, right: pa.Table) -> pa.Table:
        return kernel(left.drop_columns("block"), right.drop_columns("block"), *args)

    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    grouped = other.toDF(*other.columns).groupBy("block")
    return (
        df.toDF(*df.columns)
        .groupBy("block")
        .cogroup(grouped)
        .applyInArrow(apply_kernel, schema)
    )


def explode_non_null(
    df: DataFrame, array: Column | str, into: str, *keep_cols: Column | str
) -> DataFrame:
    """Explode an array into one row per non-null element.

    A plain ``explode`` makes the optimizer add a size filter, which evaluates the array twice.
    """
    return df.select(*keep_cols, F.explode_outer(array).alias(into)).filter(
        F.col(into).isNotNull()
    )
