"""Input tables of a training corpus, and DataFrame helpers shared by operators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslens.operators.grouping import get_shuffle_partitions
from presslens.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def merge_small_partitions(df: DataFrame, min_bytes: int) -> DataFrame:
    """Coalesce partitions to an estimated ``min_bytes`` each, without a shuffle."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df.coalesce(min(max(math.ceil(estimated_bytes / min_bytes), 1), 2**31 - 1))


def join_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` values."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def with_exclusive_cumsum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``value`` over a group's preceding rows, in a fixed pseudo-random order.

    Rows are bucketed by a hash of ``order_cols``. Cumulative sums run within each bucket and over
    the bucket totals, so no task processes a whole group. ``df`` is read twice.
    """
    bucketed = df.withColumn(
        "lot", F.pmod(F.xxhash64(*order_cols), 8 * get_shuffle_partitions(df))
    )
    bucket_totals = bucketed.groupBy(*group_cols, "lot").agg(
        F.sum(value).alias("total")
    )
    prior_buckets_sum = F.sum("total").over(
        cumulative_window(group_cols, ["lot"])
    ) - F.col("total")
    bucket_offsets = bucket_totals.select(
        *group_cols, "lot", prior_buckets_sum.alias("base")
    )
    prior_rows_sum = (
        F.sum(value).over(cumulative_window([*group_cols, "lot"], order_cols)) - value
    )
    with_cumsum = bucketed.join(bucket_offsets, [*group_cols, "lot"]).withColumn(
        output_col, F.col("base") + prior_rows_sum
    )
    return with_cumsum.drop("lot", "base")


def cumulative_window(group_cols: Sequence[str], order_cols: Sequence[str]):
    """Return a window spec from a group's first row to the current row."""
    window = Window.partitionBy(*group_cols or [F.lit(0)]).orderBy(*order_cols)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
