"""Lookup joins that handle large lookup tables and heavily skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.operators.grouping import count_by, get_shuffle_partitions
from presslens.sources.workspace import materialize

# Tables up to this size, such as the country map, are broadcast regardless of the session threshold.
TINY_TABLE_BYTES = 4096

# Hot keys are split into salt buckets targeting a quarter of the average partition's row count,
# with this as the minimum target.
MIN_ROWS_PER_PIECE = 1000
_PIECES_PER_TASK = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size of a table is within the session's ``autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= max(threshold, TINY_TABLE_BYTES)


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    *on: str,
    how: str = "inner",
    costly: bool = False
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per join key.

    The lookup table is broadcast if it is small enough. Otherwise, a shuffle join is used with hot
    keys salted across tasks. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    Detecting hot keys takes an extra pass over ``rows``; set ``costly`` to materialize them first
    if they are expensive to recompute.
    """
    if not fits_broadcast(lookup_df) and not _is_file_scan(lookup_df):
        # Spark estimates an aggregate to be as large as its input; materialize for the real size.
        lookup_df = materialize(lookup_df, "lookup")
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(on), how)
    return SaltedJoin(materialize(rows, "rows") if costly else rows, *on).join(
        lookup_df, how
    )


class SaltedJoin:
    """A shuffle join that salts hot keys to mitigate data skew.

    One pass over the join keys detects the hot keys. Their rows are distributed across as many
    salts as needed, and only the lookup rows for those keys are replicated, once per salt.
    """

    def __init__(self, rows: DataFrame, *on: str):
        self._rows = rows
        self._on = list(on)
        self._hot = _find_hot_keys(rows, *on)

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Return the same rows as ``rows.join(lookup_df, on, how)``, salting any hot keys."""
        if self._hot is None:
            return self._rows.join(lookup_df, self._on, how)
        # Salting by input partition ID also splits duplicate rows and is stable across task retries.
        salted = self._with_salt_count(self._rows).withColumn(
            "salt", F.spark_partition_id() % F.col("n_salts")
        )
        replicated = self._with_salt_count(lookup_df).withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
        )
        joined = salted.drop("n_salts").join(
            replicated.drop("n_salts"), [*self._on, "salt"], how
        )
        return joined.drop("salt")

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        # Struct equality is null-safe, so skewed null keys are salted like any other hot key.
        joined = df.join(
            F.broadcast(self._hot), F.struct(*self._on) == F.col("hot_key"), "left"
        )
        return joined.drop("hot_key").fillna(1, "n_salts")


def _is_file_scan(df: DataFrame) -> bool:
    """Return whether the plan only projects a file scan, so its size estimate is reliable."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and len(df.columns) == plan.output().size()
    )


def _find_hot_keys(rows: DataFrame, *on: str) -> DataFrame | None:
    """Return ``hot_key, n_salts`` for keys needing multiple salts, or ``None`` if there are none.

    Bucket size scales with the row count, so there are at most four hot keys per shuffle partition.
    """
    counts = count_by(rows, *on, into="n_rows")
    total_rows = counts.agg(F.sum("n_rows")).scalar()
    bucket_size = F.ceil(total_rows / (_PIECES_PER_TASK * get_shuffle_partitions(rows)))
    n_salts = F.ceil(
        F.col("n_rows") / F.greatest(bucket_size, F.lit(MIN_ROWS_PER_PIECE))
    )
    salt_counts = counts.select(
        F.struct(*on).alias("hot_key"), n_salts.cast("int").alias("n_salts")
    )
    hot_keys = salt_counts.filter(F.col("n_salts") > 1).toArrow()
    return (
        rows.sparkSession.createDataFrame(hot_keys, salt_counts.schema)
        if len(hot_keys)
        else None
    )
