"""Build shard manifests from file host listings, plan ingestion and reconcile stored shards."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslens.defaults import STUDY_YEARS
from presslens.functions.listings import (
    base_name,
    listed_paths,
    listed_urls,
    extract_quoted_path_suffixes,
    shard_year,
)
from presslens.operators.joins import lookup


def full_manifest(listings: DataFrame) -> DataFrame:
    """Build the full-corpus manifest in listing order: ``pos, path, file_name, partition_year``."""
    # Compute the running total before exploding, while there is still one row per listing.
    offset_window = Window.partitionBy("corpus").orderBy("listing_id")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        listings.withColumn("paths", listed_paths(F.col("body")))
        .withColumn("offset", F.sum(F.array_size("paths")).over(offset_window))
        .filter(F.col("corpus") == "full")
        .fillna(0, "offset")
        .select("offset", F.posexplode("paths").alias("nth", "path"))
        .select(
            (F.col("offset") + F.col("nth")).cast("int").alias("pos"),
            "path",
            base_name(F.col("path")).alias("file_name"),
            shard_year(F.col("path")).alias("partition_year"),
        )
    )


def sample_manifest(
    listings: DataFrame, years: Collection[int] = STUDY_YEARS
) -> DataFrame:
    """Return the sample's distinct ``partition_year, file_name``, using each listing's year."""
    return (
        listings.filter(
            (F.col("corpus") == "sample") & F.col("listed_year").isin(list(years))
        )
        .withColumn("url", F.explode(listed_urls(F.col("body"))))
        .select(
            F.col("listed_year").alias("partition_year"),
            base_name(F.col("url")).alias("file_name"),
        )
        .distinct()
    )


def with_sample_flag(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``in_sample``, which is true if the row's ``shard`` appears in any sample listing."""
    path_suffixes = F.explode(extract_quoted_path_suffixes(F.col("body"))).alias(
        "shard"
    )
    sample_shards = (
        listings.filter(F.col("corpus") == "sample").select(path_suffixes).distinct()
    )
    flagged = lookup(
        df, sample_shards.withColumn("in_sample", F.lit(True)), "shard", how="left"
    )
    return flagged.fillna(False, "in_sample")


def plan_ingest(
    manifest: DataFrame, allowlist: DataFrame | None = None, start: str | None = None
) -> DataFrame:
    """Flag the manifest entries selected by an allowlist and by a resume point.

    ``requested`` is true if the path matches a ``file_name`` in ``allowlist``. ``resumed`` is true
    from the first occurrence of the path ``start`` onward, ordered by position rather than name,
    or for every entry if ``start`` is omitted.
    """
    if allowlist is None:
        flagged = manifest.withColumn("requested", F.lit(False))
    else:
        requested = allowlist.select(
            F.col("file_name").alias("path"), F.lit(True).alias("requested")
        )
        flagged = manifest.join(requested.distinct(), "path", "left")
    resumed = F.lit(True)
    if start is not None:
        start_pos = manifest.filter(F.col("path") == start).select(F.min("pos"))
        resumed = F.col("pos") >= start_pos.scalar()
    plan = flagged.select(*manifest.columns, "requested", resumed.alias("resumed"))
    return plan.fillna(False, ["requested", "resumed"])


def select_entries(
    manifest: DataFrame, allowlist: DataFrame | None = None, start: str | None = None
) -> DataFrame:
    """Return the manifest entries to load. An allowlist overrides the resume point."""
    flag_col = "resumed" if allowlist is None else "requested"
    return (
        plan_ingest(manifest, allowlist, start)
        .filter(flag_col)
        .select(manifest.columns)
    )


def reconcile_shards(
    listings: DataFrame, stored: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Reconcile the manifest, the stored shards and their incoming copies, one row per shard.

    A listed shard needs reloading if it has no stored rows or its incoming copy differs. Only
    stored shards with an incoming copy are compared, using row hashes to avoid shuffling text.
    """
    manifest = full_manifest(listings).filter(F.col("partition_year").isNotNull())
    shards = (
        manifest.select(F.col("path").alias("shard"), F.lit(True).alias("listed"))
        .distinct()
        .join(
            stored.groupBy("shard").agg(F.count("*").alias("n_stored")), "shard", "full"
        )
        .join(_compare_copies(stored, incoming), "shard", "full")
        .fillna({"listed": False, "n_stored": 0, "n_offered": 0})
    )
    differs = F.greatest("n_missing", "n_withdrawn", "n_changed", F.lit(0)) > 0
    return shards.withColumn(
        "needs_reload", F.col("listed") & ((F.col("n_stored") == 0) | differs)
    )


def _compare_copies(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    values = F.array([F.col(column).cast("string") for column in incoming.columns])
    digest = F.unhex(F.sha2(F.to_json(values), 256)).alias("digest")
    existing = lookup(
        stored, incoming.select("shard").distinct(), "shard", how="left_semi"
    )
    is_new = F.col("is_new")
    article_digests = (
        existing.select("shard", "article_id", digest, F.lit(False).alias("is_new"))
        .unionByName(
            incoming.select("shard", "article_id", digest, F.lit(True).alias("is_new"))
        )
        .groupBy("shard", "article_id")
        .agg(
            F.count_if(is_new).alias("n_offered"),
            F.max(F.when(~is_new, F.col("digest"))).alias("old"),
            F.max(F.when(is_new, F.col("digest"))).alias("new"),
        )
    )
    return article_digests.groupBy("shard").agg(
        F.sum("n_offered").alias("n_offered"),
        F.count_if(F.col("old").isNull()).alias("n_missing"),
        F.count_if(F.col("new").isNull()).alias("n_withdrawn"),
        F.count_if(F.col("old") != F.col("new")).alias("n_changed"),
    )
