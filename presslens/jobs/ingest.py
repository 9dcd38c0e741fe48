"""Ingest shards from a source directory into the corpus.

A source shard is a Parquet file or directory with a name like ``2016_0000.parquet``. The corpus is
partitioned by year and shard, and ingestion overwrites whole partitions. This makes it idempotent:
a run can be repeated, resumed at any shard or limited to a subset without duplicating rows or
affecting other shards. Every column keeps its source type, even if it isn't in the declared schema.
"""

import logging
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presslens.defaults import STUDY_YEARS
from presslens.operators.articles import filter_not_null
from presslens.operators.grouping import count_by
from presslens.operators.manifests import full_manifest, sample_manifest, select_entries
from presslens.sources import files, schemas
from presslens.sources.corpus import (
    BY_YEAR_AND_SHARD,
    read_footer_schema,
    group_by_schema,
    read_articles,
    write_corpus,
    list_year_partitions,
)
from presslens.sources.listings import read_listings
from presslens.sources.tables import literal_table, save_table
from presslens.sources.workspace import materialize

log = logging.getLogger(__name__)

# Commit shards in small concurrent batches, so an interruption loses only the in-flight batches.
SHARDS_PER_COMMIT = 8
CONCURRENT_COMMITS = 4

LOADED = "loaded"
MISSING = "not in the source"
NO_YEAR = "no year in its name"
UNLISTED = "not in the listing"

_WHOLE_SHARD = {"recursiveFileLookup": True}


@dataclass(frozen=True)
class IngestResult:
    """Ingestion result. ``outcomes`` has ``partition_year, shard, outcome`` per selected shard."""

    destination: str
    outcomes: DataFrame

    def problems(self) -> DataFrame:
        """Return the manifest entries and requested shards that were skipped, with the reason."""
        return self.outcomes.filter(F.col("outcome") != LOADED)

    def landed(self) -> DataFrame:
        """Return the stored row count per accepted entry as ``partition_year, shard, n_rows``."""
        accepted = self.outcomes.filter(F.col("outcome").isin(LOADED, MISSING)).drop(
            "outcome"
        )
        stored_counts = count_by(self._stored(), *BY_YEAR_AND_SHARD, into="n_rows")
        accepted_counts = accepted.join(
            stored_counts, list(BY_YEAR_AND_SHARD), "left"
        ).fillna(0, "n_rows")
        return accepted_counts.orderBy(*BY_YEAR_AND_SHARD)

    def inventory(self) -> DataFrame:
        """Return ``n_rows``, ``n_bylines`` and a ``reloaded`` flag for each stored ``shard``."""
        loaded = self.outcomes.filter(F.col("outcome") == LOADED)
        return (
            self._stored()
            .groupBy("shard")
            .agg(F.count("*").alias("n_rows"), F.count("author").alias("n_bylines"))
            .join(
                loaded.select("shard", F.lit(True).alias("reloaded")).distinct(),
                "shard",
                "left",
            )
            .fillna(False, "reloaded")
        )

    def _stored(self) -> DataFrame:
        return read_articles(self.outcomes.sparkSession, self.destination)


@dataclass(frozen=True)
class Pace:
    """Batch size and concurrency settings for shard commits."""

    shards_per_commit: int = SHARDS_PER_COMMIT
    concurrent_commits: int = CONCURRENT_COMMITS


def ingest_full_corpus(
    spark: SparkSession,
    listing: str,
    source: str,
    destination: str,
    start: str | None = None,
    pace: Pace = Pace(),
) -> IngestResult:
    """Ingest the shards in the full listing, optionally resuming from the entry ``start``.

    An entry's last path segment is its file name, and its year prefix is its target partition.
    """
    entries = select_entries(full_manifest(read_listings(spark, listing)), start=start)
    return ingest_shards(entries, source, destination, pace)


def ingest_sample_corpus(
    spark: SparkSession,
    listing: str,
    source: str,
    destination: str,
    years: Collection[int] = STUDY_YEARS,
    pace: Pace = Pace(),
) -> IngestResult:
    """Ingest the shards in each year's sample listing into that year's partition."""
    entries = sample_manifest(read_listings(spark, listing), years)
    entries_with_pos = entries.withColumn("pos", F.col("partition_year"))
    return ingest_shards(entries_with_pos, source, destination, pace)


def reload_shards(
    spark: SparkSession,
    listing: str,
    source: str,
    destination: str,
    start: str | None = None,
    only: DataFrame | None = None,
    pace: Pace = Pace(),
) -> IngestResult:
    """Reload the listed shards, either from ``start`` onward or restricted to ``only``.

    ``only`` is a table of ``file_name`` values and overrides ``start``. A shard's name must match a
    manifest entry exactly. The shard is overwritten in its existing year partition, and duplicates
    in other years are truncated. A new shard is partitioned by the year in its name, falling back
    to the earliest year in its rows.
    """
    entries = select_entries(full_manifest(read_listings(spark, listing)), only, start)
    if only is not None:
        requested_paths = (
            filter_not_null(only, "file_name")
            .select(F.col("file_name").alias("path"))
            .distinct()
        )
        entries = requested_paths.join(entries, "path", "left")
    files.make_folder(spark, destination)
    stored_shards = _list_stored_shards(spark, destination)
    source_shards = set(files.list_names(spark, source))

    plan_rows = {}
    for name, pos, year in (
        entries.groupBy("path").min("pos", "partition_year").toLocalIterator()
    ):
        if name in stored_shards and year not in stored_shards[name]:
            year = min(stored_shards[name])
        elif year is None and pos is not None and name in source_shards:
            year = _infer_partition_year(spark, source, name)
        plan_rows[name] = (pos, name, year)
    plan = literal_table(
        spark, plan_rows.values(), "pos int, file_name string, partition_year int"
    )
    result = ingest_shards(plan, source, destination, pace)

    for pos, name, year in (
        plan_rows[name]
        for name in plan_rows.keys() & stored_shards.keys() & source_shards
    ):
        for other_year in (
            stored_shards[name].keys() - {year} if pos is not None else ()
        ):
            save_table(
                literal_table(spark, [], "article_id long"),
                stored_shards[name][other_year],
            )
    return result


def ingest_shards(
    entries: DataFrame, source: str, destination: str, pace: Pace = Pace()
) -> IngestResult:
    """Ingest ``pos, file_name, partition_year`` entries, skipping missing or invalid ones."""
    spark = entries.sparkSession
    source_rows = [(name, True) for name in files.list_names(spark, source)]
    source_shards = literal_table(spark, source_rows, "shard string, found boolean")
    outcome = (
        F.when(F.col("pos").isNull(), UNLISTED)
        .when(F.col("partition_year").isNull(), NO_YEAR)
        .when(F.col("found"), LOADED)
        .otherwise(MISSING)
    )
    plan = materialize(
        entries.groupBy("partition_year", F.col("file_name").alias("shard"))
        .agg(F.min("pos").alias("pos"))
        .join(source_shards, "shard", "left")
        .select("pos", "partition_year", "shard", outcome.alias("outcome")),
        "ingest-plan",
    )
    files.make_folder(spark, destination)
    batches = list(batched(_iter_loadable_shards(plan), pace.shards_per_commit))
    with ThreadPoolExecutor(pace.concurrent_commits) as pool:
        for batch, _ in zip(
            batches,
            pool.map(partial(_commit_shards, spark, source, destination), batches),
        ):
            log.info("stored all shards up to %s", batch[-1][1])
    return IngestResult(destination, plan.drop("pos"))


def _iter_loadable_shards(plan: DataFrame) -> Iterator[tuple[int, str]]:
    """Yield ``(year, name)`` for each loadable shard in manifest order, logging skipped shards."""
    for entry in plan.orderBy("pos", "shard").toLocalIterator():
        if entry.outcome == LOADED:
            yield entry.partition_year, entry.shard
        else:
            log.warning("skipping %s: %s", entry.shard, entry.outcome)


def _commit_shards(
    spark: SparkSession, source: str, destination: str, group: Sequence[tuple[int, str]]
) -> None:
    """Write a batch of shards to their year partitions, in one scan unless schemas conflict."""

    def read_merged_schema(names: Sequence[str]) -> StructType:
        return read_footer_schema(
            spark, files.escape_paths(source, names), **_WHOLE_SHARD
        )

    year_exprs = [F.when(F.col("shard") == name, year) for year, name in group]
    partition_year = F.explode(F.array_compact(F.array(year_exprs)))
    for names, source_schema in group_by_schema(
        sorted({name for _, name in group}), read_merged_schema
    ):
        fields_by_name = {
            field.name.lower(): field for field in [*schemas.ARTICLES, *source_schema]
        }
        articles = (
            spark.read.schema(StructType(list(fields_by_name.values())))
            .parquet(*files.escape_paths(source, names), **_WHOLE_SHARD)
            .withColumn("shard", files.input_entry_name(spark, source))
            .withColumn("partition_year", partition_year)
        )
        write_corpus(articles, destination)


def _list_stored_shards(spark: SparkSession, corpus: str) -> dict[str, dict[int, str]]:
    """Return ``{shard: {year: path}}`` for stored shards, using one directory listing per year."""
    stored_shards: dict[str, dict[int, str]] = {}
    for year_dir, year in list_year_partitions(spark, corpus).items():
        for name in files.list_names(spark, files.join(corpus, year_dir)):
            if name.startswith("shard="):
                shard = unquote(name.removeprefix("shard="))
                stored_shards.setdefault(shard, {})[year] = files.join(
                    corpus, year_dir, name
                )
    return stored_shards


def _infer_partition_year(spark: SparkSession, source: str, name: str) -> int | None:
    paths = files.escape_paths(source, [name])
    articles = spark.read.schema(schemas.ARTICLES).parquet(*paths, **_WHOLE_SHARD)
    return articles.agg(
        F.coalesce(F.min("partition_year"), F.min(F.year("crawled_at")))
    ).first()[0]
