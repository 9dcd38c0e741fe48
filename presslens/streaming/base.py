"""Base classes for streaming jobs, covering the file source, checkpointing and triggers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from presslens.functions.listings import shard_year
from presslens.operators.grouping import merge_counts
from presslens.session import session_settings
from presslens.sources import files, schemas
from presslens.sources.corpus import PARQUET_GLOB
from presslens.sources.snapshots import SnapshotTable
from presslens.sources.workspace import temporary_tables

# Spark ignores files much older than the newest it has seen, and copied files may keep old mtimes.
_MAX_FILE_AGE = "36500d"


class ShardStream(ABC):
    """A streaming job that reads shards from ``inbox`` and writes its results to ``store``.

    Shards must land in the inbox atomically, e.g. by rename. Null ``shard`` and ``partition_year``
    values are derived from the shard's file name, with its directory as a fallback for the year.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, inbox: str, store: str):
        self.spark = spark
        self.inbox = inbox
        self.store = store

    def transform(self, articles: DataFrame) -> DataFrame:
        """Apply the streaming transformations between the source and :meth:`write_batch`."""
        return articles

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as Spark may replay it after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the report for all data processed so far."""

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if unset."""
        reader = self.spark.readStream.schema(schemas.ARTICLES).options(
            pathGlobFilter=PARQUET_GLOB,
            recursiveFileLookup=True,
            maxFileAge=_MAX_FILE_AGE,
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(self._with_origin(reader.parquet(self.inbox)))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(self._handle)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Process the shards that have arrived since the last run, then stop."""
        self.start(files_per_batch=files_per_batch).awaitTermination()

    def path(self, name: str) -> str:
        """Return the path of a subdirectory of the store."""
        return files.join(self.store, name)

    def table(self, name: str, schema: str) -> "BatchTable":
        """Return the named :class:`BatchTable` in the store."""
        return BatchTable(self.spark, self.path(name), schema)

    def _with_origin(self, articles: DataFrame) -> DataFrame:
        path = files.input_relative_path(self.spark, self.inbox)
        shard = F.coalesce(
            "shard", F.regexp_extract(path, r"([^/]*\.parquet)(?:/|$)", 1)
        )
        dir_year = F.regexp_extract(path, r"(?:^|[/=])([0-9]{4})/", 1).try_cast("int")
        year = F.coalesce("partition_year", shard_year(shard), dir_year)
        return articles.withColumns({"shard": shard, "partition_year": year})

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.spark):
            self.write_batch(batch, batch_id)


class CompleteModeStream(ShardStream):
    """A low-cardinality streaming aggregation that emits its full result after each batch."""

    output_mode = "complete"

    # Rows are partially aggregated before the shuffle, so a few state stores handle any input rate.
    state_partitions = 4

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        # The query copies the session config at startup, so it can be restored right afterwards.
        with session_settings(
            self.spark, {"spark.sql.shuffle.partitions": self.state_partitions}
        ):
            return super().start(interval, files_per_batch)


class BatchTable(SnapshotTable):
    """A snapshot table that tracks the last committed micro-batch ID as its progress."""

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        last_batch_id = self.progress()
        return last_batch_id is not None and last_batch_id >= batch_id

    def plus(self, counts: DataFrame, *keys: str) -> DataFrame:
        """Return the stored counts and a batch's ``counts`` summed by key, including new keys."""
        return merge_counts([counts, self.read().select(counts.columns)], *keys)
