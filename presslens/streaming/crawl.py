"""Streaming jobs for crawl ingestion, new URL counts, sessionization and late data routing."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presslens.functions.dates import hours_between
from presslens.operators.articles import filter_not_null, deduplicate_by_article_id
from presslens.operators.joins import lookup
from presslens.sources import files, schemas
from presslens.sources.corpus import union_all, write_corpus
from presslens.sources.snapshots import BucketedTable
from presslens.sources.workspace import materialize
from presslens.streaming.base import ShardStream

WEEK_HOURS = 168

_NUM_ID_RANGES = 32


class BatchLog:
    """An append-only table with one set of ``batch=<n>`` partitions per micro-batch.

    A replayed batch overwrites its own partitions, so appends are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        *partition_cols: str,
    ):
        self._spark = spark
        self._root = root
        self._schema = (
            f"{schema if isinstance(schema, str) else schema.toDDL()}, batch long"
        )
        self._layout = (*partition_cols, "batch")
        files.make_folder(spark, root)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of a batch to its partitions."""
        write_corpus(
            rows.withColumn("batch", F.lit(batch_id)), self._root, self._layout
        )

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch`` partition column."""
        return self._spark.read.schema(self._schema).parquet(self._root)

    def before(self, batch_id: int) -> DataFrame:
        """Read earlier batches, excluding output from any failed attempt at ``batch_id``."""
        return self.read().filter(F.col("batch") < batch_id)

    def of(self, batch_id: int) -> DataFrame:
        """Read the rows of a single batch."""
        return self.read().filter(F.col("batch") == batch_id)


class IngestShards(ShardStream):
    """Appends deduplicated crawl records to ``<store>/corpus``, partitioned by year.

    Records are deduplicated against the corpus itself, so no state accumulates in executor memory.
    """

    def __init__(self, spark: SparkSession, inbox: str, store: str):
        super().__init__(spark, inbox, store)
        self._corpus = BatchLog(
            spark, self.path("corpus"), schemas.ARTICLES, "partition_year"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._corpus.append(
            _filter_new_records(batch, self._corpus.before(batch_id)), batch_id
        )

    def result(self) -> DataFrame:
        return (
            self._corpus.read()
            .groupBy("partition_year", "shard")
            .agg(
                F.count("*").alias("n_rows"),
                F.sum(F.length("plain_text")).alias("n_chars"),
            )
            .fillna(0, "n_chars")
        )


class NewUrls(ShardStream):
    """Counts records per crawl day, split into first crawls of a URL and recrawls.

    Seen records are tracked in a narrow table bucketed by URL, so a batch reads and writes only the
    buckets for its own URLs. When an earlier crawl arrives late, the counts for the URL's previous
    first-seen day are corrected.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, store: str, n_buckets: int = 16
    ):
        super().__init__(spark, inbox, store)
        seen_schema = "url string, article_id long, day date"
        self._seen = BucketedTable(
            spark, self.path("seen"), seen_schema, "url", _distinct, n_buckets
        )
        self._days = self.table("report", "day date, n_new long, n_recrawls long")

    def transform(self, articles: DataFrame) -> DataFrame:
        day = F.col("crawled_at").cast("date").alias("day")
        return filter_not_null(articles, "url", "crawled_at").select(
            "url", "article_id", day
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Commit the report first: its deltas must be computed before the batch is marked as seen.
        if not self._days.holds(batch_id):
            self._days.publish(self._days.plus(self._changes(batch), "day"), batch_id)
        if self._seen.progress() != batch_id:
            self._seen.merge(batch, batch_id)

    def result(self) -> DataFrame:
        return self._days.read()

    def _changes(self, batch: DataFrame) -> DataFrame:
        """Return deltas that retract the old counts for the batch's URLs and add updated ones."""
        seen_records = materialize(
            self._seen.rows_for(batch.select("url").distinct()), "known-urls"
        )

        def build_count_deltas(records: DataFrame, sign: int) -> list[DataFrame]:
            first_crawls = records.groupBy("url").agg(F.min("day").alias("day"))
            return [
                first_crawls.select("day", F.lit(sign), F.lit(-sign)),
                records.select("day", F.lit(0), F.lit(sign)),
            ]

        deltas = build_count_deltas(seen_records, -1) + build_count_deltas(
            seen_records.unionByName(batch).distinct(), 1
        )
        return union_all(delta.toDF("day", "n_new", "n_recrawls") for delta in deltas)


class PublisherSessions(ShardStream):
    """Sessionizes each publisher's crawls, splitting on gaps longer than ``gap_hours``.

    Rows are pre-aggregated to one span per publisher and tumbling window of ``gap_hours``, within
    which no gap can exceed the limit, so even a high-volume publisher has few rows to sort.
    Sessions are bucketed by publisher and merged with adjacent ones on compaction or read, so a
    late row may merge two sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        store: str,
        gap_hours: int = WEEK_HOURS,
        n_buckets: int = 16,
    ):
        super().__init__(spark, inbox, store)
        self._gap_hours = gap_hours
        self._sessions = BucketedTable(
            spark,
            self.path("sessions"),
            "publisher string, first_crawl timestamp_ntz, last_crawl timestamp_ntz, "
            "n_articles long",
            "publisher",
            self._join_near_spans,
            n_buckets,
        )

    def transform(self, articles: DataFrame) -> DataFrame:
        return filter_not_null(articles, "publisher", "crawled_at").select(
            "publisher", "crawled_at"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._sessions.progress() == batch_id:
            return
        crawled_at = F.col("crawled_at")
        window_id = F.floor(
            hours_between(F.lit("1970-01-01"), crawled_at) / self._gap_hours
        )
        crawls = batch.select("publisher", crawled_at, crawled_at, F.lit(1), window_id)
        spans = _merge_spans(
            crawls.toDF("publisher", "first_crawl", "last_crawl", "n_articles", "part")
        )
        self._sessions.merge(spans, batch_id)

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _join_near_spans(self, spans: DataFrame) -> DataFrame:
        window = Window.partitionBy("publisher").orderBy("first_crawl", "last_crawl")
        prev_max_crawl = F.max("last_crawl").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = (
            hours_between(prev_max_crawl, F.col("first_crawl")) > self._gap_hours
        )
        flagged_spans = spans.withColumn("after_gap", is_new_session)
        return _merge_spans(
            flagged_spans.withColumn("part", F.count_if("after_gap").over(window))
        )


class LateArticles(ShardStream):
    """Routes rows to ``articles/route=live``, or ``route=backfill`` if late or missing a timestamp.

    A row is late if it was crawled more than ``late_hours`` before the latest crawl in any earlier
    shard. Shards must arrive in name order; batch boundaries do not affect the result.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, store: str, late_hours: int = WEEK_HOURS
    ):
        super().__init__(spark, inbox, store)
        self._late_hours = late_hours
        routed_schema = f"{schemas.ARTICLES.toDDL()}, route string"
        self._articles = BatchLog(spark, self.path("articles"), routed_schema, "route")
        self._shards = BatchLog(
            spark, self.path("shards"), "shard string, latest timestamp_ntz"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        latest_crawls = batch.groupBy("shard").agg(F.max("crawled_at").alias("latest"))
        self._shards.append(latest_crawls, batch_id)
        crawled_at = F.col("crawled_at")
        is_backfill = crawled_at.isNull() | (
            hours_between(crawled_at, F.col("mark")) > self._late_hours
        )
        routed_articles = (
            lookup(batch, self._marks(batch_id), "shard")
            .withColumn("route", F.when(is_backfill, "backfill").otherwise("live"))
            .select(*batch.columns, "route")
        )
        self._articles.append(routed_articles, batch_id)

    def result(self) -> DataFrame:
        is_live = F.col("route") == "live"
        has_timestamp = F.col("crawled_at").isNotNull()
        return (
            self._articles.read()
            .groupBy("shard")
            .agg(
                F.count_if(is_live).alias("n_on_time"),
                F.count_if(~is_live & has_timestamp).alias("n_late"),
                F.count_if(~has_timestamp).alias("n_unstamped"),
            )
        )

    def _marks(self, batch_id: int) -> DataFrame:
        """Return the high-water mark (latest crawl in earlier shards) for each shard in a batch."""
        batch_shards = self._shards.of(batch_id)
        first_shard = batch_shards.select(F.min("shard")).scalar()
        prior_shards = self._shards.before(batch_id)
        # A multi-file shard may have started in an earlier batch.
        first_shard_mark = (
            prior_shards.filter(F.col("shard") < first_shard)
            .select(F.max("latest"))
            .scalar()
        )
        prior_mark = F.when(F.col("shard") == first_shard, first_shard_mark).otherwise(
            prior_shards.select(F.max("latest")).scalar()
        )
        # The running maximum is computed over one row per shard in the batch, not per article.
        window = Window.partitionBy("batch").orderBy("shard")
        batch_mark = F.max("latest").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return batch_shards.select(
            "shard", F.greatest(prior_mark, batch_mark).alias("mark")
        )


def _filter_new_records(batch: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Deduplicate a batch by ``article_id`` and drop records that are already stored.

    The scan of stored IDs is restricted to a few ranges covering the batch. IDs are assigned in
    crawl order, so Parquet min/max statistics let Spark skip nearly all of the corpus.
    """
    article_id = F.col("article_id")
    min_id, max_id = batch.agg(F.min(article_id), F.max(article_id)).first()
    shift = 0 if min_id is None else ((max_id - min_id) // _NUM_ID_RANGES).bit_length()
    id_ranges = (
        batch.groupBy(F.shiftright(article_id, shift))
        .agg(F.min(article_id), F.max(article_id))
        .collect()
    )
    in_range = reduce(
        or_, (article_id.between(low, high) for _, low, high in id_ranges), F.lit(False)
    )
    existing_ids = (
        stored_df.filter(in_range)
        .select(article_id)
        .join(batch.select(article_id).distinct(), "article_id", "left_semi")
    )
    return lookup(
        deduplicate_by_article_id(batch),
        materialize(existing_ids, "known"),
        "article_id",
        how="left_anti",
    )


def _distinct(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans into one per publisher and ``part``."""
    return (
        spans.groupBy("publisher", "part")
        .agg(
            F.min("first_crawl").alias("first_crawl"),
            F.max("last_crawl").alias("last_crawl"),
            F.sum("n_articles").alias("n_articles"),
        )
        .drop("part")
    )
