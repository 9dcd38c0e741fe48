"""Tests for streaming jobs with incrementally arriving shards and mid-batch failure recovery."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from presslens.sources import files
from presslens.sources.corpus import read_articles
from presslens.sources.tables import country_table
from presslens.streaming import crawl, reports
from presslens.streaming.base import ShardStream
from tests.support import (
    SimulatedFailure,
    get_file_mtimes,
    make_dataframe,
    collect_sorted_rows,
    stopping_at,
    unreadable,
    write_articles,
)

MONDAY = datetime(2020, 3, 2)
WEEK = timedelta(hours=168)
MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def follow(spark, tmp_path) -> Callable[..., ShardStream]:
    """Stream two shards, fail between the second write and its checkpoint commit, then restart."""

    def run(
        job_type: type, first_batch: list[dict], second_batch: list[dict], *args
    ) -> ShardStream:
        class FailingJob(job_type):
            def write_batch(self, batch, batch_id):
                super().write_batch(batch, batch_id)
                raise SimulatedFailure("stopped by the test")

        job_args = (spark, str(tmp_path / "inbox"), str(tmp_path / "store"), *args)
        write_articles(
            tmp_path / "inbox" / "a.parquet",
            [{"shard": "a"} | row for row in first_batch],
        )
        job_type(*job_args).catch_up()
        write_articles(
            tmp_path / "inbox" / "b.parquet",
            [{"shard": "b"} | row for row in second_batch],
        )
        write_articles(tmp_path / "inbox" / "c.parquet.part", first_batch)
        with pytest.raises(Exception, match="stopped by the test"):
            FailingJob(*job_args).catch_up()
        job = job_type(*job_args)
        job.catch_up()
        return job

    return run


def test_ingest_deduplicates_within_and_across_batches(spark, follow):
    row1 = {"article_id": 1, "shard": "a", "plain_text": "🌍!"}
    row2 = {"article_id": 2}
    job = follow(crawl.IngestShards, [row1, row1], [row1, row2, row2])
    assert collect_sorted_rows(job.result()) == [(2020, "a", 1, 2), (2020, "b", 1, 0)]
    corpus_df = read_articles(spark, job.path("corpus"))
    assert collect_sorted_rows(corpus_df.select("article_id", "plain_text")) == [
        (1, "🌍!"),
        (2, None),
    ]


def test_monthly_counts_include_duplicates_and_nulls(spark, follow):
    march_row = {"published_date": "2020-03-05", "language": "en"}
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    job = follow(reports.MonthlyLanguageCounts, [march_row, {}], [march_row, march_row])
    assert collect_sorted_rows(job.result()) == [(None, None, 1), (3, "en", 3)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions


def test_late_articles_update_top_countries(spark, follow):
    def make_crawls(*hosts):
        return [{"publisher": host, "crawled_at": MONDAY} for host in hosts]

    first_batch = make_crawls("a.de", "a.de", "a.fr")
    second_batch = make_crawls("a.fr", "a.fr", "a.com", None)
    job = follow(
        reports.TopCountries, first_batch, second_batch, country_table(spark), 1
    )
    assert collect_sorted_rows(job.result()) == [(date(2020, 3, 1), 1, "France", 3)]


def test_late_article_updates_its_sliding_windows(spark, follow):
    first_batch = [
        {"language": "en", "crawled_at": MONDAY, "plain_text": "Sea"},
        {"language": "en"},
    ]
    second_batch = [
        {"language": code, "crawled_at": MONDAY - MICROSECOND} for code in ("en", "de")
    ]
    lexicon_df = make_dataframe(spark, "lexicon", [("EN", "sea")])
    job = follow(reports.WeeklyTopicShare, first_batch, second_batch, lexicon_df, 2)
    assert collect_sorted_rows(job.result()) == [
        (date(2020, 2, 17), "en", 1, 0, 0.0),
        (date(2020, 2, 24), "en", 2, 1, 0.5),
        (date(2020, 3, 2), "en", 1, 1, 1.0),
    ]


def test_gender_ratios_are_upserted(spark, follow):
    def make_bylines(host, *authors):
        return [{"publisher": host, "author": author} for author in authors]

    names_df = make_dataframe(
        spark,
        "names_by_country",
        [("a", "DE", "F"), ("b", "DE", "M"), ("k", "DE", "?")],
    )
    first_batch = make_bylines("a.de", "B", "A") + make_bylines("a.it", "K")
    second_batch = make_bylines("a.de", "A", "A") + make_bylines("a.fr", "B")
    job = follow(
        reports.GenderRatio, first_batch, second_batch, names_df, country_table(spark)
    )
    assert collect_sorted_rows(job.result()) == [
        ("France", 2020, 1, 0, None),
        ("Germany", 2020, 1, 3, 0.33),
    ]


def test_late_arriving_earlier_crawl_becomes_first_seen(follow):
    seen_crawl = {"article_id": 1, "shard": "a", "url": "u", "crawled_at": MONDAY}
    earlier_crawl = {
        "article_id": 2,
        "url": "u",
        "crawled_at": MONDAY - MICROSECOND,
        "partition_year": 2021,
    }
    job = follow(
        crawl.NewUrls,
        [seen_crawl, seen_crawl],
        [seen_crawl, earlier_crawl, {"article_id": 3, "url": "v"}],
    )
    assert collect_sorted_rows(job.result()) == [
        (date(2020, 3, 1), 1, 0),
        (date(2020, 3, 2), 0, 1),
    ]


def test_failure_between_log_and_report_writes_loses_no_data(spark, tmp_path):
    write_articles(
        tmp_path / "inbox" / "a.parquet", [{"url": "u", "crawled_at": MONDAY}] * 2
    )
    job = crawl.NewUrls(spark, str(tmp_path / "inbox"), str(tmp_path / "store"))
    with stopping_at(files, "write_marker", call=1):
        job.catch_up()
    job.catch_up()
    assert collect_sorted_rows(job.result()) == [(date(2020, 3, 2), 1, 1)]


def test_late_crawl_merges_sessions_at_exact_one_week_gap(follow):
    def make_crawls(*timestamps):
        return [{"publisher": "a.de", "crawled_at": ts} for ts in timestamps]

    new_session_start = MONDAY + 3 * WEEK + MICROSECOND
    first_batch = make_crawls(MONDAY, MONDAY, MONDAY + 2 * WEEK)
    second_batch = make_crawls(MONDAY + WEEK, new_session_start, None)
    assert collect_sorted_rows(
        follow(crawl.PublisherSessions, first_batch, second_batch).result()
    ) == [
        ("a.de", MONDAY, MONDAY + 2 * WEEK, 4),
        ("a.de", new_session_start, new_session_start, 1),
    ]


def test_lateness_is_evaluated_per_shard_within_and_across_batches(spark, follow):
    def make_crawls(shard, *timestamps):
        return [{"shard": shard, "crawled_at": ts} for ts in timestamps]

    first_batch = make_crawls("a", MONDAY, MONDAY - 9 * WEEK)
    second_batch = [
        *make_crawls("a", MONDAY - 9 * WEEK),
        *make_crawls(
            "b", MONDAY - WEEK, MONDAY - WEEK - MICROSECOND, None, MONDAY + 5 * WEEK
        ),
        *make_crawls("c", MONDAY),
    ]
    job = follow(crawl.LateArticles, first_batch, second_batch)
    assert collect_sorted_rows(job.result()) == [
        ("a", 3, 0, 0),
        ("b", 2, 1, 1),
        ("c", 0, 1, 0),
    ]
    assert spark.read.parquet(job.path("articles/route=backfill")).count() == 3


def test_missing_shard_and_year_are_derived_from_path(spark, tmp_path):
    job = crawl.IngestShards(spark, str(tmp_path / "inbox"), str(tmp_path / "store"))
    for path, n_rows in [
        ("2019_0001.parquet/part-0.parquet", 1),
        ("2021/late.parquet", 2),
    ]:
        write_articles(
            tmp_path / "inbox" / path, [{}] * n_rows, drop=["shard", "partition_year"]
        )
        job.catch_up()
    assert collect_sorted_rows(job.result()) == [
        (2019, "2019_0001.parquet", 1, 0),
        (2021, "late.parquet", 1, 0),
    ]


@pytest.mark.parametrize(
    ("job_type", "table", "key", "changed"),
    [
        (crawl.NewUrls, "seen", "url", ((MONDAY + WEEK).date(), 0, 1)),
        (
            crawl.PublisherSessions,
            "sessions",
            "publisher",
            ("7", MONDAY, MONDAY + WEEK, 2),
        ),
    ],
)
def test_single_row_batch_does_not_read_other_buckets(
    spark, tmp_path, job_type, table, key, changed
):
    inbox = tmp_path / "inbox"
    job = job_type(spark, str(inbox), str(tmp_path / "store"))
    write_articles(
        inbox / "a.parquet", [{key: f"{n}", "crawled_at": MONDAY} for n in range(99)]
    )
    job.catch_up()
    write_articles(
        inbox / "b.parquet",
        [{key: "7", "crawled_at": MONDAY + WEEK, "article_id": 500}],
    )
    table_files = get_file_mtimes(tmp_path / "store" / table)
    with unreadable(
        path for path in table_files if "7" not in pq.read_table(path)[key].to_pylist()
    ):
        job.catch_up()
    assert changed in collect_sorted_rows(job.result())
