"""Tests for the maintenance and side-input jobs: output, failure recovery and reruns."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from presslens.jobs import side_inputs, upkeep
from presslens.plans import glossaries
from presslens.plans import upkeep as planned
from presslens.sources import files
from presslens.sources.corpus import read_articles
from presslens.sources.csv_files import read_csv, read_lexicon, read_requests
from presslens.sources.schemas import SchemaError
from presslens.sources.snapshots import BucketedTable
from presslens.sources.tables import read_tables
from tests.support import (
    articles,
    assert_same_rows,
    get_file_mtimes,
    make_dataframe,
    collect_sorted_rows,
    stopping_at,
    unreadable,
)


def test_validation_writes_valid_rows_and_quarantines_invalid_with_all_errors(
    spark, tmp_path
):
    valid_row = {
        "published_date": "2020-03-06",
        "crawled_at": datetime(2020, 3, 5),
        "language": "en",
        "publisher": "a.de",
        "plain_text": " ",
    }
    articles_df = articles(
        spark,
        [valid_row, valid_row | {"published_date": "2020-03-07", "publisher": "de"}],
    )
    assert collect_sorted_rows(upkeep.validate_corpus(articles_df, str(tmp_path))) == [
        (2020, 2, 0, 1, 0, 1, 0, 1, 1)
    ]
    clean_df = read_articles(spark, f"{tmp_path}/status=clean")
    assert_same_rows(clean_df, articles_df.filter("article_id = 1"))
    quarantine_df = spark.read.parquet(f"{tmp_path}/status=quarantined")
    assert quarantine_df.select("faults").collect() == [
        (["future_date", "bad_publisher"],)
    ]


def test_validation_rejects_missing_columns_and_type_mismatches(spark, tmp_path):
    invalid_df = articles(spark, []).drop("language").withColumn("publisher", F.lit(1))
    with pytest.raises(
        SchemaError, match="publisher must be string but is int; language must"
    ):
        upkeep.validate_corpus(invalid_df, str(tmp_path))


def test_reconciliation_writes_reload_requests(spark, awkward_dir, tmp_path):
    shards_df = planned.reconcile_shards(spark, awkward_dir, str(tmp_path))
    shards_to_reload = shards_df.filter("needs_reload").select("shard").collect()
    assert shards_to_reload
    assert_same_rows(read_requests(spark, str(tmp_path)), shards_to_reload)


def test_interrupted_upsert_keeps_index_readable_and_resumes(spark, tmp_path):
    new_ts = datetime(2020, 1, 2)
    old_ts = datetime(2020, 1, 1)
    crawls = [(2018, "a", new_ts), (2018, "b", None)]
    crawls += [(2019, "a", old_ts), (2019, "b", old_ts), (2019, None, old_ts)]
    columns = ["partition_year", "url", "crawled_at"]
    articles_df = articles(spark, [dict(zip(columns, crawl)) for crawl in crawls])
    store_dir = str(tmp_path)

    def read_index_rows():
        index_df = upkeep.get_page_index(spark, store_dir).read()
        return collect_sorted_rows(index_df.select("url", "article_id", "first_year"))

    with stopping_at(files, "write_marker", call=2):
        upkeep.upsert_latest_articles(articles_df, store_dir)
    assert read_index_rows() == [("a", 1, 2018), ("b", 2, 2018)]
    initial_mtimes = get_file_mtimes(tmp_path / "pages")

    upkeep.upsert_latest_articles(articles_df, store_dir)
    assert read_index_rows() == [("a", 1, 2018), ("b", 4, 2018)]
    committed_mtimes = {
        path: mtime
        for path, mtime in initial_mtimes.items()
        if path.parent.name == "slot=0"
    }
    assert (
        committed_mtimes
        and committed_mtimes.items() <= get_file_mtimes(tmp_path / "pages").items()
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{store_dir}/quarantine").select("article_id")
    ) == [(5,)]

    upkeep.upsert_latest_articles(
        articles_df.union(articles_df.filter("partition_year = 2018")), store_dir
    )
    assert read_index_rows() == [("a", 1, 2018), ("b", 4, 2018)]


def test_upsert_reprocesses_year_with_new_rows(spark, tmp_path):
    crawls = [
        {"url": "a"},
        {"url": "old", "partition_year": 2019},
        {"url": "b"},
        {"url": "a"},
    ]
    upkeep.upsert_latest_articles(articles(spark, crawls[:2]), f"{tmp_path}/kept")
    incremental_df, full_load_df = (
        upkeep.upsert_latest_articles(
            articles(spark, crawls), f"{tmp_path}/{store_name}"
        )
        for store_name in ("kept", "fresh")
    )
    assert collect_sorted_rows(incremental_df.select("url", "article_id")) == [
        ("a", 4),
        ("b", 3),
        ("old", 2),
    ]
    assert_same_rows(incremental_df, full_load_df)


def test_small_upsert_does_not_read_or_rewrite_existing_files(spark, tmp_path):
    upkeep.upsert_latest_articles(
        articles(spark, [{"url": f"{n}"} for n in range(99)]), str(tmp_path)
    )
    updates_df = articles(
        spark, [{"url": "7", "article_id": 500, "partition_year": 2021}]
    )
    with unreadable(get_file_mtimes(tmp_path / "pages")):
        index_df = upkeep.upsert_latest_articles(updates_df, str(tmp_path))
    assert (
        index_df.count() == 99
        and index_df.filter("url = '7'").first().article_id == 500
    )


def test_merge_compacts_accumulated_deltas(spark, tmp_path):
    table = BucketedTable(
        spark, str(tmp_path), "id long", "id", lambda df: df.distinct(), 1
    )
    for batch_id in range(8):
        table.merge(spark.range(batch_id, batch_id + 1), batch_id)
        assert len(table.read().inputFiles()) == (batch_id + 1).bit_count()
    assert (
        collect_sorted_rows(table.read()) == list(zip(range(8)))
        and table.progress() == 7
    )


def test_refresh_recounts_only_redelivered_shards_and_is_idempotent(spark, tmp_path):
    def make_shard_rows(shard, language, n_rows):
        return [
            {"shard": shard, "language": language, "published_date": "2020"}
        ] * n_rows

    store_dir = str(tmp_path)
    upkeep.store_monthly_counts(
        articles(spark, make_shard_rows("a", "en", 2) + make_shard_rows("b", "de", 1)),
        store_dir,
    )
    initial_mtimes = get_file_mtimes(tmp_path / "by_shard" / "shard=a")
    redelivered_df = articles(spark, make_shard_rows("b", "en", 3))
    first_run_df = upkeep.refresh_monthly_counts(redelivered_df, store_dir)
    second_run_df = upkeep.refresh_monthly_counts(redelivered_df, store_dir)
    assert collect_sorted_rows(first_run_df) == [(1, "de", 1, 0), (1, "en", 2, 5)]
    assert collect_sorted_rows(second_run_df) == [(1, "en", 5, 5)]
    assert collect_sorted_rows(read_csv(spark, f"{store_dir}/report")) == [
        ("1", "en", "5")
    ]
    assert (
        initial_mtimes
        and get_file_mtimes(tmp_path / "by_shard" / "shard=a") == initial_mtimes
    )


def test_enrichment_rerun_overwrites_only_selected_year_partition(
    spark, awkward_dir, tmp_path
):
    lookup_dfs = read_tables(
        spark, awkward_dir, "names_by_country", "countries", "lexicon"
    )
    articles_df = articles(
        spark, [{"partition_year": year, "author": "Anna"} for year in (2019, 2020)]
    )
    upkeep.enrich_articles(articles_df, *lookup_dfs, str(tmp_path))
    corrected_df = articles_df.withColumn("author", F.lit("John"))
    enriched_df = upkeep.enrich_articles(
        corrected_df, *lookup_dfs, str(tmp_path), years=[2020]
    )
    assert collect_sorted_rows(enriched_df.select("partition_year", "first_name")) == [
        (2019, "anna"),
        (2020, "john"),
    ]


def test_sketches_for_new_year_merge_with_stored_sketches(spark, tmp_path):
    for year, hosts in [(2019, ["a.de", ""]), (2020, ["a.de", "b.de", None])]:
        articles_df = articles(
            spark, [{"partition_year": year, "publisher": host} for host in hosts]
        )
        estimates_df = upkeep.estimate_distinct_sources(articles_df, str(tmp_path))
    assert collect_sorted_rows(estimates_df.filter("year IS NULL")) == [
        (None, None, 5, 3, 0, 0)
    ]


def test_prepare_names_writes_all_dictionaries_to_one_table(spark, tmp_path):
    paths = {"one": tmp_path / "one.csv", "two": tmp_path / "two.csv"}
    paths["one"].write_text("name,gender\nKim,M\n kim,F\n")
    paths["two"].write_text("gender,code,name\n,SE,kim\n")
    side_inputs.prepare_names(
        spark, {k: str(v) for k, v in paths.items()}, f"{tmp_path}/out"
    )
    names_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_sorted_rows(names_df) == [
        ("one", "kim", "F", 2, 2),
        ("two", "kim", None, 1, 1),
    ]


def test_extracted_entries_are_saved_as_lexicon(spark, awkward_dir, tmp_path):
    entries_df = glossaries.extract_glossary(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        read_lexicon(spark, str(tmp_path)), entries_df.select("code", "term")
    )


def test_glossary_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = glossaries.merge_glossary_into_lexicon(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    second_run_df = glossaries.merge_glossary_into_lexicon(
        spark, awkward_dir, str(tmp_path)
    )
    assert_same_rows(second_run_df, first_run_rows)
    assert_same_rows(
        read_lexicon(spark, f"{tmp_path}/csv"), [row[:2] for row in first_run_rows]
    )


def test_later_merges_add_curated_terms_and_supporting_documents(spark, tmp_path):
    def merge_glossary(doc_id, page_text, curated_terms):
        pages = [(doc_id, page_index, page_text) for page_index in range(4)]
        input_dfs = make_dataframe(spark, "glossary_pages", pages), make_dataframe(
            spark, "lexicon", curated_terms
        )
        return side_inputs.merge_glossary_into_lexicon(*input_dfs, str(tmp_path))

    merge_glossary(1, "DE Klima\nFR climat\n1", [("EN", "heat")])
    assert collect_sorted_rows(
        merge_glossary(2, "DE klima\n1", [("FR", "Climat"), ("EN", "flood")])
    ) == [
        ("de", "klima", 2, "added"),
        ("en", "flood", 0, "kept"),
        ("en", "heat", 0, "kept"),
        ("fr", "climat", 1, "confirmed"),
    ]
