"""Test shard ingestion: partitioning, reporting, failure recovery and reruns."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from presslens.jobs import ingest
from presslens.sources.corpus import read_articles
from tests.support import (
    get_file_mtimes,
    make_dataframe,
    collect_sorted_rows,
    stopping_at,
    write_articles,
)

B = "2017_0001.parquet"
A = "2016_0000.parquet"
C = "2017_[a b+%].parquet"


@pytest.fixture
def paths(tmp_path: Path) -> tuple[str, str, str]:
    """Return paths to an unsorted listing, a source with two rows per shard, and a destination."""
    names = ["notes.md", "index.parquet", B, A, "2018_0000.parquet", C, A]
    (tmp_path / "full.json").write_text(
        json.dumps([{"rfilename": name} for name in names])
    )
    for name in [A, f"{B}/part-0.parquet", C, "2019_0000.parquet"]:
        write_articles(
            tmp_path / "source" / name, [{"article_id": 1, "author": "old"}] * 2
        )
    return tuple(str(tmp_path / name) for name in ["full.json", "source", "corpus"])


def test_full_load_is_idempotent_and_reports_skipped_shards(spark, paths, caplog):
    for _ in range(2):
        result = ingest.ingest_full_corpus(spark, *paths)
        expected = [
            (2016, A, 2),
            (2017, B, 2),
            (2017, C, 2),
            (2018, "2018_0000.parquet", 0),
        ]
        assert collect_sorted_rows(result.landed()) == expected
    assert collect_sorted_rows(result.problems()) == [
        (None, "index.parquet", ingest.NO_YEAR),
        (2018, "2018_0000.parquet", ingest.MISSING),
    ]
    assert "skipping index.parquet" in caplog.text
    assert read_articles(spark, paths[2]).count() == 6


def test_interrupted_load_resumes_by_listing_position_and_preserves_earlier_shards(
    spark, paths
):
    with stopping_at(ingest, "write_corpus", call=2):
        ingest.ingest_full_corpus(spark, *paths, pace=ingest.Pace(1, 1))
    committed_mtimes = get_file_mtimes(
        Path(paths[2], "partition_year=2017", f"shard={B}")
    )
    # Simulate a partial file left behind by the interrupted shard write.
    partial_file = Path(
        paths[2], "partition_year=2016", f"shard={A}", "part-torn.parquet"
    )
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("PAR1")

    result = ingest.reload_shards(spark, *paths, start=A)
    assert collect_sorted_rows(result.inventory()) == [
        (A, 2, 2, True),
        (B, 2, 2, False),
        (C, 2, 2, True),
    ]
    assert (
        committed_mtimes
        and committed_mtimes.items() <= get_file_mtimes(Path(paths[2])).items()
    )


def test_unlisted_start_shard_loads_nothing(spark, paths):
    assert (
        ingest.ingest_full_corpus(spark, *paths, start="2019_0000.parquet")
        .landed()
        .count()
        == 0
    )


def test_reload_requests_override_start_and_overwrite_entire_shards(spark, paths):
    ingest.ingest_full_corpus(spark, *paths)
    write_articles(Path(paths[1], B, "part-0.parquet"), [{"author": None}])
    requests_df = make_dataframe(
        spark, "reload_requests", zip([B, B, None, A.upper(), "2018_0000.parquet"])
    )
    result = ingest.reload_shards(spark, *paths, start=C, only=requests_df)
    assert collect_sorted_rows(result.inventory()) == [
        (A, 2, 2, False),
        (B, 1, 0, True),
        (C, 2, 2, False),
    ]
    assert collect_sorted_rows(result.problems().drop("partition_year")) == [
        (A.upper(), ingest.UNLISTED),
        ("2018_0000.parquet", ingest.MISSING),
    ]


def test_sample_shard_is_loaded_into_every_year_that_lists_it(spark, paths, tmp_path):
    for year in (2015, 2020, 2021):
        (tmp_path / f"{year}.json").write_text(
            json.dumps([f"https://host.invalid/{A}"] * 2)
        )
    result = ingest.ingest_sample_corpus(spark, f"{tmp_path}/*.json", *paths[1:])
    assert collect_sorted_rows(result.landed()) == [(2020, A, 2), (2021, A, 2)]


def write_shard_listing(listing_path: str, names: list[str]) -> None:
    Path(listing_path).write_text(json.dumps([{"rfilename": name} for name in names]))


@pytest.mark.parametrize("by_request", [False, True])
def test_reload_matches_full_listing_paths_and_keeps_one_year_per_shard(
    spark, paths, by_request
):
    nested = "2020_0007.parquet"
    moved = "2018_0001.parquet"
    entries = ["extra.parquet", f"2021/{nested}", "split.parquet", moved, "new.parquet"]
    write_shard_listing(paths[0], entries)
    existing_years = {
        "extra.parquet": [2019],
        nested: [2020],
        "split.parquet": [2016, 2017],
        moved: [2022],
    }
    for name in [*existing_years, "new.parquet"]:
        write_articles(Path(paths[1], name), [{"partition_year": 2023}] * 3)
        for year in existing_years.get(name, []):
            shard_dir = Path(paths[2], f"partition_year={year}", f"shard={name}")
            write_articles(
                shard_dir / "part-0.parquet", [{}] * 2, drop=["shard", "partition_year"]
            )

    requests_df = (
        make_dataframe(spark, "reload_requests", zip(entries)) if by_request else None
    )
    result = ingest.reload_shards(
        spark, *paths, start="extra.parquet", only=requests_df
    )
    year_by_shard = dict(
        read_articles(spark, paths[2]).select("shard", "partition_year").collect()
    )
    assert [
        (name, n, reloaded, year_by_shard[name])
        for name, n, _, reloaded in collect_sorted_rows(result.inventory())
    ] == [
        (moved, 3, True, 2022),
        (nested, 2, False, 2020),
        ("extra.parquet", 3, True, 2019),
        ("new.parquet", 3, True, 2023),
        ("split.parquet", 3, True, 2016),
    ]


def test_interrupted_large_load_keeps_committed_shards(spark, paths):
    names = [f"2020_{i:04}.parquet" for i in range(70)]
    write_shard_listing(paths[0], names)
    for name in names:
        write_articles(Path(paths[1], name), [{}])
    with stopping_at(ingest, "write_corpus", call=4):
        ingest.ingest_full_corpus(spark, *paths)
    assert 24 <= read_articles(spark, paths[2]).count() < 70
    loaded_df = ingest.ingest_full_corpus(spark, *paths).landed()
    assert collect_sorted_rows(loaded_df) == [(2020, name, 1) for name in names]


def test_ingest_preserves_undeclared_columns_and_source_types(spark, paths):
    shards = {
        A: {"published_date": [date(2016, 1, 2)], "rank": [1.5]},
        C: {"published_date": ["soon"], "tags": [["a", "b"]]},
    }
    for name, columns in shards.items():
        pq.write_table(pa.table(columns), Path(paths[1], name))
    ingest.ingest_full_corpus(spark, *paths)
    stored_tables = [
        pq.ParquetFile(file).read().to_pydict()
        for file in get_file_mtimes(Path(paths[2]))
    ]
    for columns in shards.values():
        assert sum(columns.items() <= table.items() for table in stored_tables) == 1
