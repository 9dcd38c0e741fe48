"""Tests for readers and writers, mostly write/read round trips."""

from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from presslens.operators import inventory
from presslens.session import session_settings
from presslens.sources import corpus, csv_files, files, workspace
from presslens.sources.listings import read_listings
from presslens.sources.schemas import SchemaError
from presslens.sources.snapshots import SnapshotTable
from presslens.sources.tables import (
    country_table,
    describe_schema,
    literal_table,
    save_table,
)
from tests.support import (
    articles,
    assert_same_rows,
    make_dataframe,
    physical_plan,
    collect_sorted_rows,
    write_articles,
)

# Synthetic values that exercise CSV quoting, escaping and null handling.
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        " padded ",
        "a,b",
        'say "no"',
        '"',
        '""',
        "a|b",
        "|",
        "||",
        "back\\slash",
    ],
    *[
        "two\nlines",
        "cr\rand\r\nlf",
        "nul,\x00",
        "\tTab",
        "#hash",
        "null",
        "Ärger 🌍",
        "007",
    ],
]
SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_non_hive_year_dirs_use_one_scan_and_skip_unrelated_files_and_years(
    spark, tmp_path
):
    root = tmp_path / "2019" / "news corpus+1"
    write_articles(
        root / "2016" / "a.parquet", [{"author": "A"}], drop=["partition_year"]
    )
    write_articles(
        root / "2017" / "deep" / "b.parquet", [{"author": "B", "partition_year": 1999}]
    )
    write_articles(root / "2017" / "b.parquet.part", [{"author": "stray"}])
    write_articles(root / "2018" / "c.parquet", [{"author": "C"}])
    write_articles(root / "notes" / "d.parquet", [{"author": "D"}])
    result = corpus.read_articles(spark, str(root), [2015, 2016, 2017])
    assert collect_sorted_rows(result.select("partition_year", "author")) == [
        (2016, "A"),
        (2017, "B"),
    ]
    assert physical_plan(result).count("FileScan") == 1
    assert len(result.inputFiles()) == 2


def test_corpus_write_is_idempotent_and_round_trips(spark, tmp_path):
    df = articles(
        spark, [{"shard": "a b=%/.parquet"}, {"partition_year": 2016, "title": ""}]
    )
    corpus.write_corpus(df, str(tmp_path))
    corpus.write_corpus(df, str(tmp_path))
    assert_same_rows(corpus.read_articles(spark, str(tmp_path)), df)


def test_missing_corpus_raises_but_missing_year_returns_no_rows(spark, tmp_path):
    assert corpus.read_articles(spark, str(tmp_path), [2016]).count() == 0
    with pytest.raises(FileNotFoundError):
        corpus.read_articles(spark, str(tmp_path / "mistyped"))
    write_articles(tmp_path / "flat.parquet", [{}])
    with pytest.raises(FileNotFoundError, match="no year folders"):
        corpus.read_articles(spark, str(tmp_path))


def test_merged_schema_includes_columns_from_all_files(spark, tmp_path):
    write_articles(
        tmp_path / "2016" / "a.parquet", [{"plain_text": ""}], ["author", "category"]
    )
    (tmp_path / "2017").mkdir()
    pq.write_table(
        pa.table({"author": ["A"], "extra": [1.5]}), tmp_path / "2017" / "b.parquet"
    )
    merged_df = corpus.read_merged(spark, str(tmp_path))
    assert ("extra", "double") in collect_sorted_rows(
        describe_schema(spark, merged_df.schema).drop("position")
    )
    assert "category" not in merged_df.columns
    assert collect_sorted_rows(inventory.column_completeness_by_year(merged_df)) == [
        (2016, 1, 0, 0, 1),
        (2017, 1, 1, 0, 0),
    ]


def test_schema_drift_across_years_resolves_columns_by_name_and_casts(spark, tmp_path):
    columns_by_year = {
        "2016": {"published_date": [date(2016, 1, 2)] * 2, "language": ["de"] * 2},
        "2017": {"language": ["de"], "published_date": ["soon"], "publisher": ["a.de"]},
    }
    for year, columns in columns_by_year.items():
        (tmp_path / year).mkdir()
        pq.write_table(pa.table(columns), tmp_path / year / "a.parquet")
    result = inventory.languages_by_year(
        corpus.read_with_schema_drift(spark, str(tmp_path))
    )
    assert collect_sorted_rows(result) == [
        (2016, "de", 2, 0, 2, "2016-01-02"),
        (2017, "de", 1, 1, 1, "soon"),
    ]


@pytest.mark.parametrize(
    "place",
    ["{year}/{shard}.parquet", "partition_year={year}/shard={shard}/part-0.parquet"],
)
def test_handles_type_drift_within_year_partition(spark, tmp_path, place):
    rows = [
        (2019, "a", date(2019, 1, 2)),
        (2020, "b[1]", date(2019, 3, 4)),
        (2020, "c", "soon"),
        (2021, "d", "2021-5-6"),
    ]
    for year, shard, published in rows:
        path = tmp_path / place.format(year=year, shard=shard)
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table({"published_date": [published]}), path)
        path.with_name("notes.txt").write_text("no Parquet")
    result = corpus.read_with_schema_drift(spark, str(tmp_path))
    expected = [
        (year, shard if "=" in place else None, str(day)) for year, shard, day in rows
    ]
    assert_same_rows(
        result.select("partition_year", "shard", "published_date"), expected
    )
    columns = corpus.discover_columns(spark, str(tmp_path), [2020])
    assert {"published_date:date", "published_date:string"} < {
        c.simpleString() for c in columns
    }


def test_empty_year_partition_returns_no_rows(spark, tmp_path):
    (tmp_path / "2016").mkdir()
    assert corpus.read_with_schema_drift(spark, str(tmp_path)).count() == 0
    assert corpus.read_merged(spark, str(tmp_path), [2017]).count() == 0


def test_csv_write_overwrites_existing_data_and_round_trips(spark, tmp_path):
    pairs = [(left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS]
    path = str(tmp_path / "names")
    csv_files.write_csv(
        literal_table(spark, [("old", "F")], "name string, gender string"), path
    )
    csv_files.write_csv(literal_table(spark, pairs, "name string, gender string"), path)
    assert_same_rows(csv_files.read_names(spark, path), pairs)


def test_lexicon_values_round_trip(spark, tmp_path):
    pairs = [(left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS]
    csv_files.write_lexicon(make_dataframe(spark, "lexicon", pairs), str(tmp_path))
    assert_same_rows(csv_files.read_lexicon(spark, str(tmp_path)), pairs)
    assert (
        next(tmp_path.glob("part-*"))
        .read_text()
        .startswith("Country Code,Translation\n")
    )


def test_writers_refuse_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("only copy")
    for write in (csv_files.write_csv, save_table, corpus.replace_corpus):
        with pytest.raises(FileExistsError, match="thesis.txt"):
            write(articles(spark, [{}]), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()


def test_read_lexicon_uses_pipe_as_quote_character(spark, tmp_path):
    path = tmp_path / "lexicon.csv"
    path.write_bytes(b'code,word\r\nEN,|heat, dry|\r\nEN,"net" zero\r\n')
    result = csv_files.read_lexicon(spark, str(path))
    assert collect_sorted_rows(result) == [("EN", '"net" zero'), ("EN", "heat, dry")]


def test_dictionary_columns_are_resolved_by_name_and_required(spark, tmp_path):
    (tmp_path / "good.csv").write_text("gender,weight,name\nF,1,Anna\n")
    (tmp_path / "bad.csv").write_text("name,sex\nAnna,F\n")
    names_df = csv_files.read_names(spark, str(tmp_path / "good.csv"), infer_types=True)
    assert collect_sorted_rows(names_df.select("name", "gender", "weight")) == [
        ("Anna", "F", 1)
    ]
    with pytest.raises(SchemaError, match="gender must be string but is missing"):
        csv_files.read_names(spark, str(tmp_path / "bad.csv"))


def test_default_country_table_matches_provided_data(spark, given_dir):
    assert_same_rows(
        country_table(spark), spark.read.parquet(f"{given_dir}/countries.parquet")
    )


def test_read_listings_derives_metadata_from_file_names(spark, tmp_path):
    for name in ["page2", "page1", "2017"]:
        (tmp_path / f"{name}.json").write_text(f'{{\n"from": "{name}"')
    assert collect_sorted_rows(read_listings(spark, f"{tmp_path}/*.json")) == [
        (1, "full", None, '{\n"from": "page1"'),
        (1, "sample", 2017, '{\n"from": "2017"'),
        (2, "full", None, '{\n"from": "page2"'),
    ]


def test_failed_publish_keeps_previous_snapshot_current(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id long")
    assert (table.progress(), table.read().count()) == (None, 0)
    for step in range(4):
        table.publish(table.read().union(spark.range(step, step + 1)), progress=step)
    with pytest.raises(Exception, match="stopped"):
        table.publish(
            table.read().select(F.raise_error("stopped").cast("long").alias("id")), 4
        )
    assert (table.progress(), collect_sorted_rows(table.read())) == (
        3,
        [(0,), (1,), (2,), (3,)],
    )
    assert len(list(tmp_path.iterdir())) == 3


def test_truncated_marker_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "torn").write_text('{"vers')
    assert files.read_marker(spark, str(tmp_path / "torn")) is None


def test_materialize_uses_checkpoint_dir_and_cleanup_is_scoped(spark):
    (outer_path,) = workspace.materialize(
        spark.range(3, numPartitions=1), "kept"
    ).inputFiles()
    with workspace.temporary_tables(spark):
        (temp_path,) = workspace.materialize(
            spark.range(3, numPartitions=1), "passing"
        ).inputFiles()
        assert files.exists(spark, temp_path)
    assert files.exists(spark, outer_path) and not files.exists(spark, temp_path)
    assert workspace.get_checkpoint_dir(spark).removeprefix("file:") in outer_path


def test_scratch_path_uses_configured_checkpoint_dir():
    session = SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs:///shared"})
    assert workspace.new_scratch_path(session, "scores").startswith(
        "hdfs:///shared/scores-"
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def read_in_small_partitions(spark, path, **options):
    """Read CSV with a small partition size; return the rows and non-empty partition count."""
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        df = csv_files.read_csv(spark, str(path), **options)
        rows = df.select(F.spark_partition_id(), "*").collect()
    return [row[1:] for row in rows], len({row[0] for row in rows})


@pytest.mark.parametrize(
    "odd_name",
    ['a, "b"', "two\nlines", 'over\n\n"many" blocks,' * 300],
    ids=["one line", "two lines", "several blocks"],
)
def test_large_dictionary_is_read_in_parallel(spark, tmp_path, odd_name):
    names = [f"name {i}" for i in range(500)] + [odd_name, ""]
    csv_body = "".join('"{}",\n'.format(name.replace('"', '""')) for name in names)
    (tmp_path / "names.csv").write_text(f"name,gender\n{csv_body}")
    rows, n_partitions = read_in_small_partitions(spark, tmp_path / "names.csv")
    assert sorted(rows) == sorted((name, None) for name in names) and n_partitions > 1


@pytest.mark.parametrize("quote", ['"', "|"])
def test_edge_case_values_round_trip_across_file_splits(spark, tmp_path, quote):
    pairs = [(left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS]
    df = literal_table(spark, pairs, "`first name` string, gender string")
    csv_files.write_csv(df.repartition(2), str(tmp_path), quote)
    rows, n_partitions = read_in_small_partitions(spark, tmp_path, quote=quote)
    assert_same_rows(rows, pairs)
    assert n_partitions > 2


# Synthetic examples of malformed records in hand-written CSV files.
@pytest.mark.parametrize(
    ("ending", "last_lines", "is_split"),
    [
        ("\r\n", '\r\n"a\r\nb",1\r\n"c\nd",2,3\r\nshort\r\n"no\nending",4', True),
        ("\n", 'O"Neil,1\nplain,2\nD"Arcy,3\n', False),
        ("\n", '"never closed,1\nplain,2\n', False),
    ],
    ids=["ragged with CRLF", "stray quotes", "open value"],
)
def test_malformed_csv_rows_match_across_split_sizes(
    spark, tmp_path, ending, last_lines, is_split
):
    lines = ["name,weight", *(f"name {i},{i}" for i in range(500)), last_lines]
    (tmp_path / "names.csv").write_bytes(ending.join(lines).encode())
    rows, n_partitions = read_in_small_partitions(spark, tmp_path, infer_types=True)
    assert_same_rows(rows, csv_files.read_csv(spark, str(tmp_path), infer_types=True))
    assert (n_partitions > 1) == is_split
