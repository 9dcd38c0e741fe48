"""Helpers for building small tables and for comparing results."""

import itertools
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from presslens.session import session_settings
from presslens.sources import schemas
from presslens.sources.tables import table_path

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def sample_data_dir(scale: str) -> str:
    """Return the directory containing the sample tables for the given scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


class SimulatedFailure(Exception):
    """Raised by tests to simulate a job failing mid-run."""


@contextmanager
def stopping_at(owner: object, name: str, call: int) -> Iterator[None]:
    """Inject a failure on the given call (1-based) to a function and assert the block raises it."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def fail_or_delegate(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise SimulatedFailure("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, fail_or_delegate)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def physical_plan(df: DataFrame) -> str:
    """Return the query's initial physical plan as a string."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map data files under a directory to their mtimes, to detect which ones a job modified."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files to verify that the block neither reads nor overwrites them."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        assert not any(path.read_bytes())
        path.write_bytes(content)


def make_article_rows(rows: Iterable[Mapping]) -> list[dict]:
    """Fill in partial article rows with sequential IDs and a default year and shard."""
    article_rows = []
    for article_id, row in enumerate(rows, start=1):
        year = row.get("partition_year", 2020)
        defaults = {
            "article_id": article_id,
            "partition_year": year,
            "shard": f"{year}_0000.parquet",
        }
        article_rows.append(
            dict.fromkeys(schemas.ARTICLES.names) | defaults | dict(row)
        )
    return article_rows


def make_arrow_table(name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples using the named table's schema."""
    schema = schemas.TABLES[name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), schemas.TABLES[name])


def articles(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build an articles DataFrame from partial rows."""
    return make_dataframe(spark, "articles", make_article_rows(rows))


def write_articles(
    path: Path, rows: Iterable[Mapping], drop: Iterable[str] = ()
) -> None:
    """Fill in partial article rows and write them to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table("articles", make_article_rows(rows)).drop_columns(list(drop)),
        path,
    )


def write_tables(directory: Path, tables: Mapping[str, Iterable]) -> str:
    """Write every declared table to a directory; tables not provided are written empty."""
    for name in schemas.TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(directory), name),
        )
    return str(directory)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a stored table as dicts, for brute-force checks."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def collect_sorted_rows(result: DataFrame | Iterable) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, using floats only as tie-breakers."""
    rows = result.collect() if isinstance(result, DataFrame) else result

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match DuckDB's, including order if the SQL ends in ORDER BY."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        relation = connection.sql(sql)
        expected_schema = list(zip(relation.columns, map(str, relation.types)))
        expected = relation.fetchall()
    actual_schema = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    actual = [tuple(row) for row in df.collect()]
    assert_same_rows(actual, expected)
    if "ORDER BY" in sql.rpartition(")")[2]:
        assert actual == expected, "rows are in the wrong order"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
