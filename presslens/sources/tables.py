"""Helpers to read and write Parquet tables and build small DataFrames from Python values."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from presslens import defaults
from presslens.sources import files, schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table."""
    return files.join(data_dir, f"{name}.parquet")


def save_table(
    frame: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write a Parquet table in overwrite mode and return a DataFrame that reads it back."""
    files.require_safe_overwrite(frame.sparkSession, path)
    frame.write.mode("overwrite").parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read glossary pages as ``doc_id, page_idx, text``."""
    return spark.read.schema(schemas.GLOSSARY_PAGES).parquet(path)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from Python rows, with size statistics for the optimizer."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def country_table(
    spark: SparkSession, mapping: Mapping[str, str] = defaults.COUNTRIES
) -> DataFrame:
    """Return the country mapping as a ``domain, country`` lookup table."""
    return literal_table(spark, mapping.items(), schemas.COUNTRIES)


def describe_schema(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return one ``position, column, type`` row per schema field."""
    rows = [
        (position, field.name, field.dataType.simpleString())
        for position, field in enumerate(schema)
    ]
    return literal_table(spark, rows, "position int, column string, type string")
