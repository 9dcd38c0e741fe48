"""Read and write the article corpus, stored as Parquet files partitioned by year.

Partition directories are named ``2016`` or ``partition_year=2016`` and may have subdirectories.
Readers derive ``partition_year`` from that name and prune other years without listing their files.
"""

import logging
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presslens.sources import files, schemas
from presslens.sources.tables import literal_table

log = logging.getLogger(__name__)

PARQUET_GLOB = "*.parquet"
BY_YEAR = ("partition_year",)
BY_YEAR_AND_SHARD = ("partition_year", "shard")

_YEAR_FOLDER = re.compile(r"(?:partition_year=)?(-?[0-9]+)")


def list_year_partitions(
    spark: SparkSession, root: str, years: Collection[int] | None = None
) -> dict[str, int]:
    """Map the name of each partition directory under ``root`` to its year."""
    names = files.list_names(spark, root)
    matches = list(filter(None, map(_YEAR_FOLDER.fullmatch, names)))
    if not matches and any(name.endswith(".parquet") for name in names):
        raise FileNotFoundError(
            f"{root} has Parquet files but no year folders, so it is no corpus"
        )
    return {
        match[0]: int(match[1])
        for match in matches
        if years is None or int(match[1]) in years
    }


def read_articles(
    spark: SparkSession,
    root: str,
    years: Collection[int] | None = None,
    glob: str = PARQUET_GLOB,
    schema: StructType = schemas.ARTICLES,
) -> DataFrame:
    """Read the given years (all by default) in one scan. Columns missing from a file are null."""
    return _scan(spark, root, _select_partitions(spark, root, years), schema, glob)


def _select_partitions(
    spark: SparkSession, root: str, years: Collection[int] | None
) -> list[str]:
    partitions = list_year_partitions(spark, root, years)
    if missing_years := sorted(set(years or ()) - set(partitions.values())):
        log.warning("corpus %s has no folder for %s", root, missing_years)
    return list(partitions)


def _scan(
    spark: SparkSession, root: str, parts: Sequence[str], schema: StructType, glob: str
) -> DataFrame:
    """Read year partitions, or paths within them. ``parts`` are paths relative to ``root``."""
    if not parts:
        return literal_table(spark, [], schema)
    reader = spark.read.schema(schema).option("pathGlobFilter", glob)
    paths = files.escape_paths(root, parts)
    if all(part.startswith("partition_year=") for part in parts):
        articles = reader.option("basePath", root).parquet(*paths)
    else:
        year = F.substring_index(files.input_entry_name(spark, root), "=", -1).cast(
            "int"
        )
        articles = reader.parquet(*paths, recursiveFileLookup=True)
        articles = articles.withColumn("partition_year", year)
    return articles.select(*schema.names)


def infer_merged_schema(
    spark: SparkSession,
    root: str,
    years: Collection[int] | None = None,
    glob: str = PARQUET_GLOB,
) -> StructType:
    """Return the merged schema of all files for the given years, plus ``partition_year``."""
    return _merge_partition_schemas(
        spark, root, list(list_year_partitions(spark, root, years)), glob
    )


def _merge_partition_schemas(
    spark: SparkSession, root: str, parts: Sequence[str], glob: str = PARQUET_GLOB
) -> StructType:
    paths = files.escape_paths(root, parts)
    footer_schema = read_footer_schema(
        spark, paths, pathGlobFilter=glob, recursiveFileLookup=True
    )
    data_fields = [field for field in footer_schema if field.name != "partition_year"]
    return StructType([*data_fields, schemas.ARTICLES["partition_year"]])


def read_footer_schema(
    spark: SparkSession, paths: Sequence[str], **options: object
) -> StructType:
    """Return the merged Parquet schema of ``paths``, or an empty schema if there are no files."""
    try:
        return spark.read.parquet(*paths, mergeSchema=True, **options).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return StructType()


def read_merged(
    spark: SparkSession,
    root: str,
    years: Collection[int] | None = None,
    glob: str = PARQUET_GLOB,
) -> DataFrame:
    """Read files with differing columns using their merged schema, and log that schema."""
    schema = infer_merged_schema(spark, root, years, glob)
    log.info("merged schema of %s: %s", root, schema.simpleString())
    return read_articles(spark, root, years, glob, schema)


def read_with_schema_drift(
    spark: SparkSession,
    root: str,
    years: Collection[int] | None = None,
    schema: StructType = schemas.ARTICLES,
) -> DataFrame:
    """Read files whose column types may differ into ``schema``, with one scan per schema group."""
    groups = discover_schema_groups(spark, root, years)
    target_types = {field.name: field.dataType for field in schema}
    fields = [field for _, group_schema in groups for field in group_schema]
    if all(
        target_types.get(field.name, field.dataType) == field.dataType
        for field in fields
    ):
        parts = [part for group_parts, _ in groups for part in group_parts]
        return _scan(spark, root, parts, schema, PARQUET_GLOB)

    def to_read_schema(layout: StructType) -> StructType:
        return StructType(
            list({field.name: field for field in [*schema, *layout]}.values())
        )

    return union_all(
        conform_to_schema(
            _scan(spark, root, group_parts, to_read_schema(group_schema), PARQUET_GLOB),
            schema,
        )
        for group_parts, group_schema in groups
    )


def discover_schema_groups(
    spark: SparkSession, root: str, years: Collection[int] | None = None
) -> list[tuple[list[str], StructType]]:
    """Return groups of schema-compatible paths under ``root``, each with its merged schema.

    Paths are year partitions. A partition is split further only if its own files conflict.
    """

    def list_children(directory: str) -> list[str]:
        names = files.list_names(spark, files.join(root, directory))
        return [
            files.join(directory, name)
            for name in names
            if not name.startswith(("_", "."))
        ]

    merge_schemas = partial(_merge_partition_schemas, spark, root)
    return group_by_schema(
        _select_partitions(spark, root, years), merge_schemas, list_children
    )


def discover_columns(
    spark: SparkSession, root: str, years: Collection[int] | None = None
) -> StructType:
    """Return one field per distinct column name and type in the files for the given years."""
    fields = (
        field
        for _, schema in discover_schema_groups(spark, root, years)
        for field in schema
    )
    return StructType(
        list({(field.name, field.dataType): field for field in fields}.values())
    )


def group_by_schema(
    parts: Sequence[str],
    merge_schemas: Callable[[Sequence[str]], StructType],
    list_children: Callable[[str], Sequence[str]] | None = None,
) -> list[tuple[list[str], StructType]]:
    """Group dataset paths by merged schema, bisecting recursively on type conflicts.

    A conflict within a single path raises an error unless ``list_children`` is given to split it.
    """
    try:
        return [(list(parts), merge_schemas(parts))] if parts else []
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error) or (
            len(parts) == 1 and list_children is None
        ):
            raise
    if len(parts) == 1:
        parts = list_children(parts[0])
    groups: dict[StructType, list[str]] = {}
    for half in (parts[: len(parts) // 2], parts[len(parts) // 2 :]):
        for group_parts, group_schema in group_by_schema(
            half, merge_schemas, list_children
        ):
            groups.setdefault(group_schema, []).extend(group_parts)
    return [(group_parts, group_schema) for group_schema, group_parts in groups.items()]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.select(
        [
            (F.col(field.name) if field.name in existing_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def write_corpus(
    rows: DataFrame, root: str, layout: Sequence[str] = BY_YEAR_AND_SHARD
) -> None:
    """Write rows using dynamic partition overwrite, without a shuffle.

    Partitions that receive rows are fully replaced and all others are left untouched, so the
    write is idempotent.
    """
    writer = rows.write.partitionBy(*layout).option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").parquet(root)


def replace_corpus(rows: DataFrame, root: str, layout: Sequence[str] = BY_YEAR) -> None:
    """Write rows using static partition overwrite, replacing all previous output at ``root``."""
    files.require_safe_overwrite(rows.sparkSession, root, partition=layout[0])
    writer = rows.write.partitionBy(*layout).option("partitionOverwriteMode", "static")
    writer.mode("overwrite").parquet(root)
