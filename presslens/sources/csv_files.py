"""Read and write CSV side inputs and reports.

Values round-trip unchanged: surrounding whitespace, quotes and line breaks are preserved. An empty
field is null and a quoted empty field is an empty string.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presslens.sources import files, schemas
from presslens.sources.csv_records import has_unpaired_quote, read_multiline_records
from presslens.sources.tables import country_table

log = logging.getLogger(__name__)

# The header and quote character of lexicon files.
LEXICON_HEADER = ("Country Code", "Translation")
LEXICON_QUOTE = "|"

# Spark reads a quoted empty field as null unless nullValue is set to another string.
_NULL_SENTINEL = "\ufffe"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    quote: str = '"',
    infer_types: bool = False,
) -> DataFrame:
    """Read a CSV file or directory with a header row.

    Without a schema, all columns are strings unless ``infer_types`` is set, which costs an extra
    pass. Files too large for one task are read in parallel, so row order is not guaranteed.
    Files with malformed quoting fall back to a sequential read in a single task.
    """
    csv_options = {
        "quote": quote,
        "escape": quote,
        "charToEscapeQuoteEscaping": quote,
        "nullValue": _NULL_SENTINEL,
    }

    def scan(multiline: bool) -> DataFrame:
        return spark.read.csv(
            path,
            schema=schema,
            header=True,
            inferSchema=infer_types,
            multiLine=multiline,
            enforceSchema=schema is not None,
            **csv_options,
        )

    lines = spark.read.text(path)
    if _fits_one_task(lines):
        return scan(multiline=True)
    if lines.filter(has_unpaired_quote(F.col("value"), quote)).count() == 0:
        return scan(multiline=False)
    multiline_df = scan(multiline=True)
    records = read_multiline_records(spark, path, quote)
    if records is None:
        return multiline_df
    parsed = F.from_csv("record", multiline_df.schema.toDDL(), csv_options)
    return records.select(parsed.alias("row")).select("row.*")


def _fits_one_task(lines: DataFrame) -> bool:
    max_bytes = (
        lines.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        lines._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max_bytes
    )


def write_csv(frame: DataFrame, path: str, quote: str = '"') -> None:
    """Write a directory of CSV files with header rows, overwriting any previous output."""
    files.require_safe_overwrite(frame.sparkSession, path)
    frame.write.csv(
        path,
        mode="overwrite",
        header=True,
        quote=quote,
        escape=quote,
        charToEscapeQuoteEscaping=quote,
        emptyValue=quote * 2,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_names(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Read a first-name dictionary. The ``name`` and ``gender`` columns are required."""
    names = read_csv(spark, path, infer_types=infer_types)
    log.info("schema of name dictionary %s: %s", path, names.schema.simpleString())
    schemas.require_columns(names.schema, schemas.NAMES, f"name dictionary {path}")
    return names


def read_countries(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a ``domain, country`` lookup (one row per domain), or the default if path is None."""
    if path is None:
        return country_table(spark)
    countries = read_csv(spark, path)
    schemas.require_columns(countries.schema, schemas.COUNTRIES, f"country map {path}")
    return countries.select(*schemas.COUNTRIES.names)


def read_lexicon(
    spark: SparkSession, path: str, quote: str = LEXICON_QUOTE
) -> DataFrame:
    """Read a two-column lexicon as ``language, term``, ignoring the names in its header."""
    schema = ", ".join(f"`{column}` string" for column in LEXICON_HEADER)
    return read_csv(spark, path, schema, quote).toDF(*schemas.LEXICON.names)


def write_lexicon(lexicon: DataFrame, path: str, quote: str = LEXICON_QUOTE) -> None:
    """Write ``language, term`` rows in the format expected by :func:`read_lexicon`."""
    write_csv(lexicon.select("language", "term").toDF(*LEXICON_HEADER), path, quote)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read a one-column list of shard names as ``file_name``."""
    return read_csv(spark, path, schemas.RELOAD_REQUESTS)
