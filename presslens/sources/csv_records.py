"""Parallel record boundary detection for large CSV files with multiline values.

A line starts inside a quoted value if and only if an odd number of quotes precede it. Each task
counts the lines with an unpaired quote in its file blocks, and a prefix sum over the blocks gives
each block's initial quote state. A multiline record spans from one such line to the next.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslens.sources.workspace import materialize

_BLOCK_KEYS = ["file", "block"]


def has_unpaired_quote(line: Column, quote: str) -> Column:
    """Return whether a line contains an odd number of quote characters."""
    return (F.length(line) - F.length(F.replace(line, F.lit(quote)))) % 2 == 1


def read_multiline_records(
    spark: SparkSession, path: str, quote: str
) -> DataFrame | None:
    """Return the raw text of each CSV ``record``, excluding headers.

    Return ``None`` if quote counting cannot find the record boundaries: a quote neither encloses a
    value nor is escaped by doubling, a value is unterminated, or the files have different headers.
    """
    lines = materialize(_read_lines_with_quote_state(spark, path, quote), "csv-lines")
    if not _are_well_formed(lines, quote):
        return None
    is_fragment = F.col("starts_inside") | F.col("ends_inside")
    single_line_df = lines.filter(
        ~is_fragment & ~F.col("is_header") & (F.col("value") != "")
    )
    fragments = F.array_sort(F.collect_list(F.struct("block", "number", "value")))
    multiline_df = (
        lines.filter(is_fragment)
        .groupBy("file", "n_pairs")
        .agg(F.array_join(fragments["value"], "\n").alias("value"))
    )
    return (
        single_line_df.select("value")
        .union(multiline_df.select("value"))
        .toDF("record")
    )


def _read_lines_with_quote_state(
    spark: SparkSession, path: str, quote: str
) -> DataFrame:
    """Read lines without terminators, flagging whether each starts or ends in a quoted value."""
    lines = spark.read.text(path, lineSep="\n").select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("number"),
        has_unpaired_quote(F.col("value"), quote).cast("long").alias("unpaired"),
    )
    block_stats = lines.groupBy(_BLOCK_KEYS).agg(
        F.sum("unpaired").alias("unpaired"),
        F.min_by(F.col("value").endswith("\r"), "number").alias("is_crlf"),
    )
    file_window = Window.partitionBy("file").orderBy("block")
    block_prefix_sums = block_stats.select(
        *_BLOCK_KEYS,
        (F.sum("unpaired").over(file_window) - F.col("unpaired")).alias("base"),
        F.first("is_crlf").over(file_window).alias("is_crlf"),
    )
    block_window = Window.partitionBy(_BLOCK_KEYS).orderBy("number")
    cumulative_unpaired = F.col("base") + F.sum("unpaired").over(block_window)
    preceding_unpaired = cumulative_unpaired - F.col("unpaired")
    stripped_line = F.when(F.col("is_crlf"), F.regexp_replace("value", r"\r\z", ""))
    return lines.join(block_prefix_sums, _BLOCK_KEYS).select(
        *_BLOCK_KEYS,
        "number",
        F.coalesce(stripped_line, "value").alias("value"),
        ((F.col("block") == 0) & (F.row_number().over(block_window) == 1)).alias(
            "is_header"
        ),
        (preceding_unpaired % 2 == 1).alias("starts_inside"),
        (cumulative_unpaired % 2 == 1).alias("ends_inside"),
        F.shiftright(preceding_unpaired, 1).alias("n_pairs"),
    )


def _are_well_formed(lines: DataFrame, quote: str) -> bool:
    quote_re = rf"\x{{{ord(quote):x}}}"
    field_re = rf"(?:(?:{quote_re}[^{quote_re}]*+{quote_re})++|[^{quote_re},\r]*+)"
    starts_inside = F.col("starts_inside")
    ends_inside = F.col("ends_inside")
    balanced = F.concat_ws(
        "", F.when(starts_inside, quote), "value", F.when(ends_inside, quote)
    )
    header = F.when(F.col("is_header"), F.col("value"))
    checks = lines.agg(
        F.every(balanced.rlike(rf"\A{field_re}(?:,{field_re})*+\z")),
        F.count_if(starts_inside) == F.count_if(ends_inside),
        F.every(~F.col("is_header") | ~ends_inside),
        (F.min(header) == F.max(header)) & (F.min(header) != ""),
    )
    return all(checks.first())
