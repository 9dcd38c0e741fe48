"""Column expressions for extracting file names from a file host's listing responses.

Responses are JSON but may be truncated, so names are extracted with regular expressions. A JSON
parser would reject a truncated response and lose even the complete names in it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def listed_paths(body: Column) -> Column:
    """Extract the ``rfilename`` values that end in ``.parquet``, in order."""
    return F.regexp_extract_all(body, F.lit(r'"rfilename"\s*:\s*"([^"]*\.parquet)"'), 1)


def listed_urls(body: Column) -> Column:
    """Extract the quoted strings that start with ``https`` and end in ``.parquet``, in order."""
    return F.regexp_extract_all(body, F.lit(r'"(https[^"]*\.parquet)"'), 1)


def extract_quoted_path_suffixes(body: Column) -> Column:
    """Extract the substring between each slash and the next double quote."""
    return F.regexp_extract_all(body, F.lit(r'/(?=([^"]*+)")'), 1)


def base_name(path: Column) -> Column:
    """Return the last segment of a path or URL."""
    return F.substring_index(path, "/", -1)


def shard_year(path: Column) -> Column:
    """Parse the four-digit year prefix of a shard path, returning null if there is none."""
    return F.regexp_extract(path, r"\A\d{4}", 0).try_cast("int")
