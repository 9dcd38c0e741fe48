"""Column expressions for parsing publisher hostnames."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def host_suffix(host: Column) -> Column:
    """Extract a hostname's trailing ASCII letters, preserving case (empty if there are none)."""
    return F.regexp_extract(
        F.substring_index(host, ".", -1), r"(?<![A-Za-z])[A-Za-z]++\z", 0
    )


def has_generic_tld(host: Column) -> Column:
    """Check whether the host ends in a generic TLD: ``.com``, ``.net``, ``.news`` or ``.org``."""
    return host.rlike(r"\.(?:com|net|news|org)\z")
