"""Column expressions for parsing free-text bylines and normalizing dictionary gender labels.

A label is only an estimate based on a first name. Use it for aggregate statistics, not to draw
conclusions about individuals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_name(byline: Column) -> Column:
    """Return the lowercased text before the first space (empty if there is a leading space)."""
    return F.lower(F.substring_index(byline, " ", 1))


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a dictionary name for use as a first-name lookup key."""
    return F.lower(F.trim(name))


def persons(byline: Column) -> Column:
    """Extract the distinct lowercased person names from a byline.

    Names are delimited by semicolons, commas or "and". Single-word parts, such as a news desk or
    either half of "Last, First", are dropped.
    """
    parts = F.split(F.regexp_replace(F.lower(byline), r"\Aby ", ""), "[;,]| and ")
    trimmed = F.transform(parts, lambda part: F.trim(part))
    return F.array_distinct(F.filter(trimmed, lambda part: part.contains(" ")))


def recode_gender(label: Column) -> Column:
    """Map ``M`` to ``male`` and ``F`` to ``female``, leaving other labels unchanged."""
    return F.when(label == "M", "male").when(label == "F", "female").otherwise(label)


def gender_or_unknown(label: Column) -> Column:
    """Map ``M`` to ``male``, ``F`` to ``female`` and anything else to ``unknown``."""
    return F.when(label.isin("M", "F"), recode_gender(label)).otherwise("unknown")
