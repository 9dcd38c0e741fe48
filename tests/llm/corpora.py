"""Helpers for building small test corpora. All texts, addresses and credentials are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.sources.tables import literal_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "a b block bucket component_id digest end hash host ids judged label lot n n_hit node offset "
    "part range row salt shingle spans start toxic window"
).split()

# Null, empty and blank texts, null and duplicate IDs, a duplicate row, and special characters.
EDGE_CASE_ROWS = [
    (-7, None),
    (9001, ""),
    (9002, " \t\r\n "),
    (9003, "same row twice"),
    (9003, "same row twice"),
    (9004, "one id"),
    (9004, "two texts"),
    (None, "no id at all"),
    (None, None),
    (
        2**62,
        "İstanbul ΣΊΣΥΦΟΣ \x00 気候変動 😀 a\u00a0b\u2003 c\x0bd <|endoftext|> it's",
    ),
]


def words(n: int, seed: int, vocabulary: int = 5000) -> list[str]:
    """Generate ``n`` random words that contain no digits."""
    indices = random.Random(seed).choices(range(vocabulary), k=n)
    return [
        f"w{index}".translate(str.maketrans("0123456789", "aeioukmnrs"))
        for index in indices
    ]


def random_text(n: int, seed: int) -> str:
    """Generate a string of ``n`` space-separated random words."""
    return " ".join(words(n, seed))


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``doc_id, text`` rows, plus columns with conflicting names."""
    df = literal_table(spark, rows, "doc_id long, text string").coalesce(n_partitions)
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def expected_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null ID in each row's connected component, or None if it has none."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in rows if ids[row] is not None), default=None)
        for rows in components
    ]
