"""Detect credentials and distinguish widely copied examples from likely live secrets.

A key from a tutorial appears under many unrelated owners, while a leaked key appears under a single
owner, possibly in many repositories. Candidates are therefore hashed, and distinct repositories and
owners are counted per hash across the corpus. Only hashes are stored or shuffled, never raw values.
The scan uses only built-in Spark functions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.llm import tables
from presslens.operators.grouping import count_by
from presslens.operators.joins import lookup
from presslens.sources.workspace import materialize


class Detector(NamedTuple):
    """A regex whose capture ``group`` is a candidate secret if at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Service-agnostic credential patterns.
GENERIC_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        min_length=8,
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}"),
    Detector("hex", "[0-9a-f]{32,}"),
)
# Published formats of specific services and standards.
SPECIFIC_DETECTORS = (
    Detector("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Detector("slack", "xox[abprs]-[A-Za-z0-9-]{20,}"),
    Detector("stripe", "sk_live_[A-Za-z0-9]{16,}"),
    Detector("google", "AIza[A-Za-z0-9_-]{35}"),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Detector("url", r"://[^\s:/@]++:([^\s:/@]++)@", group=1, min_length=8),
    Detector(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{64,})",
        group=1,
    ),
)
DETECTORS = GENERIC_DETECTORS + SPECIFIC_DETECTORS

# Common placeholder values used instead of a real credential.
_PLACEHOLDER = (
    "(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|x{5}|12345678"
)
_LOW_ENTROPY = r"^(.)\1*+(?:(.)(?:\1|\2)*+)?$"


def scan_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_example_owners: int = 3,
) -> DataFrame:
    """Return ``doc_id, secrets`` for every row, with secrets sorted by start and then by detector.

    Each secret has ``start`` and ``end`` (code point offsets of the full match, end exclusive), its
    ``detector`` index and ``kind``, the SHA-256 ``digest`` of its value, the ``n_repositories``
    and ``n_owners`` of that value in the corpus, and a ``verdict``:

    - ``example``: appears under at least ``min_example_owners`` owners;
    - ``placeholder``: matches a placeholder pattern or has at most two distinct characters;
    - ``shared``: appears under multiple owners, but fewer than ``min_example_owners``;
    - ``live``: looks real and has a single owner.

    By default, ``repository_col`` and ``owner_col`` treat each document as a repository and its
    source as the owner. Repositories with the same name under different owners count separately.

    Null or empty text has no secrets. All null owners count as one owner, and likewise for null
    repositories. Rows with null or duplicate ids each get an output row, and duplicates do not
    inflate the counts. Empty input produces empty output, and other columns are ignored.
    """
    texts = docs.select(
        "doc_id",
        F.col(repository_col).alias("repository"),
        F.col(owner_col).alias("owner"),
        tables.text_or_empty("text").alias("text"),
    )
    scanned = materialize(_scan(texts), "secret-scan")
    candidates = materialize(_extract_candidates(scanned), "secret-candidates")
    verdict = (
        F.when(F.col("n_owners") >= min_example_owners, "example")
        .when(F.col("is_placeholder"), "placeholder")
        .when(F.col("n_owners") > 1, "shared")
        .otherwise("live")
    )
    classified = lookup(
        candidates, count_repositories_and_owners(candidates), "digest"
    ).withColumn("verdict", verdict)
    secret = F.struct(
        "start",
        "detector",
        "kind",
        "end",
        "digest",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    secrets_by_row = classified.groupBy("row").agg(
        F.array_sort(F.collect_list(secret)).alias("secrets")
    )
    all_docs = scanned.select("row", "doc_id").join(secrets_by_row, "row", "left")
    return all_docs.select("doc_id", F.coalesce("secrets", F.array()).alias("secrets"))


def count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Return ``digest, n_repositories, n_owners``, aggregating in stages to avoid key skew."""
    distinct_locations = candidates.select("digest", "owner", "repository").distinct()
    counts_by_owner = count_by(distinct_locations, "digest", "owner")
    return counts_by_owner.groupBy("digest").agg(
        F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def _scan(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with a unique ``row`` id and its ``matches``, one array per detector."""
    matches = F.array(
        *(_extract_matches(F.col("text"), detector) for detector in DETECTORS)
    )
    scanned = texts.withColumns(
        {"matches": matches, "row": F.monotonically_increasing_id()}
    )
    return scanned.drop("text")


def _extract_matches(text: Column, detector: Detector) -> Column:
    """Extract non-overlapping matches, each with the length of the ``gap`` before it.

    Offsets are derived from the gaps because Spark has no function that returns all match offsets.
    """
    pattern = F.lit(detector.pattern)

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = F.regexp_extract(match, detector.pattern, detector.group)
        return F.struct(
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            F.when(F.length(value) >= detector.min_length, F.sha2(value, 256)).alias(
                "digest"
            ),
            (value.rlike(_PLACEHOLDER) | value.rlike(_LOW_ENTROPY)).alias(
                "is_placeholder"
            ),
        )

    matches = F.zip_with(
        F.regexp_extract_all(text, pattern, 0),
        F.split(text, pattern),
        build_match_struct,
    )
    return F.when(F.regexp_like(text, pattern), matches)


def _extract_candidates(scanned: DataFrame) -> DataFrame:
    """Return one row per candidate, with offsets from a cumulative sum of gap and match lengths."""
    keys = ["row", "repository", "owner"]
    by_detector = scanned.select(
        *keys, F.posexplode("matches").alias("detector", "found")
    )
    matches = by_detector.select(
        *keys, "detector", F.posexplode("found").alias("number", "match")
    )
    end = F.sum(F.col("gap") + F.col("length")).over(
        tables.cumulative_window(["row", "detector"], ["number"])
    )
    kinds = F.array(*(F.lit(detector.kind) for detector in DETECTORS))
    return (
        matches.select(*keys, "detector", "number", "match.*")
        .withColumn("end", end)
        .filter(F.col("digest").isNotNull())
        .withColumns(
            {"start": F.col("end") - F.col("length"), "kind": kinds[F.col("detector")]}
        )
        .drop("number", "gap", "length")
    )
