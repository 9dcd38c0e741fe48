"""Matching of lexicon terms as regular expressions."""

import re
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from presslens.functions.text import escape_regex, sort_by_length_desc
from presslens.operators.articles import with_partition_year
from presslens.operators.grouping import count_by
from presslens.operators.joins import lookup
from presslens.operators.matching import (
    TermMatcher,
    filter_lexicon_languages,
    normalize_lexicon,
)

# Regex syntax other than dots and plain groups. Terms that use it cannot be prefiltered, because
# no literal substring is guaranteed to appear in a match.
_FREE_FORM = r"[\\^$|?*+\[\]{}]"
_SELF_CONTAINED = re.compile(r"\\[1-9k]|\(\?")
_IGNORE_CASE = "(?i)"

# Maximum number of free-form patterns to inline in the query; larger sets are joined to articles.
MAX_LISTED_PATTERNS = 5000


def compile_lexicon(lexicon: DataFrame) -> DataFrame:
    """Build one case-insensitive alternation of unescaped terms per language, for other tools."""
    alternatives = F.array_join(F.sort_array("terms"), ")|(")
    return (
        normalize_lexicon(lexicon)
        .filter(F.col("language") != "")
        .groupBy("language")
        .agg(F.collect_set("term").alias("terms"))
        .select(
            "language",
            F.size("terms").cast("long").alias("n_terms"),
            F.concat(F.lit("(?i)("), alternatives, F.lit(")")).alias("pattern"),
        )
    )


def topic_counts(
    articles: DataFrame,
    lexicon: DataFrame,
    unicode_case: bool = False,
    literal: bool = False,
) -> DataFrame:
    """Count articles that match a term in their own language, per partition year and language.

    Terms match anywhere, including inside words. Unless ``literal`` is set, they are treated as
    regular expressions and invalid ones are ignored. Case-insensitive matching covers only ASCII
    letters unless ``unicode_case`` is set.
    """
    matched = filter_matching_articles(
        with_partition_year(articles), lexicon, ["year"], unicode_case, literal
    )
    counts = count_by(matched, "year", "language", into="no_climate_articles")
    return counts.select("year", "no_climate_articles", "language")


def filter_matching_articles(
    articles: DataFrame,
    lexicon: DataFrame,
    keep_cols: list[str],
    unicode_case: bool = False,
    literal: bool = False,
) -> DataFrame:
    """Return ``language`` and ``keep_cols`` for the articles that match any term.

    Regular expressions are slow, so texts are prefiltered on a literal substring of each term, and
    the term's regex runs only on texts that contain that substring.
    """
    patterns = _prepare_patterns(lexicon, literal)
    matcher = TermMatcher(patterns, label="pattern")
    text = F.col("plain_text")
    lower_text = (
        F.lower(text)
        if unicode_case
        else F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    free_form = patterns.filter(F.col("term") == "")
    inline_patterns = free_form.take(MAX_LISTED_PATTERNS + 1)
    articles = (
        filter_lexicon_languages(articles, patterns)
        if inline_patterns
        else matcher.covered(articles)
    )
    if len(inline_patterns) <= MAX_LISTED_PATTERNS:
        return matcher.pattern_hits(
            articles, keep_cols, lower_text, _matches_any(lower_text, inline_patterns)
        )
    free_form_by_language = free_form.groupBy("language").agg(
        F.collect_set("pattern").alias("always")
    )
    has_match = F.exists("always", lambda pattern: F.regexp_like(lower_text, pattern))
    return matcher.pattern_hits(
        lookup(articles, free_form_by_language, "language", how="left"),
        keep_cols,
        lower_text,
        has_match,
    )


def _matches_any(text: Column, patterns: list[Row]) -> Column:
    """Return whether any pattern for the row's language matches, compiling each regex only once.

    Patterns are merged into one alternation per language. Those that may contain backreferences
    are evaluated separately, because merging would renumber their capture groups.
    """
    alternations = defaultdict(set)
    for language, _, pattern in patterns:
        is_standalone = _SELF_CONTAINED.search(pattern, len(_IGNORE_CASE))
        alternations[language, pattern if is_standalone else ""].add(pattern)
    conditions = [
        (F.col("language") == language) & text.rlike("|".join(sorted(alternatives)))
        for (language, _), alternatives in sorted(alternations.items())
    ]
    return F.array_contains(F.array(F.lit(False), *conditions), True)


def _prepare_patterns(lexicon: DataFrame, literal: bool) -> DataFrame:
    """Convert each valid term to a ``pattern``, with its required literal substring as ``term``."""
    term = F.col("term")
    pattern = escape_regex(term) if literal else term
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    )
    return (
        normalize_lexicon(lexicon)
        .filter(compiled.isNotNull())
        .select(
            "language",
            (term if literal else _longest_literal(term)).alias("term"),
            F.concat(F.lit(_IGNORE_CASE), pattern).alias("pattern"),
        )
    )


def _longest_literal(pattern: Column) -> Column:
    literals = F.split(F.translate(pattern, "()", ""), r"\.")
    return F.when(pattern.rlike(_FREE_FORM), "").otherwise(
        sort_by_length_desc(literals)[0]
    )
