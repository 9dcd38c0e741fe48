"""Match article text against the lexicon terms for the article's language.

This step dominates the runtime of a topic analysis. It runs in the file scan tasks, reads each text
once regardless of the number of terms, and emits only the matches. Spark has no built-in
multi-pattern search, and ``rlike`` or ``contains`` would take one pass over the text per term.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from presslens.functions.text import extract_term_contexts
from presslens.kernels import bloom, search
from presslens.operators.joins import lookup
from presslens.sources.workspace import materialize

# An automaton uses about 80 bytes per character in every Python worker.
MAX_BROADCAST_TERMS = 50_000
MAX_BROADCAST_CHARS = 1_000_000

# The Bloom filter used for larger lexicons is capped at 2**30 bits (128 MiB).
MAX_SIEVE_ADDRESS_BITS = 30
_SIEVE_BITS_PER_CHAR = 8

_MAX_LISTED_LANGUAGES = 1000


def normalize_lexicon(lexicon: DataFrame) -> DataFrame:
    """Keep rows with a non-null language and a non-empty term, and lowercase both columns."""
    valid = lexicon.filter(F.col("language").isNotNull() & (F.col("term") != ""))
    return valid.withColumns({"language": F.lower("language"), "term": F.lower("term")})


def filter_lexicon_languages(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Filter articles to the languages in ``terms``. Short lists are pushed down to the scan."""
    languages = terms.select("language").distinct()
    collected = [language for (language,) in languages.take(_MAX_LISTED_LANGUAGES + 1)]
    if len(collected) <= _MAX_LISTED_LANGUAGES:
        return articles.filter(F.col("language").isin(sorted(collected)))
    return lookup(articles, languages, "language", how="left_semi")


class TermMatcher:
    """Match lexicon terms as literal substrings, case-insensitively in any script.

    Matches are reported using the lexicon's ``label`` column, by default the lowercased term.

    A lexicon within the broadcast limits is broadcast and matched without a shuffle. For a larger
    one, only a bounded-size Bloom filter is broadcast; the few candidate substrings that pass it
    are joined to the lexicon to remove false positives. Both strategies are exact.
    """

    def __init__(self, lexicon: DataFrame, label: str = "term"):
        entries = normalize_lexicon(lexicon).select(
            "language", "term", F.col(label).alias("label")
        )
        self._stored, collected = None, _collect_if_small(entries)
        if collected is None:
            # The lexicon may fit the broadcast limits once deduplicated.
            entries = materialize(entries.distinct(), "terms")
            collected = _collect_if_small(entries)
        if collected is None:
            self._stored = entries
            search_udf = _build_bloom_search(entries)
        else:
            self._languages = sorted({entry.language for entry in collected})
            search_udf = _build_automaton_search(lexicon.sparkSession, collected)
        # The UDF is deterministic. The flag only stops the optimizer from duplicating it in filters.
        self._search = search_udf.asNondeterministic()

    def covered(self, articles: DataFrame) -> DataFrame:
        """Filter articles to the languages covered by the lexicon."""
        if self._stored is None:
            return articles.filter(F.col("language").isin(self._languages))
        return filter_lexicon_languages(articles, self._stored)

    def find(
        self, articles: DataFrame, *keep_cols: Column | str, **texts: Column | str
    ) -> DataFrame:
        """Return ``language``, ``keep_cols`` and an array of matches for each keyword in ``texts``.

        ``find(articles, "year", terms="plain_text")`` returns ``language, year, terms``. The arrays
        are sorted, deduplicated and never null, and every input row is preserved.
        """
        return self._find(articles, keep_cols, texts, keep_misses=True)

    def hits(
        self, articles: DataFrame, *keep_cols: Column | str, **texts: Column | str
    ) -> DataFrame:
        """Like :meth:`find`, but return only rows with at least one match."""
        return self._find(self.covered(articles), keep_cols, texts, keep_misses=False)

    def flag(
        self,
        articles: DataFrame,
        *keep_cols: Column | str,
        text: Column | str = "plain_text",
    ) -> DataFrame:
        """Return ``language``, ``keep_cols`` and ``on_topic``, true if the text contains a term."""
        matches = self.find(articles, *keep_cols, on_topic=text)
        return matches.withColumn("on_topic", F.size("on_topic") > 0)

    def pattern_hits(
        self,
        articles: DataFrame,
        keep_cols: Sequence[str],
        folded_text: Column,
        is_hit: Column,
    ) -> DataFrame:
        """Return ``language`` and ``keep_cols`` for rows matching the regex label of a found term.

        Labels are evaluated against ``folded_text``. A regex match must contain its term and be no
        longer than its label. Rows where ``is_hit`` is true are always included. Full article text
        never leaves the task that reads it; with a large lexicon, only excerpts around the
        candidate terms do.
        """
        matches = self._search("language", "plain_text").alias("finds")
        searched = articles.select(
            "language", *keep_cols, "plain_text", is_hit.alias("is_hit"), matches
        )
        if self._stored is None:
            has_match = F.exists(
                "finds", lambda pattern: F.regexp_like(folded_text, pattern)
            )
            return searched.filter(F.col("is_hit") | has_match).select(
                "language", *keep_cols
            )

        context_chars = self._stored.agg(
            F.max(F.length("label") + F.length("term"))
        ).first()[0]
        excerpts = F.transform(
            "finds",
            lambda term: extract_term_contexts(folded_text, term, context_chars),
        )
        candidates = searched.filter(
            F.col("is_hit") | (F.size("finds") > 0)
        ).withColumns(
            {
                "finds": F.arrays_zip("finds", excerpts),
                "row": F.monotonically_increasing_id(),
            }
        )
        candidates = materialize(candidates.drop("plain_text"), "sifted")
        exploded = candidates.select(
            "row", "language", F.inline("finds").alias("term", "excerpt")
        )
        with_patterns = lookup(exploded, self._stored, "language", "term")
        matched_ids = with_patterns.filter(F.regexp_like("excerpt", "label")).select(
            "row"
        )
        hit_ids = matched_ids.union(candidates.filter("is_hit").select("row"))
        return candidates.join(hit_ids, "row", "left_semi").select(
            "language", *keep_cols
        )

    def _find(
        self, articles: DataFrame, keep_cols: Sequence, texts: dict, keep_misses: bool
    ) -> DataFrame:
        match_cols = [
            self._search("language", text).alias(name) for name, text in texts.items()
        ]
        is_hit = F.size(F.concat(*texts)) > 0
        keep_row = is_hit | F.lit(keep_misses)
        searched = articles.select("language", *keep_cols, *match_cols).filter(keep_row)
        if self._stored is None:
            return searched
        # Generated row IDs are only stable once materialized.
        candidates = materialize(
            searched.withColumn("row", F.monotonically_increasing_id()), "sifted"
        )
        confirmed = candidates.filter(is_hit)
        for name in texts:
            labels = self._confirm(candidates, name)
            confirmed = confirmed.drop(name).join(labels, "row", "left")
            confirmed = confirmed.withColumn(name, F.coalesce(name, F.array()))
        return (
            confirmed.unionByName(candidates.filter(~is_hit))
            .select(searched.columns)
            .filter(keep_row)
        )

    def _confirm(self, candidates: DataFrame, name: str) -> DataFrame:
        exploded = candidates.select("row", "language", F.explode(name).alias("term"))
        return (
            lookup(exploded, self._stored, "language", "term")
            .groupBy("row")
            .agg(F.sort_array(F.collect_set("label")).alias(name))
        )


def _collect_if_small(entries: DataFrame) -> list[Row] | None:
    rows = entries.take(MAX_BROADCAST_TERMS + 1)
    n_chars = sum(len(entry.term) for entry in rows)
    return (
        rows
        if len(rows) <= MAX_BROADCAST_TERMS and n_chars <= MAX_BROADCAST_CHARS
        else None
    )


def _build_automaton_search(spark: SparkSession, entries: Sequence[Row]) -> Callable:
    lexicon: dict[str, dict[str, set[str]]] = {}
    for language, term, label in entries:
        lexicon.setdefault(language, {}).setdefault(term, set()).add(label)
    # The empty dict is a per-worker automaton cache with the same lifetime as the broadcast.
    lexicon_broadcast = spark.sparkContext.broadcast((lexicon, {}))

    @F.arrow_udf("array<string>")
    def find_labels(languages: pa.Array, texts: pa.Array) -> pa.Array:
        return search.find_labels(languages, texts, *lexicon_broadcast.value)

    return find_labels


def _build_bloom_search(terms: DataFrame) -> Callable:
    n_chars, lengths = terms.agg(
        F.sum(F.length("term")), F.collect_set(F.length("term"))
    ).first()
    address_bits = max(n_chars * _SIEVE_BITS_PER_CHAR, 1024).bit_length()
    bloom_filter = _build_bloom_filter(terms, min(address_bits, MAX_SIEVE_ADDRESS_BITS))
    bloom_broadcast = terms.sparkSession.sparkContext.broadcast(bloom_filter)

    @F.arrow_udf("array<string>")
    def find_candidates(languages: pa.Array, texts: pa.Array) -> pa.Array:
        return bloom.find_candidate_terms(
            languages, texts, bloom_broadcast.value, set(lengths)
        )

    return find_candidates


def _build_bloom_filter(terms: DataFrame, address_bits: int) -> np.ndarray:
    """Build a Bloom filter of ``2**address_bits`` bits over all term prefixes, as a byte array."""

    def compute_bit_indices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bit_indices = bloom.compute_bloom_bits(
                batch["language"], batch["term"], address_bits
            )
            yield pa.record_batch({"bit": bit_indices})

    word_masks = (
        terms.select("language", "term")
        .mapInArrow(compute_bit_indices, "bit long")
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("mask"))
        .toArrow()
    )
    words = np.zeros(2**address_bits // 64, "<i8")
    words[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    return words.view(np.uint8)
