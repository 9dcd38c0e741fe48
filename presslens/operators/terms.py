"""Lexicon diagnostics: term match counts, contexts, co-occurrence and candidate terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.functions.text import count_occurrences, contains_whole_word, words
from presslens.operators.articles import filter_not_null
from presslens.operators.grouping import count_by, top_k_per_group
from presslens.operators.joins import lookup
from presslens.operators.matching import TermMatcher, normalize_lexicon
from presslens.sources.workspace import materialize


def term_hit_counts(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count articles where each term matches as a substring, a whole word, or the only term."""
    counts = (
        _find_term_mentions(articles, lexicon)
        .groupBy("language", "term")
        .agg(
            F.count("*").alias("n_articles"),
            F.count_if(contains_whole_word(F.col("text"), F.col("term"))).alias(
                "n_whole_word"
            ),
            F.count_if(F.col("n_terms") == 1).alias("n_sole"),
        )
    )
    terms = normalize_lexicon(lexicon).select("language", "term").distinct()
    return terms.join(counts, ["language", "term"], "left").fillna(0)


def term_contexts(
    articles: DataFrame, lexicon: DataFrame, margin: int = 40
) -> DataFrame:
    """Return each term's first occurrence per article, with ``margin`` characters on each side."""
    text = F.col("text")
    term = F.col("term")
    position = F.col("first_position")
    start = F.greatest(position - margin, F.lit(1))
    return (
        _find_term_mentions(articles, lexicon, "article_id")
        .withColumn("first_position", F.position(term, text))
        .select(
            "article_id",
            term,
            position,
            count_occurrences(text, term).alias("n_mentions"),
            F.substr(text, start, position + F.length(term) + margin - start).alias(
                "context"
            ),
        )
        .distinct()
    )


def term_cooccurrence(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count the articles containing each pair of terms and compute the pair's lift.

    Articles are pre-aggregated by their set of matched terms. Pairs are then generated from the
    distinct sets, so their number scales with the lexicon rather than the corpus.
    """
    matcher = TermMatcher(lexicon)
    matches = matcher.find(matcher.covered(articles), terms="plain_text")
    term_sets = materialize(count_by(matches, "language", "terms"), "term-sets")
    exploded = term_sets.select("*", F.posexplode("terms").alias("nth", "term_a"))
    later_terms = F.slice("terms", F.col("nth") + 2, F.size("terms"))
    pairs = (
        exploded.withColumn("term_b", F.explode(later_terms))
        .groupBy("language", "term_a", "term_b")
        .agg(F.sum("n").alias("n_both"))
    )
    term_counts = exploded.groupBy("language", "term_a").agg(F.sum("n"))
    pairs = lookup(
        pairs, term_counts.toDF("language", "term_a", "n_a"), "language", "term_a"
    )
    pairs = lookup(
        pairs, term_counts.toDF("language", "term_b", "n_b"), "language", "term_b"
    )
    pairs = lookup(
        pairs, term_sets.groupBy("language").agg(F.sum("n").alias("n_all")), "language"
    )
    lift = F.col("n_both") / F.col("n_a") * F.col("n_all") / F.col("n_b")
    return pairs.select("language", "term_a", "term_b", "n_both", lift.alias("lift"))


def lexicon_candidates(
    articles: DataFrame, lexicon: DataFrame, k: int = 20, min_hits: int = 3
) -> DataFrame:
    """Return the ``k`` non-lexicon words most associated with on-topic articles per language."""
    matcher = TermMatcher(lexicon)
    flagged = matcher.flag(
        matcher.covered(filter_not_null(articles, "plain_text")), "plain_text"
    )
    lexicon_words = normalize_lexicon(lexicon).withColumn(
        "word", F.explode(words(F.col("term")))
    )
    candidates = (
        flagged.withColumn(
            "word", F.explode(F.array_distinct(words(F.col("plain_text"))))
        )
        .groupBy("language", "word")
        .agg(
            F.count_if("on_topic").alias("n_topic"),
            F.count_if(~F.col("on_topic")).alias("n_other"),
        )
        .filter(F.col("n_topic") >= min_hits)
        .join(lexicon_words, ["language", "word"], "left_anti")
        .withColumn("score", (F.col("n_topic") + 1) / (F.col("n_other") + 1))
    )
    top_candidates = top_k_per_group(
        candidates, ["language"], [F.desc("score"), "word"], k
    )
    return top_candidates.select(
        "language", "rank", "word", "n_topic", "n_other", "score"
    )


def _find_term_mentions(
    articles: DataFrame, lexicon: DataFrame, *cols: str
) -> DataFrame:
    """Return one row per article and matched ``term``, with lowercased ``text`` and ``n_terms``."""
    hits = TermMatcher(lexicon).hits(articles, *cols, "plain_text", terms="plain_text")
    lowered = hits.withColumns(
        {"text": F.lower("plain_text"), "n_terms": F.size("terms")}
    )
    return lowered.select(
        "language", *cols, "text", "n_terms", F.explode("terms").alias("term")
    )
