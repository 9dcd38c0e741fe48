"""Find words and phrases that are distributionally similar to a lexicon's terms.

Words with similar meanings occur in similar contexts. The context words (cues) of the terms are
learned first, per language. Every other word is then scored by the context words around it, so a
synonym is found even if it never appears in the same article as a lexicon term.

Texts are materialized once as dictionary-encoded blocks. Word attributes are joined to the block
vocabularies and counts are aggregated per block, which avoids creating a row per token.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslens.functions.numbers import G_CRITICAL_VALUE, g_statistic
from presslens.functions.text import escape_regex, sort_by_length_desc, words
from presslens.kernels import neighbours
from presslens.kernels.lists import blocks
from presslens.operators.articles import distinct_article_texts
from presslens.operators.grouping import apply_cogrouped, top_k_per_group
from presslens.operators.joins import lookup
from presslens.operators.matching import TermMatcher, normalize_lexicon
from presslens.sources.workspace import materialize

# Texts are processed in blocks of about this many words to bound memory per task.
WORDS_PER_BLOCK = 1 << 20

# Pseudocount of occurrences with no context word nearby, which shrinks the scores of rare words.
_PRIOR_USES = 5

_WORD = ["language", "word"]
_TEXTS = """block long, language string, codes binary, term_places array<int>,
    new_words array<struct<word: string, code: int, n: long, n_near: long>>"""
_PULLS = "language string, word string, pull double"
_MEETINGS = "language string, word string, cue string, weight double, n long"
_PHRASES = "language string, word string, length int, candidate string, n_uses long"


def learn_related_terms(
    articles: DataFrame,
    lexicon: DataFrame,
    k: int = 20,
    reach: int = 5,
    max_words: int = 3,
    min_count: int = 3,
) -> DataFrame:
    """Return the top ``k`` new words or phrases per language by context similarity to the terms.

    The context window spans ``reach`` words on each side. A word that mostly occurs in one phrase
    of up to ``max_words`` is returned as that phrase. Columns: ``language, rank, candidate,
    n_uses``, ``score`` (context weight per occurrence, normalized so the lexicon terms score 1),
    and the ``closest_term`` with the cosine ``similarity`` of their context vectors.
    """
    terms = (
        normalize_lexicon(lexicon)
        .select("language", F.col("term").alias("word"))
        .distinct()
    )
    texts = materialize(
        _encode_blocks(_tokenize_articles(articles, lexicon), reach), "tokens"
    )
    count_aggs = [F.sum(column).alias(column) for column in ("n", "n_near")]
    word_counts = materialize(
        _build_block_vocabularies(texts).groupBy(_WORD).agg(*count_aggs), "words"
    )
    cues = materialize(
        _find_context_words(word_counts.join(terms, _WORD, "left_anti")), "cues"
    )
    associations = materialize(
        _compute_association_weights(texts, cues, reach), "pulls"
    )

    scored = _score_candidates(associations, word_counts, terms).filter(
        F.col("n") >= min_count
    )
    candidates = materialize(
        _select_top_candidates(scored.select(*_WORD, "n", "score"), k, max_words),
        "leads",
    )
    phrases = _expand_to_phrases(texts, candidates, max_words, min_count)
    deduplicated = top_k_per_group(
        phrases, ["language", "candidate"], [F.desc("score"), "word"], 1
    )
    top_k = top_k_per_group(
        deduplicated, ["language"], [F.desc("score"), "candidate"], k
    )
    top_k = materialize(top_k, "proposals")
    context_vectors = materialize(
        _build_context_vectors(texts, cues, top_k.select(_WORD).union(terms), reach),
        "company",
    )
    return top_k.join(
        _find_nearest_terms(context_vectors, top_k.select(_WORD), terms), _WORD, "left"
    ).select(
        "language", "rank", "candidate", "n_uses", "score", "closest_term", "similarity"
    )


def _tokenize_articles(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Split texts into ``tokens``, treating each matched term, inflected or not, as one token."""
    matcher = TermMatcher(lexicon)
    texts = distinct_article_texts(matcher.covered(articles))
    matches = matcher.find(texts, "plain_text", terms="plain_text")
    alternatives = F.array_append(
        F.transform(sort_by_length_desc(F.col("terms")), escape_regex), r"[\pL\pM]+"
    )
    token_pattern = F.concat(
        F.lit("("), F.array_join(alternatives, "|"), F.lit(r")[\pL\pM]*")
    )
    tokens = F.regexp_extract_all(F.lower("plain_text"), token_pattern, 1)
    return matches.select("language", "terms", tokens.alias("tokens"))


def _encode_blocks(texts: DataFrame, reach: int) -> DataFrame:
    """Dictionary-encode tokenized texts in blocks; see :func:`neighbours.encode` for the format."""
    words_per_block = WORDS_PER_BLOCK

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "tokens", words_per_block):
            yield neighbours.encode(block, reach)

    with_row_ids = texts.withColumn("row", F.monotonically_increasing_id())
    return with_row_ids.mapInArrow(encode_partition, _TEXTS)


def _build_block_vocabularies(texts: DataFrame) -> DataFrame:
    """Return each word's ``code``, count ``n`` and count near a term ``n_near``, per block."""
    return texts.select("block", "language", F.inline("new_words"))


def _apply_cooccurrence_kernel(
    texts: DataFrame,
    word_attrs: DataFrame,
    kernel: Callable[..., pa.Table],
    schema: str,
    window_size: int,
) -> DataFrame:
    """Apply a kernel to each block of texts, cogrouped with ``word_attrs`` keyed by ``code``."""
    # Each word has one row per block, so even the most frequent words do not skew the join.
    encoded_attrs = (
        _build_block_vocabularies(texts)
        .select("block", *_WORD, "code")
        .join(word_attrs, _WORD)
        .drop(*_WORD)
    )
    texts_with_vocab = texts.select("*", "new_words.word", "new_words.code").drop(
        "new_words"
    )
    return apply_cogrouped(texts_with_vocab, encoded_attrs, kernel, schema, window_size)


def _find_context_words(word_counts: DataFrame) -> DataFrame:
    """Find words that are significantly more frequent near terms; ``weight`` is the log lift."""
    n = F.col("n")
    n_near = F.col("n_near")
    rate = F.col("rate")
    base_rates = word_counts.groupBy("language").agg(
        (F.sum(n_near) / F.sum(n)).alias("rate")
    )
    scored = (
        lookup(word_counts.filter(n_near > 1), base_rates, "language")
        .withColumn("lift", F.try_divide(n_near / n, rate))
        .withColumn("evidence", g_statistic(n_near, n, rate))
        .filter((F.col("lift") > 1) & (F.col("evidence") > G_CRITICAL_VALUE))
    )
    return scored.select(*_WORD, F.log("lift").alias("weight"))


def _compute_association_weights(
    texts: DataFrame, cues: DataFrame, reach: int
) -> DataFrame:
    """Sum context word weights over each word's co-occurrences into its association, ``pull``.

    A context word near a term contributes only to that term. The other words in the window are
    collocates of the term, whereas a synonym would replace it.
    """
    partial_sums = _apply_cooccurrence_kernel(
        texts, cues, neighbours.pulls, _PULLS, reach
    )
    return partial_sums.groupBy(_WORD).agg(F.sum("pull").alias("pull"))


def _build_context_vectors(
    texts: DataFrame, cues: DataFrame, chosen: DataFrame, reach: int
) -> DataFrame:
    """Compute each ``chosen`` word's association weight (``pull``) per context word (``cue``)."""
    flagged = cues.join(chosen.withColumn("chosen", F.lit(True)), _WORD, "full")
    word_attrs = flagged.fillna({"weight": 0.0, "chosen": False})
    partial_counts = _apply_cooccurrence_kernel(
        texts, word_attrs, neighbours.meetings, _MEETINGS, reach
    )
    return partial_counts.groupBy(*_WORD, "cue").agg(
        (F.sum("n") * F.max("weight")).alias("pull")
    )


def _score_candidates(
    associations: DataFrame, word_counts: DataFrame, terms: DataFrame
) -> DataFrame:
    """Score words not in any term by association weight per occurrence, relative to the terms."""
    word_stats = word_counts.join(associations, _WORD)
    baselines = (
        word_stats.join(terms, _WORD, "left_semi")
        .groupBy("language")
        .agg((F.sum("pull") / F.sum("n")).alias("standard"))
    )
    term_and_tokens = F.array_append(words(F.col("word")), F.col("word"))
    lexicon_words = terms.withColumn("word", F.explode(term_and_tokens))
    score = F.col("pull") / (F.col("n") + _PRIOR_USES) / F.col("standard")
    candidates = word_stats.join(lexicon_words, _WORD, "left_anti")
    return lookup(candidates, baselines, "language").withColumn(
        "score", F.round(score, 9)
    )


def _select_top_candidates(scored: DataFrame, k: int, max_words: int) -> DataFrame:
    """Keep the words that could produce one of the top ``k`` results for their language.

    At most ``max_words`` words merge into one phrase, so the top ``k * max_words`` yield ``k``
    results that no lower-scoring word can displace. Ties at the cutoff are kept.
    """
    rank = F.rank().over(Window.partitionBy("language").orderBy(F.desc("score")))
    ranked = scored.withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= k * max(max_words, 1)).drop("rank")


def _expand_to_phrases(
    texts: DataFrame, candidates: DataFrame, max_words: int, min_count: int
) -> DataFrame:
    """Set ``candidate`` to the longest phrase covering most of a word's uses, else to the word."""
    if max_words < 2:
        return candidates.withColumns(
            {"candidate": F.col("word"), "n_uses": F.col("n")}
        )
    counts = (
        _apply_cooccurrence_kernel(
            texts, candidates.select(_WORD), neighbours.phrases, _PHRASES, max_words
        )
        .groupBy(*_WORD, "length", "candidate")
        .agg(F.sum("n_uses").alias("n_uses"))
        .filter(F.col("n_uses") >= min_count)
    )
    majority_phrases = lookup(counts, candidates, *_WORD, costly=True).filter(
        2 * F.col("n_uses") > F.col("n")
    )
    longest = top_k_per_group(
        majority_phrases, _WORD, [F.desc("length"), F.desc("n_uses"), "candidate"], 1
    )
    return candidates.join(
        longest.select(*_WORD, "candidate", "n_uses"), _WORD, "left"
    ).withColumns(
        {
            "candidate": F.coalesce("candidate", "word"),
            "n_uses": F.coalesce("n_uses", "n"),
        }
    )


def _find_nearest_terms(
    context_vectors: DataFrame, candidates: DataFrame, terms: DataFrame
) -> DataFrame:
    """Find each candidate's nearest term by cosine similarity of their context vectors."""

    def build_unit_vectors(target_words: DataFrame) -> DataFrame:
        associations = materialize(
            lookup(context_vectors, target_words, *_WORD, how="left_semi"), "pulls"
        )
        totals = associations.groupBy(_WORD).agg(F.sum("pull").alias("total"))
        # The square root keeps the most frequent context words from dominating.
        component = F.sqrt(F.col("pull") / F.col("total"))
        return lookup(associations, totals, *_WORD).select(*_WORD, "cue", component)

    candidate_vectors = build_unit_vectors(candidates).toDF(*_WORD, "cue", "own")
    term_vectors = build_unit_vectors(terms).toDF(
        "language", "closest_term", "cue", "other"
    )
    similarities = (
        lookup(term_vectors, candidate_vectors, "language", "cue")
        .groupBy(*_WORD, "closest_term")
        .agg(F.round(F.sum(F.col("own") * F.col("other")), 9).alias("similarity"))
    )
    return top_k_per_group(
        similarities, _WORD, [F.desc("similarity"), "closest_term"], 1
    ).drop("rank")
