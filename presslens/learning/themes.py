"""Discover themes within a topic's coverage, for all languages at once.

A theme is a set of words that co-occur in the same articles. Articles and words are co-clustered
on sparse (article, word) pairs: each word is assigned to the theme where it is most significantly
overrepresented, and each article to the theme with the highest total word weight. Both steps are
joins and aggregations over the full vocabulary, so no language has to fit in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslens.functions.numbers import G_CRITICAL_VALUE, g_statistic
from presslens.functions.text import tokens, remove_terms
from presslens.operators.articles import with_partition_year, distinct_article_texts
from presslens.operators.grouping import count_by, top_k_per_group
from presslens.operators.joins import lookup
from presslens.operators.matching import TermMatcher
from presslens.sources.workspace import materialize

# Theme ID for articles that contain no words from any other theme.
UNASSIGNED = 0

# Words in more than this fraction of a language's articles are treated as stop words.
_MAX_WORD_SHARE = 0.4
_MIN_WORD_ARTICLES = 3

# A single word cannot define a theme, so an article must match at least two during fitting.
_MIN_MEMBERSHIP_WORDS = 2

_WORD_KEY = ["language", "word"]
_THEME_KEY = ["language", "theme"]
_ARTICLE_KEY = ["article_id", "language"]


def discover_themes(
    articles: DataFrame,
    lexicon: DataFrame,
    n_themes: int = 6,
    n_iterations: int = 4,
    n_top_words: int = 8,
) -> DataFrame:
    """Return up to ``n_themes`` themes per language, with their weight in each partition year.

    Themes are built from all words in a language's on-topic articles, excluding lexicon terms and
    stop words. Every on-topic record belongs to exactly one theme, which may be ``UNASSIGNED``.
    Columns: ``language, theme, top_words, year, n_articles`` and ``weight``, the theme's share of
    the on-topic articles for that language and year.
    """
    matcher = TermMatcher(lexicon)
    records = distinct_article_texts(
        matcher.covered(with_partition_year(articles)), "year"
    )
    matches = matcher.hits(
        records, "article_id", "year", "plain_text", terms="plain_text"
    )
    non_term_words = F.array_distinct(
        tokens(remove_terms(F.col("plain_text"), F.col("terms")))
    )
    texts = materialize(
        matches.select("language", "year", "article_id", non_term_words.alias("words")),
        "words",
    )
    article_words = materialize(_build_article_word_pairs(texts), "uses")

    # Initialize themes by MinHash: articles with the same minimum word hash share a theme.
    assignments = article_words.groupBy(_ARTICLE_KEY).agg(
        F.min(F.xxhash64("word")).alias("theme")
    )
    assignments = materialize(assignments, "members")
    for _ in range(n_iterations):
        word_themes = _assign_word_themes(article_words, assignments)
        assignments = materialize(
            _assign_article_themes(article_words, word_themes, _MIN_MEMBERSHIP_WORDS),
            "members",
        )
    by_size = [F.desc("n"), "theme"]
    top_themes = top_k_per_group(
        count_by(assignments, *_THEME_KEY), ["language"], by_size, n_themes
    )
    renumbered = lookup(assignments, top_themes, *_THEME_KEY).withColumn(
        "theme", F.col("rank")
    )
    word_themes = _assign_word_themes(
        article_words, renumbered.select(assignments.columns)
    )

    top_words = (
        top_k_per_group(
            word_themes, _THEME_KEY, [F.desc("evidence"), "word"], n_top_words
        )
        .groupBy(_THEME_KEY)
        .agg(
            F.expr("listagg(word, ' ') WITHIN GROUP (ORDER BY rank)").alias("top_words")
        )
    )
    assigned = texts.join(
        _assign_article_themes(article_words, word_themes, 1), _ARTICLE_KEY, "left"
    )
    yearly_counts = count_by(
        assigned.fillna(UNASSIGNED, "theme"), *_THEME_KEY, "year", into="n_articles"
    )
    weight = F.col("n_articles") / F.sum("n_articles").over(
        Window.partitionBy("language", "year")
    )
    return yearly_counts.join(top_words, _THEME_KEY, "left").select(
        *_THEME_KEY, "top_words", "year", "n_articles", weight.alias("weight")
    )


def _build_article_word_pairs(texts: DataFrame) -> DataFrame:
    """Build (article, word) pairs with document frequency ``n_uses`` and per-language ``share``."""
    pairs = texts.select(*_ARTICLE_KEY, F.explode("words").alias("word"))
    text_counts = count_by(texts, "language", into="n_texts")
    word_counts = lookup(
        count_by(pairs, *_WORD_KEY, into="n_uses"), text_counts, "language", costly=True
    )
    in_frequency_range = F.col("n_uses").between(
        _MIN_WORD_ARTICLES, _MAX_WORD_SHARE * F.col("n_texts")
    )
    vocabulary = materialize(word_counts.filter(in_frequency_range), "vocabulary")
    totals = vocabulary.groupBy("language").agg(F.sum("n_uses").alias("total"))
    share = (F.col("n_uses") / F.col("total")).alias("share")
    return lookup(
        pairs,
        lookup(vocabulary, totals, "language").select(*_WORD_KEY, "n_uses", share),
        *_WORD_KEY
    )


def _assign_word_themes(article_words: DataFrame, assignments: DataFrame) -> DataFrame:
    """Assign each word to the ``theme`` where it is most significantly overrepresented, if any.

    ``evidence`` is the G statistic and ``pull`` is the word's association weight.
    """
    counts = count_by(
        article_words.join(assignments, _ARTICLE_KEY),
        *_WORD_KEY,
        "theme",
        "n_uses",
        "share"
    )
    counts = materialize(counts, "theme-counts")
    theme_sizes = counts.groupBy(_THEME_KEY).agg(F.sum("n").alias("size"))
    n = F.col("n")
    n_uses = F.col("n_uses")
    expected = F.col("size") * F.col("share")
    g_score = F.when(n > expected + 1, g_statistic(n, n_uses, expected / n_uses))
    weight = F.sqrt(F.col("evidence") / n_uses).cast("decimal(8, 6)").alias("pull")
    best_themes = (
        lookup(counts.filter(n > 1), theme_sizes, *_THEME_KEY)
        .withColumn("evidence", g_score)
        .filter(F.col("evidence") > G_CRITICAL_VALUE)
        .groupBy(_WORD_KEY)
        .agg(F.max(F.struct("evidence", "theme", weight)).alias("best"))
    )
    return materialize(best_themes.select(*_WORD_KEY, "best.*"), "theme-words")


def _assign_article_themes(
    article_words: DataFrame, word_themes: DataFrame, min_words: int
) -> DataFrame:
    """Assign each article to its highest-weighted ``theme`` with at least ``min_words`` matches."""
    return (
        lookup(article_words, word_themes, *_WORD_KEY)
        .groupBy(*_ARTICLE_KEY, "theme")
        .agg(F.sum("pull").alias("pull"), F.count("*").alias("n"))
        .filter(F.col("n") >= min_words)
        .groupBy(_ARTICLE_KEY)
        .agg(F.max(F.struct("pull", "theme"))["theme"].alias("theme"))
    )
