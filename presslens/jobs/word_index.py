"""A positional inverted index of the corpus, so lexicon changes do not require a full text scan.

Each task indexes its own articles block by block, which avoids shuffling word occurrences.
``postings`` has one row per word and block, with the article ID and position of every occurrence.
Its files are sorted by word, so small queries read only the Parquet pages containing their words.
``words`` holds the document frequency of each word.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.functions.text import delimit_search_tokens, tokenize_for_search
from presslens.kernels.lists import blocks, split_at_ascii
from presslens.kernels.postings import find_phrases, invert
from presslens.operators.articles import filter_not_null, deduplicate_by_article_id
from presslens.operators.grouping import apply_cogrouped
from presslens.operators.joins import lookup
from presslens.sources import files
from presslens.sources.tables import save_table
from presslens.sources.workspace import materialize

# Maximum number of distinct query words to push down to the file scan as a filter.
MAX_PUSHED_WORDS = 200

# Articles are indexed in blocks of about this many words to bound memory usage per task.
WORDS_PER_BLOCK = 1 << 20

_POSTINGS = """language string, word string, block long, n_articles long,
    article_ids array<long>, places array<int>"""
_HITS = "language string, phrase string, article_id long, start int"
_WORD = ["language", "word"]
_SEARCH = ["language", "phrase"]


def build_index(articles: DataFrame, index: str) -> DataFrame:
    """Index the bodies of the deduplicated articles and return the index's ``words`` table."""
    block_size = WORDS_PER_BLOCK

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (
            batch.append_column("words", split_at_ascii(batch["text"], bytes.isalnum))
            for batch in batches
        )
        return map(invert, blocks(tokenized, "words", block_size))

    bodies = filter_not_null(articles, "plain_text").select(
        "article_id", "language", "plain_text"
    )
    texts = deduplicate_by_article_id(bodies, "language", "plain_text").select(
        F.monotonically_increasing_id().alias("row"),
        "language",
        "article_id",
        delimit_search_tokens(F.col("plain_text")).alias("text"),
    )
    postings = texts.mapInArrow(build_postings, _POSTINGS).sortWithinPartitions(
        "word", "language"
    )
    saved_postings = save_table(
        postings, files.join(index, "postings"), compression="zstd"
    )
    doc_freqs = saved_postings.groupBy(_WORD).agg(
        F.sum("n_articles").alias("n_articles")
    )
    return save_table(doc_freqs, files.join(index, "words"))


def search_index(index: str, searches: DataFrame) -> DataFrame:
    """Run a phrase query for each ``language, term``, ignoring punctuation between words.

    Returns one row per query and matching article: ``language, phrase, article_id``, ``n_hits``
    (including overlapping matches) and ``first_pos``, the zero-based word offset of the first match.
    Matching is anchored on each phrase's rarest word, so common words cause no fan-out.
    """
    phrase = F.array_join(tokenize_for_search(F.col("term")), " ")
    phrases = (
        filter_not_null(searches, "language")
        .select(F.lower("language"), phrase)
        .toDF(*_SEARCH)
    )
    tokens = materialize(
        _explode_phrase_words(phrases.filter(F.col("phrase") != "").distinct()),
        "searches",
    )
    query_words = [
        word for (word,) in tokens.select("word").distinct().take(MAX_PUSHED_WORDS + 1)
    ]

    def read_matching_rows(table: str, *columns: str) -> DataFrame:
        path = files.join(index, table)
        df = searches.sparkSession.read.parquet(path).select(*_WORD, *columns)
        if len(query_words) <= MAX_PUSHED_WORDS:
            df = df.filter(F.col("word").isin(query_words))
        matched = lookup(df, tokens.select(_WORD).distinct(), *_WORD, how="left_semi")
        return materialize(matched, table)

    postings = read_matching_rows("postings", "block", "article_ids", "places")
    doc_freqs = read_matching_rows("words", "n_articles")
    rarest_word = F.min(F.struct("n_articles", "word"))["word"].alias("word")
    anchors = (
        lookup(tokens, doc_freqs, *_WORD, how="left").groupBy(_SEARCH).agg(rarest_word)
    )
    candidates = lookup(postings.select(*_WORD, "block"), anchors, *_WORD).select(
        *_SEARCH, "block"
    )
    return (
        apply_cogrouped(candidates, postings, find_phrases, _HITS)
        .groupBy(*_SEARCH, "article_id")
        .agg(
            F.count_distinct("start").alias("n_hits"), F.min("start").alias("first_pos")
        )
    )


def _explode_phrase_words(phrases: DataFrame) -> DataFrame:
    return phrases.select(
        "*", F.posexplode(F.split("phrase", " ")).alias("nth", "word")
    )
