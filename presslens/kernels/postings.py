"""Build positional postings for a block of articles and run phrase queries against them."""

from functools import cache

import numpy as np
import pyarrow as pa

from presslens.kernels.lists import cut, lengths, factorize_words

_POSITION_BITS = 32


def invert(texts: pa.Table) -> pa.RecordBatch:
    """Build one posting list per language and word, with each occurrence's article and position.

    The block ID is the ``row`` number of the block's first text.
    """
    languages = texts["language"].combine_chunks()
    words = texts["words"].combine_chunks()
    codes, first_pos = factorize_words(languages, words)
    sizes = lengths(words)
    row_indices = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    order = np.argsort(codes, kind="stable")
    codes, rows = codes[order], row_indices[order]
    positions = (order - (np.cumsum(sizes) - sizes)[rows]).astype(np.int32)
    is_first_in_article = (np.diff(codes, prepend=-1) != 0) | (
        np.diff(rows, prepend=-1) != 0
    )
    word_counts = np.bincount(codes)
    return pa.record_batch(
        {
            "language": languages.take(row_indices[first_pos]),
            "word": words.flatten().take(first_pos),
            "block": pa.repeat(texts["row"][0], len(first_pos)),
            "n_articles": np.bincount(codes[is_first_in_article]),
            "article_ids": cut(
                texts["article_id"].combine_chunks().take(rows), word_counts
            ),
            "places": cut(positions, word_counts),
        }
    )


def find_phrases(searches: pa.Table, postings: pa.Table) -> pa.Table:
    """Return the ``article_id`` and ``start`` of every ``language, phrase`` match in one block."""
    ids = postings["article_ids"].combine_chunks()
    positions = postings["places"].combine_chunks()
    articles = ids.flatten().dictionary_encode(null_encoding="encode")
    packed_positions = articles.indices.to_numpy().astype(np.int64) << _POSITION_BITS
    packed_positions |= positions.flatten().to_numpy()
    offsets = np.r_[0, np.cumsum(lengths(positions))]
    word_keys = zip(postings["language"].to_pylist(), postings["word"].to_pylist())
    word_slices = dict(zip(word_keys, map(slice, offsets, offsets[1:])))

    @cache
    def get_positions(language: str, word: str) -> np.ndarray:
        return np.sort(packed_positions[word_slices.get((language, word), slice(0))])

    phrases = zip(searches["language"].to_pylist(), searches["phrase"].to_pylist())
    matches = [
        _find_phrase_starts(
            [get_positions(language, word) for word in phrase.split(" ")]
        )
        for language, phrase in phrases
    ]
    rows, starts = np.divmod(
        np.concatenate([packed_positions[:0], *matches]), 1 << _POSITION_BITS
    )
    n_hits = np.fromiter(map(len, matches), np.int64)
    return (
        searches.select(["language", "phrase"])
        .take(np.repeat(np.arange(len(matches)), n_hits))
        .append_column("article_id", articles.dictionary.take(rows))
        .append_column("start", pa.array(starts, pa.int32()))
    )


def _find_phrase_starts(word_positions: list[np.ndarray]) -> np.ndarray:
    """Find phrase starts from each word's sorted positions, anchoring on the rarest word."""
    (anchor_offset, anchor_pos), *others = sorted(
        enumerate(word_positions), key=lambda item: len(item[1])
    )
    starts = anchor_pos - anchor_offset
    for offset, positions in others:
        expected = starts + offset
        starts = starts[
            positions.take(positions.searchsorted(expected), mode="clip") == expected
        ]
    return starts
