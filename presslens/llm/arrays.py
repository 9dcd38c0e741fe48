"""Vectorized tokenization and shingling on the byte buffers of an Arrow batch."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are processed in blocks of about this size to bound working memory per task.
BLOCK_BYTES = 2 << 20

_SPACE = 0x20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _build_normalization_table(is_separator) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps separators to spaces."""
    all_bytes = (bytes([value]) for value in range(256))
    return b"".join(b" " if is_separator(byte) else byte.lower() for byte in all_bytes)


# Tokenization modes: split on ASCII whitespace, or on any non-alphanumeric ASCII character.
AT_WHITE_SPACE = _build_normalization_table(bytes.isspace)
AT_PUNCTUATION = _build_normalization_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)


class TokenizedTexts(NamedTuple):
    """Word spans for a batch of texts, in order. Text ``i`` starts at word index ``first[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def passages(self, begin: np.ndarray, end: np.ndarray) -> pa.Array:
        """Return the normalized text of each word range ``[begin, end)``; none may be empty."""
        starts = self.starts[begin]
        lengths = self.ends[end - 1] - starts
        return to_binary_array(
            self.data[concat_ranges(starts, lengths)], counts_to_offsets(lengths)
        ).cast("string")


def blocks(
    batches: Iterable[pa.RecordBatch], text_col: str, max_rows: int = 2048
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``BLOCK_BYTES`` of text, or one oversized text."""
    for batch in batches:
        _, offsets = get_text_buffers(batch[text_col])
        start = 0
        while start < len(batch):
            max_end = (
                np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, side="right") - 1
            )
            length = int(np.clip(max_end - start, 1, max_rows))
            yield batch.slice(start, length)
            start += length


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap consecutive slices of an array as Arrow binary values without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Split an array into consecutive Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``counts`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; sorting is faster than hashing with few duplicates."""
    values = np.sort(values)
    return values[find_runs(values)[0]]


def split_words(texts: pa.Array, normalization_table: bytes) -> TokenizedTexts:
    """Tokenize each text using the ``AT_WHITE_SPACE`` or ``AT_PUNCTUATION`` table."""
    raw, offsets = get_text_buffers(texts)
    data = np.frombuffer(raw.tobytes().translate(normalization_table), np.uint8)
    in_word = np.concatenate([[False], data != _SPACE, [False]])
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span of any length, in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return mix64(
            (uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * _GOLDEN
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    np.add.at(
        hashes,
        span_ids,
        hash_chunks(starts[span_ids] + offsets, lengths[span_ids] - offsets),
    )
    return hashes


def hash_shingles(words: TokenizedTexts, hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word shingle starting at each word, truncated at the end of its text."""
    remaining = np.repeat(words.first[1:], words.counts) - np.arange(len(hashes))
    combined = hashes.copy()
    for step in range(1, width):
        combined *= _GOLDEN
        np.add(
            combined[:-step],
            hashes[step:],
            out=combined[:-step],
            where=remaining[:-step] > step,
        )
    return mix64(combined)
