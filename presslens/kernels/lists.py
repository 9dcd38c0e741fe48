"""Helpers for Arrow list columns of tokenized text."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, treating null as empty."""
    return lists.value_lengths().fill_null(0).to_numpy()


def cut(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), values
    )


def split_at_ascii(
    texts: pa.Array, is_word_char: Callable[[bytes], bool]
) -> pa.ListArray:
    """Tokenize each text, splitting on ASCII characters for which ``is_word_char`` is false."""
    byte_map = bytes(
        byte if byte > 0x7F or is_word_char(bytes([byte])) else 0x20
        for byte in range(256)
    )
    validity, offsets, data = texts.buffers()
    buffers = [validity, offsets, pa.py_buffer(data.to_pybytes().translate(byte_map))]
    normalized = pa.Array.from_buffers(
        texts.type, len(texts), buffers, offset=texts.offset
    )
    tokens = pc.ascii_split_whitespace(normalized)
    non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    row_indices = np.repeat(np.arange(len(texts)), lengths(tokens))[non_empty]
    return cut(
        tokens.flatten().filter(non_empty),
        np.bincount(row_indices, minlength=len(texts)),
    )


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_size: int
) -> Iterator[pa.Table]:
    """Rebatch whole rows, emitting a block once its ``column`` lists reach ``block_size`` items."""
    pending, remaining = [], block_size
    for batch in batches:
        while len(batch):
            cumulative_sizes = np.cumsum(np.maximum(lengths(batch[column]), 1))
            n_rows = min(
                int(np.searchsorted(cumulative_sizes, remaining)) + 1, len(batch)
            )
            pending.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining = remaining - cumulative_sizes[n_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining = [], block_size
    if pending:
        yield pa.Table.from_batches(pending)


def factorize_words(
    languages: pa.Array, texts: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each token and the index of each code's first occurrence.

    Each distinct (language, word) pair gets its own code, assigned in order of first occurrence.
    """
    word_ids = texts.flatten().dictionary_encode().indices.to_numpy()
    language_ids = languages.dictionary_encode(
        null_encoding="encode"
    ).indices.to_numpy()
    keys = np.repeat(language_ids.astype(np.int64) << 32, lengths(texts)) | word_ids
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return codes, np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
