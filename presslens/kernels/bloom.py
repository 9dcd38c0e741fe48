"""A Bloom filter over term prefixes, used as a prefilter for lexicons that do not fit in memory."""

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# In a large lexicon almost every short string is a term prefix, so filtering starts at this length.
_MIN_PREFIX_LENGTH = 5

# Whole texts are processed in chunks of about this size so the arrays stay in the CPU cache.
_BYTES_PER_CHUNK = 150_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_END_OF_TEXT = 0x110000
_END_OF_TERM_PROBES = range(_END_OF_TEXT + 1, _END_OF_TEXT + 8)


def compute_bloom_bits(
    languages: pa.Array, terms: pa.Array, address_bits: int
) -> np.ndarray:
    """Return the bit indices to set: one per term prefix, plus several for the end of each term."""
    chars, positions = _to_code_points(terms.to_pylist())
    hashes, bits = _hash_languages(languages.to_pylist()), []
    while len(positions):
        hashes = _extend_hashes(hashes, chars[positions])
        positions = positions + 1
        at_end = chars[positions] == _END_OF_TEXT
        bits += [
            hashes,
            *(_extend_hashes(hashes[at_end], probe) for probe in _END_OF_TERM_PROBES),
        ]
        hashes, positions = hashes[~at_end], positions[~at_end]
    return (np.concatenate(bits) >> (64 - address_bits)).astype(np.int64)


def find_candidate_terms(
    languages: pa.Array, texts: pa.Array, sieve: np.ndarray, term_lengths: set[int]
) -> pa.Array:
    """Return each text's distinct lowercased substrings that pass the Bloom filter as full terms.

    There are no false negatives and few false positives. ``sieve`` is the filter's bit array and
    ``term_lengths`` is the set of term lengths in the lexicon.
    """
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // _BYTES_PER_CHUNK
    )
    chunk_bounds = [*np.unique(chunk_ids, return_index=True)[1], len(texts)]
    candidates = []
    for start, stop in pairwise(chunk_bounds):
        chunk_columns = (
            column[start:stop].to_pylist() for column in (languages, texts)
        )
        candidates += _find_chunk_candidates(*chunk_columns, sieve, term_lengths)
    return pa.array(candidates, pa.list_(pa.string()))


def _find_chunk_candidates(
    languages: list[str | None],
    texts: list[str | None],
    sieve: np.ndarray,
    term_lengths: set[int],
) -> list[list[str]]:
    """Scan from all start positions at once, pruning those whose prefix fails the Bloom filter."""
    address_shift = 64 - (8 * len(sieve) - 1).bit_length()

    def probe_filter(hashes: np.ndarray) -> np.ndarray:
        bit = (hashes >> address_shift).view(np.int64)
        return np.flatnonzero(
            (sieve.take(bit >> 3) >> (bit.astype(np.uint8) & 7) & 1).view(bool)
        )

    lowercased = [(text or "").lower() for text in texts]
    chars, text_starts = _to_code_points(lowercased)
    hashes = np.repeat(
        _hash_languages(languages), np.diff(text_starts, append=len(chars))
    )
    positions = np.arange(len(chars))
    chars = np.pad(chars, (0, max(term_lengths)), constant_values=_END_OF_TEXT)
    candidates = [set() for _ in texts]
    for length in range(1, max(term_lengths) + 1):
        shifted = chars[length - 1 :]
        hashes ^= (
            shifted.take(positions)
            if length > _MIN_PREFIX_LENGTH
            else shifted[: len(positions)]
        )
        hashes *= _HASH_MULTIPLIER
        if length >= _MIN_PREFIX_LENGTH:
            prefix_hits = probe_filter(hashes)
            hashes, positions = hashes.take(prefix_hits), positions.take(prefix_hits)
        if not len(positions):
            break
        if length not in term_lengths:
            continue
        term_hashes, term_starts = hashes, positions
        for probe in _END_OF_TERM_PROBES:
            if len(term_hashes):
                term_hits = probe_filter(_extend_hashes(term_hashes, probe))
                term_hashes = term_hashes.take(term_hits)
                term_starts = term_starts.take(term_hits)
        rows = np.searchsorted(text_starts, term_starts, side="right") - 1
        for row, start in zip(
            rows.tolist(), (term_starts - text_starts[rows]).tolist()
        ):
            candidates[row].add(lowercased[row][start : start + length])
    return [sorted(substrings) for substrings in candidates]


def _to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated code points and start offsets. A non-Unicode sentinel ends each text."""
    lengths = np.array([len(text) + 1 for text in texts])
    ends = np.cumsum(lengths)
    chars = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    chars[ends - 1] = _END_OF_TEXT
    return chars, ends - lengths


def _hash_languages(languages: list[str | None]) -> np.ndarray:
    seeds = np.array(
        [zlib.crc32((code or "").encode()) for code in languages], np.uint64
    )
    return _extend_hashes(seeds, _END_OF_TEXT)


def _extend_hashes(hashes: np.ndarray, chars: np.ndarray | int) -> np.ndarray:
    return (hashes ^ chars) * _HASH_MULTIPLIER
