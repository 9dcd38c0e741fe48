"""Tokenize full texts on executors with the ``tokenizers`` library."""

import os
import pickle
from array import array
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from presslens.llm import arrays

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# Each worker caches the ids of short segments up to this limit, with no eviction. Other segments
# are re-encoded.
MAX_CACHE_ENTRIES = 690_000
_MAX_CACHE_KEY_CHARS = 32
_PIECES_PER_CALL = 512

_SPLIT_BEFORE_CHARS = " \n.,"


def broadcast_encoder(spark: SparkSession, path: str | None, end_id: int) -> Broadcast:
    """Broadcast an :class:`Encoder`, loaded by default from a file in ``$TOKENIZER_DIR``.

    A worker process retains broadcast values, so its tasks share one encoder and its cache.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    tokenizer_file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    return spark.sparkContext.broadcast(
        _PickleByValue(Encoder(tokenizer_file.read_text("utf-8"), end_id))
    )


class _PickleByValue(NamedTuple):
    """Unpickles as ``value``, including its class, which a plain broadcast pickles by reference."""

    value: object

    def __reduce_ex__(self, protocol: int) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


class Encoder:
    """Produces the same ids as the tokenizer does for each full text, followed by ``end_id``.

    A byte-level tokenizer never merges across word boundaries. Texts are therefore split there and
    each distinct segment is encoded once, which is several times faster and keeps very long texts
    from exhausting memory. Other kinds of tokenizer receive unsplit texts.
    """

    def __init__(self, vocabulary: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _splits_at_word_boundaries(self._tokenizer)
        self._end_id = end_id
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the token count per text."""
        data, offsets = arrays.get_text_buffers(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = arrays.to_binary_array(data, boundaries).dictionary_encode()
        distinct_segments = (
            segments.dictionary.cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        packed_ids, id_offsets = arrays.get_text_buffers(
            self._ids_of(distinct_segments).take(segments.indices)
        )
        ids = packed_ids.view(np.uint32).astype(ID_TYPE, copy=False)
        id_offsets = id_offsets[np.searchsorted(boundaries, offsets)] // ids.itemsize
        return np.insert(ids, id_offsets[1:], self._end_id), np.diff(id_offsets) + 1

    def _ids_of(self, segments: list[str]) -> pa.Array:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        packed_ids = list(map(self._known.get, segments))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for indices in batched(cache_misses, _PIECES_PER_CALL):
            uncached = [segments[i] for i in indices]
            encodings = self._tokenizer.encode_batch_fast(
                uncached, add_special_tokens=False
            )
            cache_has_capacity = len(self._known) < MAX_CACHE_ENTRIES
            for i, segment, encoding in zip(indices, uncached, encodings):
                packed_ids[i] = array("I", encoding.ids).tobytes()
                if cache_has_capacity and len(segment) <= _MAX_CACHE_KEY_CHARS:
                    self._known[segment] = packed_ids[i]
        return pa.array(packed_ids, pa.large_binary())


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip or set(token.content) & set(_SPLIT_BEFORE_CHARS)
            for token in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where the pre-tokenizer regex is guaranteed to split.

    These are a space or line feed after printable ASCII or one of U+00C0 to U+07FF, and a full stop
    or comma after an ASCII letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_non_space = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    is_non_space[1:] |= (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] <= 0xDF)
    is_letter = (prev_bytes | 0x20) - ord("a") < 26
    is_space, is_line_feed, is_dot, is_comma = (
        next_bytes == byte for byte in _SPLIT_BEFORE_CHARS.encode()
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space & (is_space | is_line_feed) | is_letter & (
        is_dot | is_comma
    )
    return is_boundary
