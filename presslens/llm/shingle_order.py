"""Rank every word shingle in a corpus by document frequency.

A corpus has about as many shingles as words, and most occur once. One Spark row per shingle would
shuffle several times the corpus size, so shingles are shuffled as messages of packed arrays, one
per non-empty (block, hash range) pair:

1. A task shingles a block of documents and emits each distinct shingle in the block to its hash
   range as an eight-byte entry. A shingle that occurs in a third of all documents is therefore
   shuffled once per block, not once per document.
2. Each range sums its counts and returns the shared shingles to the blocks they came from.
3. Each block maps the results to its documents, using the document metadata (``roster``) that is
   passed through both shuffles.

A shingle is keyed by 52 bits of its hash. The other 12 bits of an entry, its slot, hold the index
of the only document in the block that contains it or, if the highest slot bit is set, the number
of documents in the block that contain it.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from presslens.llm import arrays, tables
from presslens.operators.grouping import get_shuffle_partitions

# Maximum input text per hash range, which bounds how much a task aggregates at once.
TEXT_BYTES_PER_RANGE = 8 << 20
_MIN_TEXT_BYTES_PER_TASK = 64 << 10
BITMAP_CELLS = 16

_SLOT_BITS = 12
_KEY_BITS = 64 - _SLOT_BITS
_SLOT = (1 << _SLOT_BITS) - 1
_COUNT_FLAG = 1 << (_SLOT_BITS - 1)
# Prime, so that the blocks of different tasks start at different partitions.
_BLOCKS_PER_TASK = 4_194_301
_LEVELS_PER_DOUBLING = 8

_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "size": pa.int64(), "digest": pa.binary()}
)
_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "range": pa.int64(),
        "entries": pa.binary(),
        "levels": pa.binary(),
        "roster": pa.list_(_DOCUMENT_TYPE),
    }
)
_SETS_SCHEMA = "doc_id long, size long, digest binary, node long, ranks array<long>, bitmap array<long>"


def build_ranked_shingle_sets(
    docs: DataFrame, shingle_words: int, min_shared: Fraction
) -> DataFrame:
    """Return each document's ``doc_id``, unique ``node``, and shingle set ``size`` and ``digest``.

    ``ranks`` holds the global ranks, rarest first, of the shingles shared with other documents, and
    ``bitmap`` holds the parity of their count per hash bucket. Both are empty if less than
    ``min_shared`` of the set is shared, and may be empty for any duplicate other than the one with
    the smallest node. An empty set has a null digest.
    """
    texts = tables.select_doc_texts(docs)
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_tasks = min(n_bytes // _MIN_TEXT_BYTES_PER_TASK + 1, get_shuffle_partitions(docs))
    n_ranges = n_tasks * (n_bytes // (n_tasks * TEXT_BYTES_PER_RANGE) + 1)
    emit_messages = partial(
        _emit_block_messages, shingle_words=shingle_words, n_ranges=n_ranges
    )

    def assign_ranks(parcels: pa.Table) -> pa.Table:
        return _assign_shingle_ranks(parcels, min_shared)

    def repartition_and_group(parcels: DataFrame, key: str) -> GroupedData:
        # Each task gets only a few large groups, so hash partitioning would cause skew.
        with_task = parcels.withColumn("task", (F.col(key) % n_tasks).cast("int"))
        return with_task.repartitionById(n_tasks, "task").groupBy("task", key)

    # Sort so that a retried task builds the same blocks regardless of input row order.
    messages = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        emit_messages, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    responses = repartition_and_group(messages, "range").applyInArrow(
        _count_range_frequencies, messages.schema
    )
    return repartition_and_group(responses, "block").applyInArrow(
        assign_ranks, _SETS_SCHEMA
    )


def _emit_block_messages(
    batches: Iterator[pa.RecordBatch], shingle_words: int, n_ranges: int
) -> Iterator[pa.RecordBatch]:
    blocks = arrays.blocks(batches, "text", max_rows=_COUNT_FLAG - 1)
    for block_id, block in enumerate(
        blocks, TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    ):
        postings, doc_metadata = _shingle_block(block, shingle_words)
        starts, counts = arrays.find_runs(postings >> _SLOT_BITS)
        keys = postings[starts] >> _SLOT_BITS
        count_entries = keys << _SLOT_BITS | _COUNT_FLAG | counts.view(np.uint64)
        entries = np.where(counts > 1, count_entries, postings[starts])
        range_ids = keys // math.ceil(2**_KEY_BITS / n_ranges)
        range_starts, range_lengths = arrays.find_runs(range_ids)
        yield _build_message_batch(
            block=np.full(len(range_starts), block_id),
            range=range_ids[range_starts],
            entries=arrays.to_binary_array(
                entries, arrays.counts_to_offsets(range_lengths)
            ),
        )
        multi_doc_postings = postings[np.repeat(counts > 1, counts)]
        yield _build_message_batch(
            block=[block_id],
            range=[block_id % n_ranges],
            entries=[multi_doc_postings.tobytes()],
            roster=arrays.to_list_array(doc_metadata, [len(block)]),
        )


def _shingle_block(
    block: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, pa.Array]:
    """Return sorted (shingle, document) postings for the distinct sets, and document metadata."""
    words = arrays.split_words(block["text"], arrays.AT_WHITE_SPACE)
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    hashes = arrays.hash_shingles(words, words.hashes(), shingle_words)
    hashes = hashes[arrays.concat_ranges(words.first[:-1], n_shingles)]
    slots = np.repeat(np.arange(len(block), dtype=np.uint64), n_shingles)
    postings = arrays.sorted_distinct(hashes << _SLOT_BITS | slots)

    doc_indices = _extract_slots(postings)
    keys = postings >> _SLOT_BITS
    sizes = np.bincount(doc_indices, minlength=len(block))
    digest_halves = np.zeros((2, len(block)), np.uint64)
    np.add.at(digest_halves[0], doc_indices, arrays.mix64(keys))
    np.add.at(digest_halves[1], doc_indices, arrays.mix64(~keys))
    digests = [
        pair.tobytes() if size else None for pair, size in zip(digest_halves.T, sizes)
    ]
    is_first_occurrence = np.zeros(len(block), bool)
    is_first_occurrence[np.unique(digest_halves, axis=1, return_index=True)[1]] = True
    columns = [block["doc_id"], pa.array(sizes), pa.array(digests, pa.binary())]
    return postings[is_first_occurrence[doc_indices]], pa.StructArray.from_arrays(
        columns, fields=_DOCUMENT_TYPE
    )


def _count_range_frequencies(parcels: pa.Table) -> pa.Table:
    """Aggregate one hash range and return each block's shared entries with frequency levels."""
    metadata_messages, parcels = _split_metadata_messages(
        parcels.select(_MESSAGE_SCHEMA.names)
    )
    data, offsets = arrays.get_text_buffers(parcels["entries"].combine_chunks())
    entries = data.view(np.uint64)
    order = np.argsort(entries)
    starts, lengths = arrays.find_runs(entries[order] >> _SLOT_BITS)
    prefix_sums = arrays.counts_to_offsets(
        np.maximum(_extract_slots(entries)[order] - _COUNT_FLAG, 1)
    )
    doc_freqs = np.empty(len(entries), np.int64)
    doc_freqs[order] = np.repeat(
        prefix_sums[starts + lengths] - prefix_sums[starts], lengths
    )

    shared_indices = np.flatnonzero(doc_freqs > 1)
    shared_offsets = np.searchsorted(shared_indices, offsets // entries.itemsize)
    levels = (_LEVELS_PER_DOUBLING * np.log2(doc_freqs[shared_indices])).astype(
        np.uint16
    )
    responses = _build_message_batch(
        block=parcels["block"].combine_chunks(),
        entries=arrays.to_binary_array(entries[shared_indices], shared_offsets),
        levels=arrays.to_binary_array(levels, shared_offsets),
    )
    return pa.concat_tables(
        [
            metadata_messages.cast(_MESSAGE_SCHEMA),
            pa.table(responses.filter(np.diff(shared_offsets) > 0)),
        ]
    )


def _assign_shingle_ranks(parcels: pa.Table, min_shared: Fraction) -> pa.Table:
    """Compute the ranks of the shared shingles for each document in a block."""
    metadata_message, responses = _split_metadata_messages(parcels)
    doc_metadata = pa.Table.from_struct_array(metadata_message["roster"][0].values)
    entries = _unpack_binary_column(responses, "entries", np.uint64)
    multi_doc_postings = _unpack_binary_column(metadata_message, "entries", np.uint64)
    order = np.argsort(entries)
    entries = entries[order]
    levels = _unpack_binary_column(responses, "levels", np.uint16)[order]
    postings = np.concatenate(
        [entries[_extract_slots(entries) < _COUNT_FLAG], multi_doc_postings]
    )

    n_shared = np.bincount(_extract_slots(postings), minlength=len(doc_metadata))
    sizes = doc_metadata["size"].to_numpy()
    n_shared[n_shared * min_shared.denominator < sizes * min_shared.numerator] = 0
    postings = postings[n_shared[_extract_slots(postings)] > 0]
    doc_indices = _extract_slots(postings)
    keys = postings >> _SLOT_BITS
    levels = levels[np.searchsorted(entries >> _SLOT_BITS, keys)]
    ranks = levels.astype(np.int64) << _KEY_BITS | keys.view(np.int64)
    bitmaps = np.zeros((len(doc_metadata), BITMAP_CELLS), np.int64)
    np.bitwise_xor.at(
        bitmaps, (doc_indices, (ranks >> 6) % BITMAP_CELLS), 1 << (ranks & 63)
    )
    return pa.table(
        {name: doc_metadata[name] for name in doc_metadata.column_names}
        | {
            "node": (metadata_message["block"][0].as_py() << _SLOT_BITS)
            + np.arange(len(doc_metadata)),
            "ranks": arrays.to_list_array(
                ranks[np.lexsort([ranks, doc_indices])], n_shared
            ),
            "bitmap": arrays.to_list_array(
                bitmaps[n_shared > 0].ravel(), BITMAP_CELLS * (n_shared > 0)
            ),
        }
    )


def _extract_slots(entries: np.ndarray) -> np.ndarray:
    return (entries & _SLOT).view(np.int64)


def _unpack_binary_column(parcels: pa.Table, column: str, dtype: type) -> np.ndarray:
    return arrays.get_text_buffers(parcels[column].combine_chunks())[0].view(dtype)


def _split_metadata_messages(parcels: pa.Table) -> tuple[pa.Table, pa.Table]:
    return parcels.filter(parcels["roster"].is_valid()), parcels.filter(
        parcels["roster"].is_null()
    )


def _build_message_batch(**columns: object) -> pa.RecordBatch:
    """Build a record batch with ``_MESSAGE_SCHEMA``, filling omitted columns with nulls."""
    nulls = [None] * len(columns["block"])
    values = [
        pa.array(columns.get(field.name, nulls), field.type)
        for field in _MESSAGE_SCHEMA
    ]
    return pa.record_batch(values, _MESSAGE_SCHEMA)
