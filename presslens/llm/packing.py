"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, into full-length chunks and a remainder (Ding et
al., "Fewer Truncations Improve Language Modeling", 2024). Remainders and short documents are placed
longest first, each in the open sequence with the least free space that still fits it.

A few thousand chunks are enough for best fit to leave almost no padding. Each task therefore packs
its own partition in pools of bounded size, so no shuffle is needed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.llm import arrays, tables, tokens

# Smaller input partitions are merged so that each task has enough chunks to pack efficiently.
MIN_PARTITION_BYTES = 2 << 20

_PIECES = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, "
    "sequence_id long, offset long"
)
_SEQUENCE_BITS_PER_TASK = 32
_PIECES_PER_BATCH = 1024


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    pool_tokens: int = 8_000_000,
) -> DataFrame:
    """Tokenize each ``text`` without truncation, append ``end_id``, and pack into sequences.

    Returns one row per chunk: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens``, the chunk's ``ids`` as little-endian 32-bit integers, and its ``sequence_id``
    and ``offset``. A sequence holds at most ``capacity`` contiguous tokens. Each task buffers about
    ``pool_tokens`` tokens in memory before packing them.

    Null or empty text produces a chunk containing only ``end_id``. All rows are packed, including
    those with null or duplicate ids. Chunks of equal length are placed in ``doc_id`` order. Empty
    input produces empty output, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = tokens.broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)
    pack = partial(
        _pack_partition, encoder=encoder, capacity=capacity, pool_tokens=pool_tokens
    )
    texts = tables.merge_small_partitions(
        tables.select_doc_texts(docs), MIN_PARTITION_BYTES
    )
    # Sort so that a retried task produces the same sequences regardless of input row order.
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(pack, _PIECES)


def assemble_sequences(
    chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into ``sequence_id, ids, lengths``; ``lengths`` is for attention masking.

    ``ids`` is padded to ``capacity``, unless the sequence's length is a power of two.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").cast("int").alias("n_tokens")
    )
    ids = F.aggregate("pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk.ids))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, tokens.ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(ids, padded_length * tokens.ID_TYPE.itemsize, padding).alias("ids"),
        F.col("pieces.length").alias("lengths"),
    )


class OpenSequences:
    """A max segment tree that indexes open sequences by their free space.

    Leaf ``i`` stores ``i`` if some sequence has exactly that much free space, and zero otherwise.
    An internal node stores the maximum of its children, so one descent finds the best fit.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence_id: int, free_space: int) -> None:
        """Add a sequence that can hold ``free_space`` more tokens."""
        self._by_room[free_space].append(sequence_id)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best fit for ``length`` as ``(sequence_id, free_space)``, or return ``None``."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._first_leaf
        sequence_id = self._by_room[free_space].pop()
        self._refresh(free_space)
        return sequence_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        max_free_space = free_space if self._by_room[free_space] else 0
        while node and self._most_room[node] != max_free_space:
            self._most_room[node] = max_free_space
            max_free_space = max(max_free_space, self._most_room[node ^ 1])
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based sequence id and the offset assigned to each chunk."""
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    open_sequences = OpenSequences(capacity)
    n_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        sequence_id, free_space = open_sequences.take_tightest(length) or (
            n_sequences,
            capacity,
        )
        n_sequences = max(n_sequences, sequence_id + 1)
        sequence_ids[i], offsets[i] = sequence_id, capacity - free_space
        open_sequences.add(sequence_id, free_space - length)
    return sequence_ids, offsets


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast,
    capacity: int,
    pool_tokens: int,
) -> Iterator[pa.RecordBatch]:
    chunks = (
        _encode_and_split(block, encoder.value, capacity)
        for block in arrays.blocks(batches, "text")
    )
    next_id = TaskContext.get().partitionId() << _SEQUENCE_BITS_PER_TASK
    for pool in _iter_pools(chunks, capacity, pool_tokens):
        sequence_ids, offsets = best_fit_decreasing(pool["length"].to_numpy(), capacity)
        packed = pool.append_column("sequence_id", pa.array(next_id + sequence_ids))
        yield from packed.append_column("offset", pa.array(offsets)).to_batches(
            _PIECES_PER_BATCH
        )
        next_id += int(sequence_ids.max(initial=-1)) + 1


def _encode_and_split(
    block: pa.RecordBatch, encoder: tokens.Encoder, capacity: int
) -> pa.Table:
    """Tokenize documents and split each into full-length chunks and at most one remainder."""
    ids, token_counts = encoder.encode(block["text"])
    n_chunks = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(block)), n_chunks)
    starts = capacity * arrays.concat_ranges(np.zeros_like(n_chunks), n_chunks)
    lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
    return pa.table(
        {
            "doc_id": block["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": arrays.to_binary_array(ids, arrays.counts_to_offsets(lengths)),
        }
    )


def _iter_pools(
    chunks: Iterator[pa.Table], capacity: int, pool_tokens: int
) -> Iterator[pa.Table]:
    """Yield full-length chunks immediately and the rest in pools of about ``pool_tokens``."""
    buffer, buffered_tokens = [], 0
    for table in chunks:
        lengths = table["length"].to_numpy()
        yield table.filter(lengths == capacity)
        buffer.append(table.filter(lengths < capacity))
        buffered_tokens += lengths[lengths < capacity].sum()
        if buffered_tokens >= pool_tokens:
            yield pa.concat_tables(buffer)
            buffer, buffered_tokens = [], 0
    if buffer:
        yield pa.concat_tables(buffer)
