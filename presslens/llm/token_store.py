"""Store the token ids of a corpus as ORC files that support parallel scans and lookups by id.

A store is a directory with two ORC tables. ``documents`` holds one row per document, sorted by
``doc_id`` within and across files. The token ids in a stripe form one integer stream, which ORC
run-length encodes and bit-packs. Every row group has an index entry with its id range and a Bloom
filter, so a lookup of a few documents skips all other stripes and row groups. ``parts`` holds one
row per file with its starting token offset; it is written last and marks the store as complete.
"""

import zlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.llm import arrays, tables, tokens
from presslens.operators.joins import lookup
from presslens.sources import files

_DOCUMENTS_SCHEMA = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
_PARTS_SCHEMA = "part int, base long"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    n_files: int | None = None,
    stripe_bytes: int = 8 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write a new store at ``path``.

    Writes up to ``n_files`` files; by default Spark chooses the number. Texts are shuffled once,
    before tokenization, because token ids take more space than text. An existing store is never
    overwritten.

    Null or empty text is stored as ``end_id`` alone. Null ids sort first. Rows with duplicate ids
    are all stored, ordered by text. Empty input produces an empty store, and columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    encode = partial(
        _encode_batches, encoder=tokens.broadcast_encoder(spark, tokenizer_file, end_id)
    )
    sorted_docs = (
        tables.select_doc_texts(docs)
        .repartitionByRange(*([n_files] if n_files else []), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    sorted_docs.mapInArrow(encode, _DOCUMENTS_SCHEMA).write.options(**orc_options).orc(
        files.join(path, "documents")
    )

    part_totals = (
        _read_documents(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
    )
    base_offset = F.sum("total").over(tables.cumulative_window([], ["part"])) - F.col(
        "total"
    )
    part_totals.select("part", base_offset.alias("base")).write.orc(
        files.join(path, "parts")
    )


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` from a store, optionally filtered to ``doc_ids``.

    ``start`` is the document's global token offset. Files are split across tasks by stripe, and
    ``doc_ids`` or any later filter on ``doc_id`` is pushed down to the ORC indexes.
    """
    docs = _read_documents(spark, path)
    if doc_ids is not None:
        docs = docs.filter(F.col("doc_id").isin(list(doc_ids)))
    parts = spark.read.schema(_PARTS_SCHEMA).orc(files.join(path, "parts"))
    start = (F.col("base") + F.col("offset")).alias("start")
    return lookup(docs, parts, "part").select("doc_id", start, "n_tokens", "ids")


def ids_crc32(ids: Column | str) -> Column:
    """Compute the CRC-32 of an array of ids, encoded as little-endian unsigned 32-bit integers."""
    return F.arrow_udf(_compute_checksums, "long")(ids)


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).orc(files.join(path, "documents"))


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for block in arrays.blocks(batches, "text"):
        ids, counts = encoder.value.encode(block["text"])
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "part": block["part"],
                "offset": token_offset + arrays.counts_to_offsets(counts)[:-1],
                "n_tokens": counts,
                "ids": arrays.to_list_array(ids.astype(np.int32), counts),
            }
        )
        token_offset += len(ids)


def _compute_checksums(ids: pa.Array) -> pa.Array:
    values = ids.values.to_numpy().astype("<i4", copy=False)
    offsets = ids.offsets.to_pylist()
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
        pa.int64(),
    )
