"""Tests for token encoding, ORC storage and sequence packing against full-text tokenization."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from presslens.llm import packing, queries, token_store, tokens
from presslens.session import session_settings
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_same_rows, physical_plan, read_table_rows

ROWS = (
    [(3 * n, random_text(n * 7 % 90, n)) for n in range(150)]
    + EDGE_CASE_ROWS
    + [(4, random_text(60_000, 1))]
)
FRAGMENTS = [
    *" \n\t\r.,'aZ9é×я気😀\u00a0\u0085\u2003\x1c",
    "'s",
    "  ",
    "the",
    "<|endoftext|>",
]


def vocabulary(name: str = tokens.DEFAULT_VOCABULARY) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(vocabulary())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=[tokens.DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = vocabulary(request.param)
    return tokens.Encoder(tokenizer_json, end_id=7), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_chunked_encoding_matches_full_text_encoding(both_encoders, texts):
    encoder, tokenizer = both_encoders
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def expected_token_stream(rows, encode):
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = encode(text)
        yield doc_id, start, len(ids), ids
        start += len(ids)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_token_store_round_trip_preserves_ids_and_order(spark, tmp_path, ids_of, rows):
    token_store.write_tokens(documents(spark, rows), str(tmp_path), n_files=4)
    assert_same_rows(
        token_store.read_tokens(spark, str(tmp_path)),
        expected_token_stream(rows, ids_of),
    )
    orc_tables = [
        pyarrow.orc.read_table(file)
        for file in sorted(tmp_path.glob("documents/*.orc"))
    ]
    stored_doc_ids = [
        doc_id for table in orc_tables for doc_id in table["doc_id"].to_pylist()
    ]
    assert stored_doc_ids == [row[0] for row in expected_token_stream(rows, ids_of)]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        token_store.write_tokens(documents(spark, rows), str(tmp_path))


def test_orc_stripes_are_read_in_parallel_and_pruned_by_index(spark, tmp_path):
    even_ids = spark.range(0, 40_000, 2).toDF("doc_id")
    docs = even_ids.withColumn("text", F.sha2(F.col("doc_id").cast("string"), 256))
    token_store.write_tokens(docs, str(tmp_path), n_files=1, stripe_bytes=1 << 16)
    (file,) = tmp_path.glob("documents/*.orc")
    assert pyarrow.orc.ORCFile(file).nstripes >= 4

    def count_scanned_rows(doc_id: int) -> int:
        result_df = token_store.read_tokens(spark, str(tmp_path), [doc_id])
        assert len(result_df.collect()) == 1 - doc_id % 2
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "200k",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, small_split_settings):
        tokens_df = token_store.read_tokens(spark, str(tmp_path))
        assert tokens_df.select(F.spark_partition_id()).distinct().count() >= 4
        assert count_scanned_rows(11_110) == 1000
        assert (
            count_scanned_rows(11_111) == 0
        ), "only the Bloom filter can rule out an id within range"


def test_stored_tokens_report_on_sample_data(spark, given_dir, ids_of):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(given_dir, "documents")
    ]
    expected = [
        (*row, zlib.crc32(np.array(ids, "<u4")))
        for *row, ids in expected_token_stream(rows, ids_of)
    ]
    assert_same_rows(queries.stored_tokens(spark, given_dir), expected)


@given(
    st.integers(1, 70).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_segment_tree_best_fit_matches_linear_search(case):
    capacity, lengths = case
    bin_loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_fit:
            bin_loads.remove(best_fit)
        bin_loads.append(best_fit + length)
    sequence_ids, _ = packing.best_fit_decreasing(np.array(lengths, int), capacity)
    assert sorted(np.bincount(sequence_ids, lengths)) == sorted(bin_loads)


def get_sequence_lengths(chunks) -> list[int]:
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_packs_each_token_once_and_splits_only_oversized_documents(
    spark, monkeypatch, ids_of, rows
):
    monkeypatch.setattr(packing, "MIN_PARTITION_BYTES", 1)
    packed_df = packing.pack_documents(
        documents(spark, rows), capacity=100, pool_tokens=500
    )
    assert "Exchange" not in physical_plan(packed_df)
    chunks = packed_df.collect()
    expected = [
        (doc_id, start, len(ids), ids[start : start + 100])
        for doc_id, _, _, ids in expected_token_stream(rows, ids_of)
        for start in range(0, len(ids), 100)
    ]
    actual = [
        (c.doc_id, c.start, c.doc_tokens, np.frombuffer(c.ids, "<u4").tolist())
        for c in chunks
    ]
    assert_same_rows(actual, expected)
    assert all(length <= 100 for length in get_sequence_lengths(chunks))


def test_packing_is_independent_of_input_order(spark):
    shuffled = random.Random(0).sample(ROWS[:-1], len(ROWS) - 1)
    assert_same_rows(
        *(
            packing.pack_documents(documents(spark, rows, 1))
            for rows in (ROWS[:-1], shuffled)
        )
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    for n_words, padded_length in [(3, 4), (4, 16), (15, 16)]:
        chunks = packing.pack_documents(
            documents(spark, [(1, " the" * n_words)]), capacity=16
        )
        (sequence,) = packing.assemble_sequences(
            chunks, capacity=16, pad_id=9
        ).collect()
        padding = [9] * (padded_length - n_words - 1)
        assert (
            np.frombuffer(sequence.ids, "<u4").tolist()
            == [262] * n_words + [0] + padding
        )
        assert sequence.lengths == [n_words + 1]


def test_packing_efficiency_on_sample_data(spark, given_dir, ids_of):
    lengths = get_sequence_lengths(queries.packed_pieces(spark, given_dir).collect())
    assert sum(lengths) == sum(
        len(ids_of(row["text"])) for row in read_table_rows(given_dir, "documents")
    )
    assert max(lengths) == 1024 and sum(lengths) > 0.985 * 1024 * len(lengths)
