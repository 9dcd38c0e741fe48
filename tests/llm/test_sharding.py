"""Tests for sharding: balanced sizes, contiguous slots and few cross-shard edges."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from presslens.llm import queries, sharding
from presslens.sources.tables import literal_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_rows


def assert_balanced_and_contiguous(assignments, n_shards, slack=0.0):
    loads, slots = Counter(), defaultdict(list)
    for row in assignments:
        loads[row.shard] += row.size or 0
        slots[row.shard].append(row.slot)
    assert set(slots) <= set(range(n_shards))
    assert all(
        sorted(indices) == list(range(len(indices))) for indices in slots.values()
    )
    max_size = max((row.size or 0 for row in assignments), default=0)
    assert all(
        load <= loads.total() / n_shards * (1 + slack) + max_size
        for load in loads.values()
    )


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(
    spark, beyond_limits
):
    texts = [random_text(20, 0)] * 400 + [
        random_text(5 + n % 30, n) for n in range(1, 600)
    ]
    texts += [random_text(15, 1000 + n % 60) for n in range(200)]
    rows = list(zip(random.Random(0).sample(range(5000), len(texts)), texts))
    assignments = sharding.shard_documents(documents(spark, rows), n_shards=8).collect()
    assert_balanced_and_contiguous(assignments, 8)
    shards_by_text = defaultdict(set)
    text_by_id = dict(rows)
    for row in assignments:
        shards_by_text[text_by_id[row.doc_id]].add(row.shard)
    assert len(assignments) == len(rows)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[0]
    ]


def test_communities_are_colocated_when_every_document_has_edges(spark):
    rng = random.Random(1)
    edges = [
        (n, n // 10 * 10 + rng.randrange(10), None)
        for n in range(1200)
        for _ in range(4)
    ]
    dangling_edges = [(1, None, 1.0), (1, 99_999, 5.0), (None, None, None)]
    nodes = [(n, 10) for n in range(1200)] + [(None, 3), (5, None)]
    docs = with_conflicting_columns(
        literal_table(spark, nodes, "doc_id long, size long")
    )
    edges_df = literal_table(
        spark, edges + dangling_edges, "a long, b long, weight double"
    )
    result_df = sharding.assign_shards(docs, edges_df, n_shards=6)
    assert result_df.columns == [*docs.columns, "shard", "slot"]
    assignments = result_df.collect()
    assert_balanced_and_contiguous(assignments, 6, slack=0.03)
    shard_by_id = {row.doc_id: row.shard for row in assignments}
    assert len(assignments) == len(nodes)
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b, _ in edges) < 0.2 * len(edges)


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (1, "é" * 3_000_000)], []], ids=["odd", "empty"]
)
def test_every_row_is_assigned_to_a_shard(spark, rows):
    assignments = sharding.shard_documents(documents(spark, rows)).collect()
    assert_balanced_and_contiguous(assignments, 24)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded]
    assert_same_rows((row[:3] for row in assignments), expected)


def test_full_shards_can_swap_but_not_exceed_quota():
    swap = [(0, 1, 0, 0, 5), (1, 0, 0, 0, 5)]
    approved, loads = sharding._approve_moves(
        [*swap, (2, 1, -3, 0, 1)], [10, 10, 10], quota=10
    )
    assert sorted(move[:2] for move in approved) == [(0, 1), (1, 0)] and loads == [
        10,
        10,
        10,
    ]


def test_sample_data_shards_are_balanced_and_colocate_duplicates(spark, given_dir):
    assignments = queries.document_shards(spark, given_dir).collect()
    assert_balanced_and_contiguous(assignments, 24)
    loads = [
        sum(row.size for row in assignments if row.shard == shard)
        for shard in range(24)
    ]
    assert max(loads) < 1.05 * min(loads)
    text_by_id = {
        row["doc_id"]: row["text"] for row in read_table_rows(given_dir, "documents")
    }
    assert sorted(row.doc_id for row in assignments) == sorted(text_by_id)
    assert len({(text_by_id[row.doc_id], row.shard) for row in assignments}) == len(
        set(text_by_id.values())
    )
