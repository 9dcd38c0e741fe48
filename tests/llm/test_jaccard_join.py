"""Tests for near-duplicate clustering against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import pytest

from presslens.llm import arrays, jaccard_join, linking, queries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    expected_component_ids,
    words,
)
from tests.support import assert_same_rows, read_table_rows


def shingles(text, width=5):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_jaccard_clusters(rows, percent=75, width=5):
    ids = [row[0] for row in rows]
    sets = [shingles(row[1], width) for row in rows]

    def is_similar(a, b):
        return (overlap := len(a & b)) and 100 * overlap >= percent * (
            len(a) + len(b) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(sets[a], sets[b])
    ]
    return list(zip(ids, map(len, sets), expected_component_ids(ids, edges)))


def make_near_threshold_texts(seed):
    """Generate rows by repeatedly editing texts, so many pairs are near the Jaccard threshold."""
    rng = random.Random(seed)
    texts = [words(length, seed + length) for length in (40, 70, 120)]
    for i in range(300):
        text = list(rng.choice(texts))
        for _ in range(rng.randint(0, 4)):
            pos = rng.randrange(len(text))
            text[pos : pos + rng.randint(0, 2)] = words(
                rng.randint(0, 2), i, vocabulary=3
            )
        texts.append(text)
    return [
        (doc_id, " ".join(text))
        for doc_id, text in zip(rng.sample(range(999), 999), texts)
    ]


def test_clusters_match_brute_force_and_similarities_are_exact(spark):
    chain_words = words(200, 9)
    long_words = words(150_000, 8)
    rows = make_near_threshold_texts(1) + EDGE_CASE_ROWS
    rows += [(1000 + n, " ".join(chain_words[5 * n : 5 * n + 50])) for n in range(30)]
    rows += [
        (2000, "a b c d e f g h"),
        (2001, "A b\tc d\ne f  G"),
        (2002, "a b c d e f"),
    ]
    rows += [(2003, "Two  words"), (2004, "two words"), (2005, "É"), (2006, "é")]
    rows += [
        (3000, " ".join(long_words)),
        (3001, " ".join(long_words[30_000:])),
        (3002, " ".join(long_words[:9999])),
    ]
    result = jaccard_join.find_near_duplicates(documents(spark, rows))
    expected = brute_force_jaccard_clusters(rows)
    assert (2001, 3, 2000) in expected, "a similarity of exactly 0.75 links"
    assert_same_rows(result.groups, expected)

    shingles_by_id = {doc_id: shingles(text) for doc_id, text in rows}
    for edge in result.links.collect():
        left = shingles_by_id[edge.doc_id]
        right = shingles_by_id[edge.other_id]
        assert edge.overlap == len(left & right) and edge.jaccard == edge.overlap / len(
            left | right
        )


def test_clusters_are_unchanged_with_small_blocks_tiles_and_repeated_hubs(
    spark, beyond_limits, monkeypatch
):
    monkeypatch.setattr(arrays, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(linking, "TILE_SIDE", 7)
    monkeypatch.setattr(linking, "FEW_COMPARISONS", 0)
    monkeypatch.setattr(linking, "FEW_COMPARISONS_PER_POSTING", 0)
    monkeypatch.setattr(linking, "_PATIENCE", 2)
    monkeypatch.setattr(linking.graphs, "EDGES_PER_RUN", 1_000_000)
    rows = make_near_threshold_texts(2)
    result = jaccard_join.find_near_duplicates(
        documents(spark, rows), 0.9, shingle_words=3, n_fragments=3
    )
    assert_same_rows(
        result.groups, brute_force_jaccard_clusters(rows, percent=90, width=3)
    )


def test_all_links_lists_distinct_set_pairs_and_counts_matches_per_row(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "TILE_SIDE", 7)
    rows = make_near_threshold_texts(3) + EDGE_CASE_ROWS
    sets = [(doc_id, shingles(text)) for doc_id, text in rows]

    def is_similar(left, right):
        return bool(left) and 4 * len(left & right) >= 3 * len(left | right)

    def get_representative_and_degree(doc_id, shingle_set):
        duplicate_ids = [
            other_id for other_id, other in sets if shingle_set and other == shingle_set
        ]
        degree = sum(is_similar(shingle_set, other) for _, other in sets) - bool(
            shingle_set
        )
        return min(set(duplicate_ids) - {None}, default=doc_id), degree

    result = jaccard_join.find_near_duplicates(documents(spark, rows), all_links=True)
    expected = [
        (*cluster, *get_representative_and_degree(*row))
        for cluster, row in zip(brute_force_jaccard_clusters(rows), sets)
    ]
    columns = ["doc_id", "n_shingles", "component_id", "representative_id", "n_links"]
    assert_same_rows(result.groups.select(columns), expected)

    distinct = {
        row[3]: shingle_set for row, (_, shingle_set) in zip(expected, sets) if row[4]
    }
    expected_pairs = [
        (a, b)
        for a, b in combinations(sorted(distinct), 2)
        if is_similar(distinct[a], distinct[b])
    ]
    actual_pairs = result.links.select("doc_id", "other_id").collect()
    assert sorted(tuple(sorted(pair)) for pair in actual_pairs) == expected_pairs

    empty_result = jaccard_join.find_near_duplicates(
        documents(spark, []), all_links=True
    )
    assert empty_result.groups.isEmpty() and empty_result.links.isEmpty()


def test_large_cluster_is_found_without_verifying_all_pairs(spark, monkeypatch):
    pair_counts = []
    verify = jaccard_join._sum_partial_overlaps

    def count_and_verify(pairs, **kwargs):
        pair_counts.append(pairs.count())
        return verify(pairs, **kwargs)

    monkeypatch.setattr(jaccard_join, "_sum_partial_overlaps", count_and_verify)
    rows = [(n, f"{random_text(80, 0)} variant {n}") for n in range(2000)]
    rows += [
        (2000 + n, f"{random_text(20, n + 5)} {random_text(70, 1)}")
        for n in range(2000)
    ]
    clusters = jaccard_join.find_near_duplicates(
        documents(spark, rows)
    ).groups.collect()
    assert all(
        row.component_id == (0 if row.doc_id < 2000 else row.doc_id) for row in clusters
    )
    assert sum(pair_counts) < 2 * 2000


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_handles_empty_input_and_empty_texts(spark, rows):
    assert_same_rows(
        jaccard_join.find_near_duplicates(documents(spark, rows)).groups,
        brute_force_jaccard_clusters(rows),
    )


def test_near_duplicate_report_on_sample_data(spark, given_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(given_dir, "documents")
    ]
    assert_same_rows(
        queries.near_copy_groups(spark, given_dir), brute_force_jaccard_clusters(rows)
    )
