"""Tests for edit-distance fingerprints. The texts are synthetic and deliberately corrupted."""

import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from presslens.llm import edit_embedding, fingerprints
from presslens.llm.edit_embedding import RandomWalk, edit_distance
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    expected_component_ids,
)
from tests.support import assert_same_rows, physical_plan

WALK = RandomWalk(seed=0, n_bands=8, band_width=16)


def apply_random_edits(text, n_edits, seed):
    rng = random.Random(seed)
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(
            [text[pos + 1 :], "#" + text[pos:], "#" + text[pos + 1 :]]
        )
    return text


@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 12))
def test_bounded_edit_distance_matches_full_levenshtein(left, right, limit):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_char != right_char),
                )
            )
    assert edit_distance(left, right, limit) == (row[-1] if row[-1] <= limit else None)


@pytest.mark.parametrize("n_words", [0, 1, 9, 700])
def test_fingerprint_samples_match_naive_random_walk(monkeypatch, n_words):
    monkeypatch.setattr(edit_embedding, "_CHARS_PER_LEG", 37)
    text = random_text(n_words, 1).encode()
    embedding = bytearray()
    pos = 0
    while pos < len(text):
        advances = WALK._stays[text[pos]][len(embedding) % edit_embedding._PERIOD] == 1
        embedding.append(text[pos])
        pos += advances
    fingerprint = WALK.fingerprint(text.decode())
    assert fingerprint.samples == embedding[:: 2**fingerprint.scale]


def test_random_walks_resynchronize_after_insertions_and_deletions():
    texts = [random_text(300, seed) for seed in range(60)]
    originals = [WALK.fingerprint(text) for text in texts]
    similarities = [
        a.likeness(WALK.fingerprint("#" + apply_random_edits(text, 2, 0)))
        for a, text in zip(originals, texts)
    ]
    # Resynchronization time is long-tailed, so a few texts score far below the median similarity.
    assert sorted(similarities)[30] > 0.95 and sorted(similarities)[6] > 0.75
    assert max(a.likeness(b) for a, b in zip(originals, originals[1:])) < 0.3


def test_fingerprints_are_comparable_across_scale_boundary():
    shorter, longer = (
        WALK.fingerprint(random_text(400, 0)[:length]) for length in (1024, 1025)
    )
    assert shorter.scale + 1 == longer.scale and shorter.likeness(longer) > 0.95


def test_compare_texts_handles_edge_cases_without_shuffle(spark):
    rows = [*EDGE_CASE_ROWS, (1, random_text(300_000, 0))]
    docs = documents(spark, rows).withColumns(
        {"copy": F.col("text"), "back": F.reverse("text")}
    )
    result_df = fingerprints.compare_texts(docs, ["text", "copy", "back"])
    assert "Exchange" not in physical_plan(result_df) and set(result_df.columns) == set(
        docs.columns
    )
    actual = result_df.collect()
    expected = [
        (doc_id, str(WALK.fingerprint(text or "")), 1.0, 8, 0) for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, *row["copy"]) for row in actual], expected)
    assert all(
        row.back.likeness < 0.3 and row.back.n_edits is None
        for row in actual
        if row.doc_id == 1
    )
    assert fingerprints.compare_texts(documents(spark, [])).collect() == []


def test_near_duplicates_by_edit_distance_match_brute_force(spark):
    texts = [
        apply_random_edits(random_text(250 + n // 4, n // 4), n % 4, n)
        for n in range(80)
    ]
    texts += [
        apply_random_edits(texts[0], 40, 0),
        random_text(400, 99)[:1023],
        random_text(400, 99)[:1026],
        None,
        "",
    ]
    rows = [*enumerate(texts), (None, texts[5]), (3, texts[3])]
    pairs = combinations(enumerate(text or "" for _, text in rows), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if edit_distance(left, right, 6) is not None
    ]
    ids = [doc_id for doc_id, _ in rows]
    result = fingerprints.find_near_duplicates_by_edit_distance(
        documents(spark, rows), max_edits=6
    )
    assert_same_rows(result.groups, zip(ids, expected_component_ids(ids, edges)))
    assert (
        fingerprints.find_near_duplicates_by_edit_distance(
            documents(spark, [])
        ).groups.collect()
        == []
    )
