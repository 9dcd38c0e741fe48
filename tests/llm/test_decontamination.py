"""Tests for benchmark contamination detection against a brute-force sliding-window reference."""

import hashlib
import re
from collections import defaultdict

import pytest

from presslens.llm import decontamination, queries
from presslens.sources.tables import literal_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, read_table_rows

PASSAGE = words(25, 1)
BENCHMARK_ITEMS = [
    (1, " ".join(PASSAGE)),
    (1, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[5:18])),
    (9, "Short, but whole: ITEM"),
    (2, "Solo"),
    (3, "pair of"),
    (4, "la " * 14),
    (5, "a b c d e f g h a b"),
    (6, "Élan ΣΊΣΥΦΟΣ"),
    (None, "nameless item text"),
    (7, None),
    (8, "?!"),
]
ROWS = [
    (1, " ".join(PASSAGE).upper()),
    (2, f"{random_text(5, 2)} {', '.join(PASSAGE[3:13])}\n{'-'.join(PASSAGE[5:20])}"),
    (3, " ".join(PASSAGE[:9])),
    (4, " ".join(PASSAGE[9:])),
    (5, " ".join([*PASSAGE[:7], "changed", *PASSAGE[8:16]])),
    (6, "short but whole item, short but whole. solo SOLO solos pair"),
    (7, "of " + "la " * 30 + "pair_of"),
    (8, "b c d e f g h a b c"),
    (9, "élan ΣΊΣΥΦΟΣ; Élan ΣΊΣΥΦΟΣ. Nameless item text"),
    (10, f"{random_text(400_000, 3)} {' '.join(PASSAGE[-10:])}"),
    *EDGE_CASE_ROWS,
]


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_contamination(rows, items, match_fn=None):
    ngrams_by_length = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        length = min(len(item_words := tokenize_words(text)), 10)
        for start in range(len(item_words) - length + 1 if item_words else 0):
            ngrams_by_length[length][item_words[start : start + length]].add(item_id)
    for doc_id, text in rows:
        doc_words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length, ngrams in ngrams_by_length.items():
            for start in range(len(doc_words) - length + 1):
                doc_ngram = doc_words[start : start + length]
                matches = (
                    [
                        candidate
                        for candidate in ngrams
                        if match_fn(candidate, doc_ngram)
                    ]
                    if match_fn
                    else {doc_ngram} & ngrams.keys()
                )
                for ngram in matches:
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(ngrams[ngram])
        yield doc_id, len(doc_words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def overlap(spark, rows, items, **kwargs):
    benchmark = with_conflicting_columns(
        literal_table(spark, items, "item_id long, text string")
    )
    result_df = decontamination.find_contamination(
        documents(spark, rows), benchmark, **kwargs
    )
    return result_df.drop("passages")


@pytest.mark.parametrize(
    ("rows", "items"),
    [(ROWS, BENCHMARK_ITEMS), ([], BENCHMARK_ITEMS), (EDGE_CASE_ROWS, [])],
)
def test_overlap_matches_brute_force(spark, rows, items):
    assert_same_rows(
        overlap(spark, rows, items), brute_force_contamination(rows, items)
    )


def test_overlap_is_unchanged_with_saturated_filter_and_no_broadcast(
    spark, beyond_limits, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 1)
    assert_same_rows(
        overlap(spark, ROWS[:9], BENCHMARK_ITEMS),
        brute_force_contamination(ROWS[:9], BENCHMARK_ITEMS),
    )


def test_partial_containment_finds_passages_with_a_changed_word(spark):
    def is_partial_match(item_ngram, doc_ngram):
        return 10 * sum(map(str.__eq__, item_ngram, doc_ngram)) >= 8 * len(item_ngram)

    expected = list(
        brute_force_contamination(ROWS[:9], BENCHMARK_ITEMS, is_partial_match)
    )
    assert expected[4][2] == 16
    assert_same_rows(
        overlap(spark, ROWS[:9], BENCHMARK_ITEMS, min_containment=0.8, shingle_words=1),
        expected,
    )


def test_benchmark_overlap_report_on_sample_data(spark, given_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(given_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"]) for row in read_table_rows(given_dir, "benchmark")
    ]
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            counts[2] > 0,
        )
        for *counts, ids in brute_force_contamination(rows, items)
    ]
    assert_same_rows(queries.benchmark_overlap(spark, given_dir), expected)
