"""Tests for term matching kernels and Spark operators, with small and oversized lexicons."""

import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from presslens.kernels import bloom, search
from presslens.operators import matching, patterns
from presslens.operators.matching import TermMatcher
from presslens.plans import shares, topics
from presslens.sources import workspace
from tests import plain
from tests.support import (
    articles,
    assert_same_rows,
    make_dataframe,
    physical_plan,
    collect_sorted_rows,
)

LANGUAGES = st.sampled_from(["en", "de"])
TEXT_FRAGMENTS = st.text("abAB .\n\\äÄİiΣσςß🌍", max_size=14)
LEXICONS = st.lists(
    st.tuples(LANGUAGES, TEXT_FRAGMENTS.map(str.lower).filter(bool)), min_size=1
)
ROWS = st.lists(st.tuples(LANGUAGES | st.none(), TEXT_FRAGMENTS | st.none()))


def append_matching_rows(rows: list[tuple], lexicon: list[tuple]) -> list[tuple]:
    return rows + [(language, f"x{term.upper()} {term}") for language, term in lexicon]


def columns(rows: list[tuple]) -> list[pa.Array]:
    return [pa.array(column, pa.string()) for column in zip(*rows)]


def find_matching_terms(row: tuple, lexicon: list[tuple]) -> list[str]:
    language, text = row
    return sorted(
        {t for code, t in lexicon if code == language and t in (text or "").lower()}
    )


@settings(deadline=None, database=None)
@given(ROWS, LEXICONS)
def test_automaton_matches_naive_substring_search(rows, lexicon):
    rows = append_matching_rows(rows, lexicon)
    labels = {
        code: {t: {t} for t in terms}
        for code, terms in plain.group_by_key(lexicon).items()
    }
    result = search.find_labels(*columns(rows), labels, {}).to_pylist()
    assert result == [find_matching_terms(row, lexicon) for row in rows]


@settings(deadline=None, database=None)
@given(ROWS, LEXICONS, st.integers(6, 16))
def test_bloom_filter_has_no_false_negatives_at_any_size(rows, lexicon, address_bits):
    rows = append_matching_rows(rows, lexicon)
    bits = np.zeros(2**address_bits, bool)
    bits[bloom.compute_bloom_bits(*columns(lexicon), address_bits)] = True
    bloom_filter = np.packbits(bits, bitorder="little")
    lengths = {len(term) for _, term in lexicon}
    for row, candidates in zip(
        rows,
        bloom.find_candidate_terms(*columns(rows), bloom_filter, lengths).to_pylist(),
    ):
        assert [
            term for term in candidates if (row[0], term) in lexicon
        ] == find_matching_terms(row, lexicon)


def test_prefilter_keeps_uppercase_matches_in_every_script():
    capitals = [
        char for char in map(chr, range(sys.maxunicode)) if char.lower() != char
    ]
    lexicon = {char: {char.lower(): {"found"}} for char in capitals}
    result = search.find_labels(pa.array(capitals), pa.array(capitals), lexicon, {})
    assert [
        char for char, labels in zip(capitals, result.to_pylist()) if not labels
    ] == []


@pytest.fixture(params=["broadcast", "sieve", "saturated sieve"])
def any_lexicon_size(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(matching, "MAX_BROADCAST_CHARS", 0)
    if request.param == "saturated sieve":
        monkeypatch.setattr(matching, "MAX_SIEVE_ADDRESS_BITS", 6)


def test_matcher_searches_full_text_and_preserves_all_rows(spark, any_lexicon_size):
    lexicon = [
        ("EN", "Sea Level"),
        ("en", "sea"),
        ("DE", "Ärger"),
        ("DE", ""),
        (None, "the"),
    ]
    rows = [
        {"language": "en", "plain_text": "calm " * 50_000 + "overSEA LEVELs"},
        {"language": "de", "plain_text": "ÄRGER at sea", "article_id": 2},
        {"language": "de", "plain_text": "ÄRGER at sea", "article_id": 2},
        {"language": "EN", "plain_text": "sea"},
        {"language": None, "plain_text": "the sea"},
        {"language": "en", "plain_text": None},
    ]
    matcher = TermMatcher(make_dataframe(spark, "lexicon", lexicon))
    result = matcher.find(articles(spark, rows), "article_id", terms="plain_text")
    assert collect_sorted_rows(result.drop("language")) == [
        (1, ["sea", "sea level"]),
        (2, ["ärger"]),
        (2, ["ärger"]),
        (4, []),
        (5, []),
        (6, []),
    ]


# Term, text, and whether they match by default, with unicode_case and with literal.
PATTERN_CASES = [
    ("sea level", "SEA LEVEL and sea level", True, True, True),
    ("put", "computer", True, True, True),
    ("Ärger", "Ärger", False, True, False),
    ("Ärger", "äRGER", True, True, True),
    ("a (b)", "a (b)", False, False, True),
    ("a (b)", "a b", True, True, False),
    ("ca. zero", "cat zero", True, True, False),
    ("ca. zero", f"{'İ zero' * 9} {'calm ' * 99} CAT ZERO", True, True, False),
    ("ca. zero", "ca\n zero", False, False, False),
    ("flood(s|ing)", "Flooding", True, True, False),
    ("(.)\\1", "book", True, True, False),
    ("...", "abc", True, True, False),
    ("open (", "open (", False, False, True),
    ("a)(b", "ab", False, False, False),
    ("", "anything", False, False, False),
    (".*", None, False, False, False),
]


@pytest.mark.parametrize(
    "column, options", [(2, {}), (3, {"unicode_case": True}), (4, {"literal": True})]
)
def test_terms_as_regular_expressions(spark, any_lexicon_size, column, options):
    cases = {f"l{i}": case for i, case in enumerate(PATTERN_CASES)}
    lexicon = make_dataframe(
        spark, "lexicon", [(code.upper(), case[0]) for code, case in cases.items()]
    )
    rows = [{"language": code, "plain_text": case[1]} for code, case in cases.items()]
    result = patterns.topic_counts(articles(spark, rows), lexicon, **options)
    assert_same_rows(
        result, [(2020, 1, code) for code, case in cases.items() if case[column]]
    )


def test_compile_lexicon_deduplicates_and_sorts_terms(spark):
    rows = [
        ("EN", "c"),
        ("en", "C"),
        ("EN", "a (b)"),
        ("DE", None),
        ("", "x"),
        (None, "y"),
    ]
    result = patterns.compile_lexicon(make_dataframe(spark, "lexicon", rows))
    assert collect_sorted_rows(result) == [("en", 2, "(?i)(a (b))|(c)")]


@pytest.mark.parametrize("listed", [0, 100])
def test_multiple_regex_terms_per_language(spark, monkeypatch, listed):
    monkeypatch.setattr(patterns, "MAX_LISTED_PATTERNS", listed)
    lexicon = make_dataframe(
        spark, "lexicon", [("EN", term) for term in ["(x|y)z", r"(.)\1", "^q+"]]
    )
    rows = [
        {"language": "en", "plain_text": text} for text in ["aYz", "book", "Qa", "aq x"]
    ]
    assert collect_sorted_rows(
        patterns.topic_counts(articles(spark, rows), lexicon)
    ) == [(2020, 3, "en")]


@pytest.mark.parametrize("small_lexicon", [False, True])
@pytest.mark.parametrize(
    "analysis",
    [topics.topic_counts_unicode, topics.topic_counts_literal, shares.topic_gender_gap],
)
def test_text_is_searched_once_and_never_materialized_with_large_lookup_tables(
    spark, awkward_dir, beyond_limits, monkeypatch, analysis, small_lexicon
):
    if small_lexicon:
        monkeypatch.setattr(matching, "MAX_BROADCAST_TERMS", 1000)
    evaluated_dfs = []

    def spy_on(action):
        def wrapper(df, *args, **kwargs):
            evaluated_dfs.append(df)
            return action(df, *args, **kwargs)

        return wrapper

    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(workspace, "save_table", spy_on(workspace.save_table))
    for action in ("collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, action, spy_on(getattr(dataframe_cls, action))
        )
    analysis(spark, awkward_dir).collect()
    assert not any("plain_text" in df.columns for df in evaluated_dfs)
    lines = [
        line
        for df in evaluated_dfs
        for line in physical_plan(df.select("*")).splitlines()
    ]
    (scan,) = [line for line in lines if "FileScan" in line and "plain_text" in line]
    assert "In(language" in scan.partition("PushedFilters")[2]
    assert sum("ArrowEvalPython" in line for line in lines) == 1
