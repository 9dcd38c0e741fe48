"""Tests for the inverted index, phrase search and text tokenization."""

import pytest
from pyspark.sql import functions as F

from presslens import cli
from presslens.functions.text import (
    delimit_search_tokens,
    tokenize_for_search,
    tokens,
    remove_terms,
)
from presslens.jobs import word_index
from presslens.kernels.lists import split_at_ascii
from tests.support import articles, make_dataframe, collect_sorted_rows, write_articles

TEXTS = [
    {
        "article_id": 1,
        "language": "en",
        "plain_text": "The SEA-level, the sea\nlevel; sea levels",
    },
    {
        "article_id": 1,
        "language": "en",
        "plain_text": "The SEA-level, the sea\nlevel; sea levels",
    },
    {"article_id": 2, "language": "en", "plain_text": "ha ha ha: level sea, CO2 café"},
    {"article_id": 3, "language": "EN", "plain_text": "sea level"},
    {"article_id": 4, "language": "ja", "plain_text": "COP28の気候変動"},
    {"article_id": 5, "language": "en", "plain_text": None},
]


@pytest.mark.parametrize("pushed", [0, 100])
def test_phrase_search_uses_only_the_index(spark, tmp_path, monkeypatch, pushed):
    monkeypatch.setattr(word_index, "MAX_PUSHED_WORDS", pushed)
    word_index.build_index(articles(spark, TEXTS), str(tmp_path))
    terms = [
        "Sea level",
        "sea (level)",
        "ha ha",
        "co2",
        "cafe",
        "sea unheard",
        "...",
        None,
    ]
    queries = [("EN", term) for term in terms] + [("JA", "気候"), (None, "sea")]
    assert collect_sorted_rows(
        word_index.search_index(
            str(tmp_path), make_dataframe(spark, "lexicon", queries)
        )
    ) == [
        ("en", "co2", 2, 1, 5),
        ("en", "ha ha", 2, 2, 0),
        ("en", "sea level", 1, 2, 1),
        ("ja", "気 候", 4, 1, 2),
    ]


def test_index_packs_multiple_articles_per_postings_row(spark, tmp_path):
    articles_df = articles(
        spark, [{"language": "en", "plain_text": "the sea, the sky"}] * 500
    ).coalesce(1)
    vocabulary_df = word_index.build_index(articles_df, str(tmp_path))
    assert collect_sorted_rows(vocabulary_df) == [
        ("en", "sea", 500),
        ("en", "sky", 500),
        ("en", "the", 500),
    ]
    assert spark.read.parquet(str(tmp_path / "postings")).count() == 3
    queries_df = make_dataframe(
        spark, "lexicon", [("en", "the sky"), ("en", "sky the")]
    )
    hits_df = word_index.search_index(str(tmp_path), queries_df)
    assert collect_sorted_rows(hits_df) == [
        ("en", "the sky", article_id, 1, 2) for article_id in range(1, 501)
    ]


@pytest.mark.parametrize("n_words", [1, 7, 1000])
def test_search_results_are_independent_of_block_size(
    spark, tmp_path, monkeypatch, n_words
):
    monkeypatch.setattr(word_index, "WORDS_PER_BLOCK", n_words)
    texts = ["a a a b", "", "b a", "?!", "c a a b a a b c a", "b"]
    articles_df = articles(
        spark, [{"language": "en", "plain_text": text} for text in texts]
    ).coalesce(1)
    word_index.build_index(articles_df, str(tmp_path))
    queries_df = make_dataframe(
        spark, "lexicon", [("en", "a b"), ("en", "a a"), ("en", "a c")]
    )
    assert collect_sorted_rows(word_index.search_index(str(tmp_path), queries_df)) == [
        ("en", "a a", 1, 2, 0),
        ("en", "a a", 5, 2, 1),
        ("en", "a b", 1, 1, 2),
        ("en", "a b", 5, 2, 2),
    ]


def test_index_and_query_tokenization_match_for_all_code_points(spark):
    code_points = [
        code_point
        for code_point in range(0x110000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "x".join(map(chr, code_points[start : start + 4096]))
        for start in range(0, len(code_points), 4096)
    ]
    text_col = F.col("plain_text")
    articles_df = articles(spark, [{"plain_text": body} for body in texts])
    delimited, expected = (
        articles_df.select(
            delimit_search_tokens(text_col), tokenize_for_search(text_col)
        )
        .toArrow()
        .columns
    )
    actual = split_at_ascii(delimited.combine_chunks(), bytes.isalnum)
    assert actual.to_pylist() == expected.to_pylist()


def test_cli_builds_and_searches_index(spark, tmp_path, capsys):
    write_articles(tmp_path / "corpus" / "2020" / "a.parquet", TEXTS)
    (tmp_path / "searches.csv").write_text("language,term\nen,sea level\n")
    cli.main(
        ["index", "--corpus", f"{tmp_path}/corpus", "--index", f"{tmp_path}/index"]
    )
    cli.main(
        [
            "search",
            "--index",
            f"{tmp_path}/index",
            "--searches",
            f"{tmp_path}/searches.csv",
        ]
    )
    assert "|en      |sea level|1         |2     |1        |" in capsys.readouterr().out


def test_bigram_tokenization_depends_on_script_not_length(spark):
    (actual,) = (
        spark.range(1)
        .select(tokens(F.lit("気候変動 COP28 summit in Dubai 2023")))
        .first()
    )
    assert sorted(actual) == sorted(
        ["気候", "候変", "変動", "cop", "summit", "in", "dubai"]
    )


def test_remove_terms_removes_enclosing_word(spark):
    remaining_text = remove_terms(
        F.lit("Sea levels, a comPUTer; 新気候変動"), F.lit(["put", "sea level", "気候"])
    )
    assert spark.range(1).select(remaining_text).first()[0] == ", a ; 新変動"
