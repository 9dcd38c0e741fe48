"""Edge-case tests for the analyses, using small inputs and hand-computed expected results."""

import math
from datetime import date, datetime

import pytest

from presslens.cli import get_analyses
from tests.support import (
    make_article_rows,
    assert_same_rows,
    collect_sorted_rows,
    write_tables,
)

LOOKUP_TABLES = {
    "countries": [("de", "Germany"), ("fr", "France"), ("it", "Italy")],
    "lexicon": [
        ("EN", "Sea"),
        ("en", "sea"),
        ("EN", "sea level"),
        ("EN", "a.c"),
        ("FR", ""),
    ],
    "names_by_language": [
        *[("Ann ", "en", "F"), ("ann", "de", "F"), ("bob", "en", "M")],
        *[("kim", "en", "M"), ("kim", "de", "F"), ("noa", "en", None)],
    ],
    "names_by_country": [
        *[("ann", "DE", "female"), ("bob", "DE", "M"), ("kim", "DE", "?")],
        *[("andrea", "DE", "F"), ("andrea", "FR", "F"), ("andrea", "IT", "M")],
    ],
}
COLUMN_ALIASES = {
    "year": "partition_year",
    "date": "published_date",
    "text": "plain_text",
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs an analysis on articles built from a subset of columns."""

    def run_analysis(
        name: str, columns: str, rows: list[tuple], **tables: list
    ) -> list[tuple]:
        column_names = [
            COLUMN_ALIASES.get(column, column) for column in columns.split()
        ]
        article_rows = make_article_rows(
            dict(zip(column_names, row, strict=True)) for row in rows
        )
        data_dir = write_tables(
            tmp_path, LOOKUP_TABLES | tables | {"articles": article_rows}
        )
        return collect_sorted_rows(get_analyses()[name](spark, data_dir))

    return run_analysis


def glossary(*texts: str) -> list[tuple]:
    """Build page rows for one document per text: a content page plus three back-matter pages."""
    return [
        (doc_id, page_index, f"{text}\n1")
        for doc_id, text in enumerate(texts)
        for page_index in range(4)
    ]


def test_seasonality_weights_years_equally(run):
    days = ["2019-01-31", "2020-01-01", *["2020-02-29"] * 3, "2015-03-01", "2020-3-1"]
    actual = run("language_seasonality", "language date", [("en", day) for day in days])
    nonzero_months = [("en", 1, 2, 2, 7.5), ("en", 2, 3, 2, 4.5)]
    assert actual == nonzero_months + [
        ("en", month, 0, 2, 0.0) for month in range(3, 13)
    ]


def test_month_effect_includes_empty_months_and_selects_peak_by_daily_rate(run):
    rows = [
        ("en", "2020-01-01"),
        ("en", "2020-02-01"),
        ("de", "2020-03-01"),
        ("de", "2020-01-01"),
    ]
    actual = run(
        "month_effect_test", "language date", rows + [("fr", "2020-06-01")] * 2
    )
    chi2_de = 1644 * 2 / 279 - 2
    chi2_en = 1644 / 279 + 1644 / 255 - 2
    chi2_fr = 1644 * 4 / 270 - 2
    expected = [
        ("de", chi2_de, False, 1),
        ("en", chi2_en, False, 2),
        ("fr", chi2_fr, True, 6),
    ]
    assert_same_rows(
        actual,
        [(code, 2, chi2, math.sqrt(chi2 / 2), *rest) for code, chi2, *rest in expected],
    )


def test_daily_trend_fills_date_gaps_and_lags_364_days(run):
    days = ["2019-01-01", "2019-01-01", "2019-12-31", "2020-01-01"]
    actual = run("daily_volume_trend", "language date", [("en", day) for day in days])
    assert len(actual) == 366
    assert [actual[i][2:] for i in (0, 1, 27, 28, 363, 364, 365)] == [
        (2, 2.0, None),
        (0, 1.0, None),
        (0, 2 / 28, None),
        (0, 0.0, None),
        (0, 0.0, None),
        (1, 1 / 28, 2),
        (1, 2 / 28, 0),
    ]


def test_cube_distinguishes_subtotals_from_null_values(run):
    actual = run(
        "volume_cube",
        "language publisher",
        [(None, "a.de"), (None, "A.de"), (None, None)],
    )
    assert len(actual) == 12
    assert [row for row in actual if row[0] in (0, 1, 6, 7)] == [
        (0, 2020, None, None, 1, 0),
        (0, 2020, None, "Germany", 2, 2),
        (1, 2020, None, None, 3, 2),
        (6, None, None, None, 1, 0),
        (6, None, None, "Germany", 2, 2),
        (7, None, None, None, 3, 2),
    ]


def test_counts_partition_year_mismatches(run):
    rows = [
        ("2019-12-31", datetime(2021, 1, 1)),
        ("2021-01-01", None),
        ("2021-1-1", None),
    ]
    rows += [("2020-12-31", datetime(2020, 12, 31, 23, 59)), (None, None)]
    assert run("year_disagreement", "date crawled_at", rows) == [(2020, 5, 2, 1, 1, 1)]


def test_publisher_exclusivity_ignores_null_language(run):
    rows = [("en", "a"), ("en", "a"), ("en", ""), ("de", ""), (None, "a"), ("de", None)]
    actual = run("unique_publishers_by_language", "language publisher", rows)
    assert actual == [("de", 1, 0, 1), ("en", 2, 1, 3)]


def test_tied_countries_rank_equally_and_empty_years_have_null_share(run):
    rows = [("a.de", "2016-01-01"), ("a.fr", "2016-01-01"), ("a.de", "2017-01-01")]
    actual = run(
        "country_share_change", "publisher date", [*rows, ("a.com", "2018-01-01")]
    )
    assert len(actual) == 18
    assert actual[:3] == [
        ("France", 2016, 1, 0.5, 1, None, None),
        ("France", 2017, 0, 0.0, 2, 0.5, -1),
        ("France", 2018, 0, None, 1, 0.0, 1),
    ]


def test_null_empty_and_uppercase_suffixes_are_unmapped(run):
    rows = [
        ("a.de", "de"),
        ("a.DE", "fr"),
        ("b.DE", "de"),
        ("a.de/", None),
        (None, "en"),
    ]
    assert run("unmapped_suffixes", "publisher language", rows) == [
        (None, 1, 0, 0.2, "en", False),
        ("", 1, 1, 0.2, None, False),
        ("DE", 2, 2, 0.4, "de", True),
    ]


def test_turnover_counts_new_retained_returning_and_churned_publishers(run):
    rows = [
        ("a.de", 2018),
        ("a.de", 2020),
        ("b.de", 2019),
        ("b.de", 2020),
        ("b.de", 2020),
    ]
    assert run("publisher_turnover", "publisher year", rows) == [
        ("Germany", 2018, 1, 1, 0, 0, 1),
        ("Germany", 2019, 1, 1, 0, 0, 0),
        ("Germany", 2020, 2, 0, 1, 1, None),
    ]


def test_sample_includes_only_shards_in_sample_listings(run):
    listings = [
        (1, "sample", 2020, '["https://h/a", "https://h/a", "b"'),
        (2, "full", None, '"/b"'),
    ]
    rows = [("a", 2020, "en"), ("b", 2020, None), ("b", 2021, "en")]
    assert run(
        "sample_corpus_bias", "shard year language", rows, shard_listings=listings
    ) == [
        (2020, None, 1, 0, 0.5, 0.0),
        (2020, "en", 1, 1, 0.5, 1.0),
        (2021, "en", 1, 0, 1.0, None),
    ]


def test_topic_share_matches_terms_literally_and_counts_null_texts(run):
    rows = [("en", text) for text in ["overSEA LEVEL", "abc", "A.C", None]]
    actual = run(
        "topic_share_by_language",
        "language text",
        [*rows, ("fr", "sea"), ("EN", "sea")],
    )
    assert actual == [(2020, "en", 4, 2, 0.5)]


def test_trailing_share_covers_twelve_calendar_months(run):
    texts = [("2019-01-31", "sea"), ("2019-12-01", "land"), ("2020-01-01", "land")]
    rows = [("en", "a.de", *row) for row in texts]
    assert run(
        "topic_share_by_country_month", "language publisher date text", rows
    ) == [
        ("Germany", date(2019, 1, 1), 1, 1, 1.0, 1.0),
        ("Germany", date(2019, 12, 1), 1, 0, 0.0, 0.5),
        ("Germany", date(2020, 1, 1), 1, 0, 0.0, 0.0),
    ]


def test_steady_publishers_must_appear_in_every_year(run):
    yearly_rows = [
        ("a", "sea"),
        ("b", "land"),
        ("b", "land"),
        ("b", None),
        ("c", "sea"),
    ]
    rows = [("en", year, *row) for year in range(2016, 2025) for row in yearly_rows][
        :-1
    ]
    actual = run("topic_share_steady_publishers", "language year publisher text", rows)
    assert actual == [
        (y, 0.4 if y < 2024 else 0.25, 2, 0.25, 0.5) for y in range(2016, 2025)
    ]


def test_term_can_match_multiple_topics_in_body_or_title(run):
    terms = [
        ("A", "EN", "Oil"),
        ("A", "en", "gas"),
        ("b", "EN", "oil"),
        (None, "EN", "x"),
    ]
    rows = [("en", "oil and gas x", "GAS"), ("en", None, "boil"), ("de", "oil", None)]
    assert run(
        "multi_topic_counts", "language text title", rows, topic_lexicons=terms
    ) == [
        ("A", 2020, "en", 1, 2, 2),
        ("b", 2020, "en", 1, 1, 2),
    ]


def test_term_hit_counts_handle_substrings_and_nested_terms(run):
    rows = [("en", text) for text in ["sea levels", "seat", "2sea", "seat (SEA)", None]]
    assert run("term_hit_counts", "language text", rows) == [
        ("en", "a.c", 0, 0, 0),
        ("en", "sea", 4, 2, 3),
        ("en", "sea level", 1, 0, 0),
    ]


def test_lift_uses_total_row_count_per_language(run):
    rows = [("en", text) for text in ["sea level sea", "sea", "a.c", None, None]]
    actual = run("term_cooccurrence", "language text", [*rows, ("de", "sea level")])
    assert actual == [("en", "sea", "sea level", 1, 2.5)]


def test_term_context_spans_forty_code_points_on_each_side(run):
    row = (7, "en", "🌍" * 41 + "SEA\n" + "x" * 38 + "sea")
    actual = run("term_contexts", "article_id language text", [row, row])
    assert actual == [(7, "sea", 42, 2, "🌍" * 40 + "sea\n" + "x" * 38 + "s")]


def test_candidates_require_three_hits_and_exclude_lexicon_tokens(run):
    texts = ["sea level Tide tide surf the", "sea level tide surf the rare"] + ["the"]
    rows = [("en", text) for text in [*texts, "sea level2tide surf the rare"]]
    assert run("lexicon_candidates", "language text", rows) == [
        ("en", 1, "surf", 3, 0, 4.0),
        ("en", 2, "tide", 3, 0, 4.0),
        ("en", 3, "the", 3, 1, 2.0),
    ]


def test_glossary_terms_count_once_per_row(run):
    pages = glossary("DE Klima\nFR climat", "DE klimawandel\nDE KLIMA\nDE ein\nWort")
    rows = [
        ("de", "Klimawandel"),
        ("de", "klima"),
        ("de", "ein\nWort climat"),
        ("fr", None),
    ]
    actual = run("glossary_topic_counts", "language text", rows, glossary_pages=pages)
    assert actual == [(2020, "de", 2, 2)]


def test_translation_must_share_page_with_lexicon_term(run):
    pages = glossary("DE Meer\nFR Mer", "DE see\nFR mer\nIT mare", "DE Land\nFR terre")
    lexicon = [("DE", "MEER"), ("DE", "See"), ("IT", "mare")]
    actual = run("missing_translations", "", [], glossary_pages=pages, lexicon=lexicon)
    assert actual == [("fr", "mer", 2, "mare")]


def test_frequent_name_threshold_is_half_percent_of_bylines(run):
    bylines = ["ANN Lee"] * 397 + [" Bob"] * 2 + ["Kim"] + [None] * 50
    assert run("frequent_first_names", "author", list(zip(bylines))) == [
        ("", 2, False),
        ("ann", 397, True),
    ]


def test_gender_counts_keep_null_label_and_resolve_ties_to_female(run):
    rows = list(zip(["ANN Lee", "Kim", "Noa", "By Bob", None]))
    assert run("gender_counts_by_year", "author", rows) == [
        (2020, None, 1),
        (2020, "F", 2),
    ]


def test_unpadded_dates_are_repaired_and_ratios_round_half_up(run):
    author_dates = [("Bob", "2020-3-05"), ("Kim", "2020-03-5"), ("Bob", "2020-2-30")]
    rows = [("a.de", *row) for row in author_dates + [("Ann", "2020-03-05")] * 8]
    actual = run("gender_ratio_repaired_dates", "publisher author date", rows)
    assert actual == [("Germany", 2020, 2, 1, 8, 0.13)]


def test_gender_lookup_prefers_publisher_country(run):
    rows = [("a.it", "Andrea"), ("a.it", "Bob"), ("a.de", "Andrea"), ("a.de", "Zed")]
    assert run("gender_ratio_local_names", "publisher author", rows) == [
        ("Germany", 1, 1, 0, 1, 0.0),
        ("Italy", 2, 1, 2, 0, None),
    ]


def test_dictionary_agreement_cross_tabulates_gender_labels(run):
    assert run(
        "dictionary_agreement", "author", list(zip(["Ann", "Ann", "Kim", "Zed"]))
    ) == [
        ("absent", "female", 1, 0),
        ("female", "female", 1, 2),
        ("female", "other", 1, 1),
        ("male", "male", 1, 0),
        ("other", "absent", 1, 0),
    ]


def test_wilson_bounds_reach_exactly_zero_and_one(run):
    rows = (
        [("m", "Bob")] * 3
        + [("f", "Ann")] * 3
        + [("x", "Ann"), ("x", "Bob"), ("n", "Noa")]
    )
    all_female, all_male, mixed = run(
        "publisher_female_share", "publisher author", rows
    )
    assert all_female == ("f", 0, 3, 1.0, pytest.approx(3 / 6.8416), 1.0)
    assert all_male == ("m", 3, 0, 0.0, 0.0, pytest.approx(3.8416 / 6.8416))
    assert mixed[3:] == pytest.approx((0.5, 0.094529, 0.905471), abs=1e-6)


def test_topic_gender_gap_keeps_null_section(run):
    rows = [
        ("en", "Ann", "sea"),
        ("en", "Bob", "sea"),
        ("en", "Bob", None),
        ("fr", "Ann", "x"),
    ]
    assert run("topic_gender_gap", "language author text", rows) == [
        (None, False, 1, 0, 0.0),
        (None, True, 1, 1, 0.5),
    ]


def test_fixed_mix_share_is_unaffected_by_publisher_mix_shift(run):
    female_row = ("f.de", "Ann")
    male_row = ("m.de", "Bob")
    rows = [(2019, *row) for row in [female_row, male_row, male_row, male_row]]
    rows += [
        (2020, *row)
        for row in [female_row, female_row, female_row, male_row, ("new.de", "Bob")]
    ]
    actual = run(
        "female_share_fixed_mix", "year publisher author", [*rows, (2022, *male_row)]
    )
    assert actual == [("Germany", 2020, 2, 0.25, 0.75, 0.25)]


def test_female_share_reestimates_ambiguous_names_for_twenty_iterations(run):
    rows = [("a.de", "Ann"), ("a.de", "Kim"), ("a.de", "Noa")]
    actual = run("estimate_female_share", "publisher author", rows)
    assert_same_rows(actual, [("Germany", 2020, 2, 1, 1 - 0.5**21)])


def test_coauthors_receive_equal_fractional_credit(run):
    bylines = ["By Ann Lee and Bob Ek; ann lee, Zed Zee, Desk", "Ann Lee", "Desk"]
    assert_same_rows(
        run("gender_counts_all_coauthors", "author", list(zip(bylines))),
        [
            (2020, "female", 2, 4 / 3),
            (2020, "male", 1, 1 / 3),
            (2020, "unknown", 1, 1 / 3),
        ],
    )


def test_median_article_count_interpolates_between_two_authors(run):
    bylines = [(1, "Ann Lee"), (1, "Ann Lee"), (2, "Ann Lee; Kim Ek"), (3, "Noa Roth")]
    rows = [("a.de", *row) for row in bylines]
    assert run("distinct_authors_by_gender", "publisher article_id author", rows) == [
        ("Germany", "female", 2, 1.5, 2),
        ("Germany", "unknown", 1, 1.0, 1),
    ]


def test_cohort_retention_skips_years_without_bylines(run):
    rows = [
        (2018, "Ann Lee, Kim Ek"),
        (2020, "Ann Lee"),
        (2020, "Ann Lee, Bob Ek, Noa Roth"),
    ]
    assert run("author_retention", "year author", rows) == [
        (2018, "F", 2018, 2, 1.0),
        (2018, "F", 2020, 1, 0.5),
        (2020, "M", 2020, 1, 1.0),
    ]


def test_coauthor_pairs_count_once_per_record(run):
    row = (1, "Ann Lee, Kim Ek, Bob Ek, Noa Roth")
    actual = run("coauthor_gender_mix", "article_id author", [row, row, (2, "Bob Ek")])
    assert_same_rows(actual, [(2020, 0, 1, 2, 4 / 3)])
