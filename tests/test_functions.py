"""Test column expressions against the input formats found in crawled data."""

from collections.abc import Callable
from datetime import date

import pytest
from pyspark.sql import functions as F

from presslens.functions import bylines, dates, hosts, listings, numbers, text
from presslens.session import session_settings
from presslens.sources.tables import literal_table
from tests.support import session_settings

MARCH_5 = date(2020, 3, 5)

# Maps each input to its expected (strict, repaired, lenient) parse results.
DATE_PARSING_CASES = {
    "2020-03-05": (MARCH_5, MARCH_5, MARCH_5),
    "2020-03-5": (None, MARCH_5, MARCH_5),
    "2020-3-05": (None, MARCH_5, MARCH_5),
    " 2020-03-05\t": (None, None, MARCH_5),
    "2020-03-05\n": (None, None, MARCH_5),
    "2020-03-05 23:59:59.9": (None, None, MARCH_5),
    "2020-03-05T00:00:00Z": (None, None, MARCH_5),
    "2020-03-05T10:30Z": (None, None, MARCH_5),
    "2020-03-06T01:59:59+02:00": (None, None, MARCH_5),
    "2020-03-05T02:00:00+02:00": (None, None, MARCH_5),
    "2020-03-04T20:30:00.250-0330": (None, None, MARCH_5),
    "2020-3": (None, None, date(2020, 3, 1)),
    "2020": (None, None, date(2020, 1, 1)),
    "2020-03-05T24:00:00": (None, None, None),
    "2020-03-05 at noon": (None, None, None),
    "2021-02-29": (None, None, None),
    "0000-01-01": (None, None, None),
    "20200": (None, None, None),
    "05/03/2020": (None, None, None),
    "10:30:00": (None, None, None),
    "today": (None, None, None),
    "": (None, None, None),
    None: (None, None, None),
}


@pytest.fixture
def check(spark) -> Callable:
    """Return a helper asserting that a column function maps each input to its expected value."""

    def assert_outputs(function: Callable, expected: dict) -> None:
        input_df = literal_table(spark, [(key,) for key in expected], "text string")
        assert (
            dict(input_df.select("text", function(F.col("text"))).collect()) == expected
        )

    return assert_outputs


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
def test_date_parsing_is_independent_of_time_zone_and_ansi_mode(
    spark, check, zone, ansi
):
    parsers = [dates.strict_date, dates.repaired_date, dates.lenient_date]
    settings = {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    with session_settings(spark, settings):
        check(
            lambda column: F.struct([parser(column) for parser in parsers]),
            DATE_PARSING_CASES,
        )


def test_year_prefix_is_not_validated(check):
    check(
        dates.year_prefix,
        {"2020-03-05": "2020", "unknown": "unkn", "20": "20", None: None},
    )


def test_weeks_start_on_monday(check):
    check(
        dates.week_start,
        {"2021-01-03": date(2020, 12, 28), "2021-01-04": date(2021, 1, 4)},
    )


def test_host_suffix_extracts_trailing_ascii_letters(check):
    check(
        hosts.host_suffix, {"a.co.uk": "uk", "de": "de", "a.DE": "DE", "a.b-de": "de"}
    )
    hosts_without_suffix = ["a.de/", "a.de\n", "a.de.", "10.0.0.1", "a.рф", ""]
    check(hosts.host_suffix, dict.fromkeys(hosts_without_suffix, "") | {None: None})


def test_first_name_is_the_untrimmed_text_before_the_first_space(check):
    expected = {
        "JOHN Smith": "john",
        " Anna Berg": "",
        "By John": "by",
        "Lee, Ann": "lee,",
        "Élodie\tPetit": "élodie\tpetit",
        "": "",
        None: None,
    }
    check(bylines.first_name, expected)


def test_persons_extracts_distinct_multi_word_names(check):
    expected = {
        "By Ann Lee AND Bo Ek; ann lee , Desk": ["ann lee", "bo ek"],
        "by by Ann": ["by ann"],
        "Sandy Brand": ["sandy brand"],
        "Lee, Ann": [],
        None: None,
    }
    check(bylines.persons, expected)


def test_recoding_is_case_sensitive(check):
    check(
        bylines.recode_gender,
        {"M": "male", "F": "female", "m": "m", "?": "?", None: None},
    )
    check(
        bylines.gender_or_unknown, {"F": "female", "female": "unknown", None: "unknown"}
    )


def test_ratio_rounds_half_up_and_is_null_for_zero_denominator(spark):
    pairs = [(3, 2), (0, 4), (4, 0), (23, 40), (201, 200)]
    ratios_df = literal_table(spark, pairs, "a long, b long").select(
        numbers.rounded_ratio(F.col("a"), F.col("b"))
    )
    assert [ratio for (ratio,) in ratios_df.collect()] == [1.5, 0.0, None, 0.58, 1.01]


def test_words_keep_combining_marks_and_tokens_use_bigrams_for_unspaced_scripts(check):
    check(text.words, {"Cafe\u0301, 2x CO2": ["cafe\u0301", "x", "co"], "": []})
    check(
        text.tokens,
        {"気候変動。UN": ["un", "気候", "候変", "変動"], "Sea level": ["sea", "level"]},
    )


def test_whole_word_match_requires_one_occurrence_at_word_boundaries(check):
    expected = {
        "a.b": True,
        "xa.b, (a.b)": True,
        "🌍a.b🌍": True,
        "axb": False,
        "2a.b": False,
        "a.b\u0301": False,
        "\U00020000a.b": False,
    }
    check(lambda column: text.contains_whole_word(column, F.lit("a.b")), expected)


def test_occurrences_do_not_overlap(check):
    check(
        lambda column: text.count_occurrences(column, F.lit("ää")),
        {"äää": 1, "ääää": 2, "a": 0},
    )


def test_longer_terms_are_removed_before_their_substrings(check):
    terms = F.lit(["sea", "sea level"])
    check(
        lambda column: text.remove_terms(column, terms),
        {"A Sea Level, a sea": "a , a "},
    )


def test_truncated_listings_yield_only_complete_entries(check):
    full_listing = (
        '[{"rfilename": "a.md"}, {"rfilename":"b.parquet"}, {"rfilename": "c.parquet'
    )
    check(listings.listed_paths, {full_listing: ["b.parquet"], "{}": [], None: None})
    sample_listing = (
        '["https://h.invalid/a.parquet", "ftp://h.invalid/b.parquet", "https://h.inv'
    )
    check(listings.listed_urls, {sample_listing: ["https://h.invalid/a.parquet"]})
    check(listings.shard_year, {"2016_0000.parquet": 2016, "x/2016_0000.parquet": None})
