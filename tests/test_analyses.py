"""Edge-case tests for the analyses, using small inputs and hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from presslens.operators import (
    bylines,
    glossary,
    inventory,
    names,
    publishers,
    topics,
    volume,
)
from presslens.sources.tables import country_table, literal_table
from tests.support import articles, make_dataframe, collect_sorted_rows


def dictionary(spark, *entries):
    return literal_table(spark, entries, "name string, gender string")


def test_monthly_counts_keep_null_groups_and_sort_them_first(spark):
    rows = [
        {"published_date": "2020-03-05", "language": "en"},
        {"published_date": "2016-3", "language": "en"},
        {"published_date": "soon", "language": "en"},
        {"published_date": "2020-01-01T00:30:00+01:00", "language": "EN"},
        {"published_date": "2020", "language": None},
    ]
    actual = volume.monthly_language_counts(articles(spark, rows)).collect()
    assert actual == [(1, None, 1), (12, "EN", 1), (None, "en", 1), (3, "en", 2)]


def test_top_countries_break_ties_by_name_and_keep_invalid_years(spark):
    hosts = ["a.it", "a.fr", "a.de", "a.co.uk", "b.co.uk", "a.DE", "a.com"]
    rows = [{"publisher": host, "published_date": "2020-01-01"} for host in hosts]
    rows += [
        {"publisher": "a.it", "published_date": text} for text in (None, "unknown")
    ]
    result_df = publishers.top_countries_per_year(
        articles(spark, rows), country_table(spark), k=2
    )
    assert result_df.collect() == [
        ("unkn", "Italy", 1),
        ("2020", "United Kingdom", 2),
        ("2020", "France", 1),
        (None, "Italy", 1),
    ]


def test_prepare_names_picks_most_frequent_label(spark):
    entries = [
        ("Kim ", "M"),
        ("kim", "F"),
        ("noa", None),
        ("noa", None),
        ("NOA", "F"),
        (None, "F"),
    ]
    result_df = names.prepare_names(dictionary(spark, *entries))
    assert collect_sorted_rows(result_df) == [("kim", "F", 2, 2), ("noa", None, 3, 2)]


@pytest.mark.parametrize("normalize_first, count", [(True, 1), (False, 2)])
def test_name_variants_are_double_counted_unless_normalized_first(
    spark, normalize_first, count
):
    names_df = dictionary(spark, ("anna", "F"), ("anna", "F"), ("Anna ", "F"))
    articles_df = articles(spark, [{"author": "Anna Berg"}])
    result_df = bylines.gender_counts_total(articles_df, names_df, normalize_first)
    assert collect_sorted_rows(result_df) == [("F", count)]


def test_pivot_creates_a_unique_column_for_every_label(spark):
    labels = ["M", "?", None, "a.b", "MALE", "country"]
    entries = [(f"n{i}", label) for i, label in enumerate(labels)]
    rows = [{"author": name, "publisher": "a.de"} for name, _ in entries]
    rows.append({"author": "n1", "publisher": "a.fr"})
    counts_df = bylines.gender_counts_by_country(
        articles(spark, rows), dictionary(spark, *entries), country_table(spark)
    )
    pivoted_df = bylines.pivot_labels(counts_df)
    assert pivoted_df.columns[1:-1] == [
        "male",
        "female",
        "?",
        "MALE_",
        "a.b",
        "country_",
        "null",
    ]
    assert pivoted_df.collect() == [
        ("France", 0, 0, 1, 0, 0, 0, 0, None),
        ("Germany", 1, 0, 1, 1, 1, 1, 1, None),
    ]


def test_ratio_matrix_distinguishes_zero_from_null_and_optionally_repairs_dates(spark):
    author_dates = [("Ann", "2019-01-01"), ("Bob", "2020-01-01"), ("Ann", "2020-1-1")]
    rows = [
        {"author": a, "published_date": day, "publisher": "a.de"}
        for a, day in author_dates
    ]
    inputs = articles(spark, rows), dictionary(spark, ("ann", "F"), ("bob", "male"))
    for repair, expected in [(False, None), (True, 1.0)]:
        matrix_df = bylines.gender_ratio_matrix(
            *inputs, country_table(spark), [2019, 2020], repair
        )
        assert matrix_df.columns == ["country", "2019", "2020"]
        assert matrix_df.collect() == [("Germany", 0.0, expected)]


def test_publisher_concentration_half_share_threshold_is_inclusive(spark):
    rows = [{"publisher": f"{name}.de"} for name in "bbaaccde"]
    result_df = publishers.publisher_concentration(
        articles(spark, rows), country_table(spark)
    )
    assert result_df.collect() == [("Germany", 2020, 8, 5, "a.de", 0.25, 14 / 64, 2)]


def test_burst_requires_history_three_hits_and_at_least_double_the_baseline_share(
    spark,
):
    monday = date(2020, 1, 6)
    hits_and_articles = {0: (3, 10), 1: (3, 5), 2: (4, 5), 3: (2, 2), 20: (3, 3)}
    rows = [
        {
            "language": "en",
            "published_date": str(monday + timedelta(weeks=week, days=6)),
            "plain_text": "sea" if i < hits else "land",
        }
        for week, (hits, total) in hits_and_articles.items()
        for i in range(total)
    ]
    result_df = topics.topic_bursts(
        articles(spark, rows), make_dataframe(spark, "lexicon", [("EN", "sea")])
    )
    assert result_df.collect() == [("en", date(2020, 1, 13), date(2020, 1, 20), 10, 7)]


def test_crawl_gaps_flag_low_volume_weeks_but_not_crawl_boundaries(spark):
    weekly_counts = [40] * 7 + [0, 5, 25] + [40] * 7
    mondays = [
        datetime(2020, 1, 6) + timedelta(weeks=week)
        for week in range(len(weekly_counts))
    ]
    rows = [
        {"crawled_at": monday}
        for monday, n in zip(mondays, weekly_counts)
        for _ in range(n)
    ]
    result_df = inventory.crawl_gaps(articles(spark, [*rows, {}])).drop("n_expected")
    assert collect_sorted_rows(result_df) == [
        (mondays[7].date(), 0),
        (mondays[8].date(), 5),
    ]


def test_glossary_merges_continuation_lines_within_a_page(spark):
    pages = {
        "Title\nDE ein\nWort\n\nFR mot\nEN word\n7": [
            ("DE", "ein Wort"),
            ("FR", "mot EN word"),
        ],
        "DE a\nFR\tb\nIT\n7": [("DE", "a FRb IT")],
        "carried over\r\n DE a  b \r\nDE a  b\r\nFR lost\r\n": [("DE", "a  b")] * 2,
        "DE $1\u2028FR kept\n\n": [("DE", "$1"), ("FR", "kept")],
        "DE alone": [],
        "": [],
        None: [],
    }
    rows = [
        (1, index, text) for index, text in enumerate([*pages, *["DE index\n1"] * 3])
    ]
    rows += [(2, index, "DE too short\n1") for index in range(3)]
    assert collect_sorted_rows(
        glossary.extract_glossary(make_dataframe(spark, "glossary_pages", rows))
    ) == [
        (1, index, position, *entry)
        for index, entries in enumerate(pages.values())
        for position, entry in enumerate(entries, start=1)
    ]


@pytest.mark.parametrize("holes", [(1, 7, 12, 30), (30, 12, 7, 1)])
def test_crawl_gaps_of_any_length_are_fully_reported_even_near_boundaries(spark, holes):
    weekly_counts = [20]
    for gap_length, n_weeks_after in zip(holes, (3, 8, 2, 1)):
        weekly_counts += [0] * gap_length + [20] * n_weeks_after
    weeks = {
        datetime(2020, 1, 6) + timedelta(weeks=i): n
        for i, n in enumerate(weekly_counts)
    }
    rows = [{"crawled_at": monday} for monday, n in weeks.items() for _ in range(n)]
    expected = [(monday.date(), 0, 20.0) for monday, n in weeks.items() if n == 0]
    assert collect_sorted_rows(inventory.crawl_gaps(articles(spark, rows))) == expected
