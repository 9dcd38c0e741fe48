"""Tests for all analyses: parity with reference SQL, empty inputs, and physical plan shape."""

import inspect
import re
from collections.abc import Callable

import pytest

from presslens.cli import get_analyses
from tests.support import assert_matches_sql, physical_plan


def get_analysis_sql(analysis: Callable) -> str | None:
    return getattr(
        inspect.getmodule(analysis), f"{analysis.__name__.upper()}_SQL", None
    )


ANALYSES = get_analyses()

TEXT_SEARCHES = [
    "multi_topic_counts",
    "term_contexts",
    "term_hit_counts",
    "topic_bursts",
    "topic_counts_literal",
    "topic_counts_unicode",
    "topic_gender_gap",
    "topic_share_by_country_month",
    "topic_share_by_language",
    "topic_share_steady_publishers",
]
METADATA_REPORTS = [
    "author_match_coverage",
    "author_retention",
    "bootstrap_female_share",
    "coauthor_gender_mix",
    "country_share_change",
    "daily_volume_trend",
    "dictionary_agreement",
    "distinct_authors_by_gender",
    "estimate_female_share",
    "female_share_fixed_mix",
    "forecast_monthly_volume",
    "gender_counts_all_coauthors",
    "gender_counts_by_country",
    "gender_counts_by_year",
    "gender_ratio_local_names",
    "gender_ratio_matrix_repaired",
    "language_seasonality",
    "matched_authors",
    "month_effect_test",
    "publisher_concentration",
    "publisher_female_share",
    "sample_corpus_bias",
    "unique_publishers_by_language",
    "volume_cube",
]


def find_corpus_scans(plan: str) -> list[str]:
    return re.findall(r".*FileScan.*/articles\.parquet.*", plan)


@pytest.mark.parametrize(
    "name", [name for name in ANALYSES if get_analysis_sql(ANALYSES[name])]
)
def test_result_matches_sql(spark, data_dir, name):
    assert_matches_sql(
        ANALYSES[name](spark, data_dir), get_analysis_sql(ANALYSES[name]), data_dir
    )


@pytest.mark.parametrize("name", TEXT_SEARCHES)
def test_broadcast_search_matches_sql_on_edge_case_texts(spark, awkward_dir, name):
    assert_matches_sql(
        ANALYSES[name](spark, awkward_dir),
        get_analysis_sql(ANALYSES[name]),
        awkward_dir,
    )


@pytest.mark.parametrize("name", ANALYSES)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert ANALYSES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", METADATA_REPORTS)
def test_metadata_report_uses_one_column_pruned_scan_without_python_udfs(
    spark, given_dir, name
):
    plan = physical_plan(ANALYSES[name](spark, given_dir))
    (scan,) = find_corpus_scans(plan)
    assert "plain_text" not in scan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("name", TEXT_SEARCHES)
def test_text_is_scanned_and_searched_once_before_any_shuffle(spark, given_dir, name):
    plan = physical_plan(ANALYSES[name](spark, given_dir))
    (scan,) = find_corpus_scans(plan)
    assert "In(language" in scan.partition("PushedFilters")[2]
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan[plan.index("ArrowEvalPython") : plan.index(scan)]
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)
