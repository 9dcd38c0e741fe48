"""End-to-end tests for the study reports through the Python API and the CLI."""

import csv
import json
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from presslens import cli
from presslens.jobs import reports, study
from presslens.sources.schemas import SchemaError
from tests.support import (
    get_file_mtimes,
    collect_sorted_rows,
    stopping_at,
    write_articles,
)


def read_csv_rows(directory: Path) -> list[dict]:
    part_files = sorted(directory.glob("part-*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]


@pytest.fixture
def inputs(tmp_path: Path) -> study.Inputs:
    base_row = {"language": "en", "publisher": "a.de", "published_date": "2020-03-05"}
    rows = [
        base_row | {"author": "Bob Ek", "plain_text": "Heat, dry"},
        base_row | {"author": "Ann Lee", "plain_text": "rain"},
        base_row | {"author": "Desk", "published_date": "", "publisher": "a.fr"},
    ]
    for year in ("2015", "2020"):
        write_articles(
            tmp_path / "corpus" / year / "a.parquet", rows, drop=["partition_year"]
        )
    (tmp_path / "lexicon.csv").write_text("Country Code,Translation\nEN,|heat, dry|\n")
    (tmp_path / "names.csv").write_text("name,gender\nann,F\nAnn,F\nbob,M\n")
    return study.Inputs(
        str(tmp_path / "corpus"),
        lexicon=str(tmp_path / "lexicon.csv"),
        names_by_language=str(tmp_path / "names.csv"),
        names_by_country=str(tmp_path / "names.csv"),
    )


def test_interrupted_study_resumes_and_writes_all_tables(spark, inputs, tmp_path):
    output_dir = tmp_path / "out"
    with stopping_at(reports, "write_csv", call=6):
        study.run_reports(spark, inputs, str(output_dir))
    completed_mtimes = get_file_mtimes(output_dir / "topic_counts")
    partial_files = get_file_mtimes(output_dir / "byline_gender_report")

    assert collect_sorted_rows(study.run_reports(spark, inputs, str(output_dir))) == [
        ("byline_gender_report", 4, 3),
        ("gender_ratio_by_country", 1, 2),
        ("gender_ratio_matrix", 1, 1),
        ("monthly_language_counts", 2, 3),
        ("top_countries_per_year", 2, 3),
        ("topic_counts", 1, 1),
    ]
    assert (
        completed_mtimes
        and get_file_mtimes(output_dir / "topic_counts") == completed_mtimes
    )
    assert partial_files and not any(path.exists() for path in partial_files)

    bylines_dir = output_dir / "byline_gender_report"
    ratios_dir = output_dir / "gender_ratio_by_country"
    assert read_csv_rows(bylines_dir / "coverage") == [
        {"year": "2020", "n_before": "3", "n_after": "3"}
    ]
    assert [row["author"] for row in read_csv_rows(bylines_dir / "matched")] == [
        "Ann Lee",
        "Ann Lee",
        "Bob Ek",
    ]
    assert read_csv_rows(bylines_dir / "unmatched") == [
        {"year": "2020", "first_name": "desk"}
    ]
    assert [row["column"] for row in read_csv_rows(bylines_dir / "schema")] == [
        "name",
        "gender",
    ]
    assert read_csv_rows(ratios_dir / "labels") == [
        {"gender": "female"},
        {"gender": "male"},
    ]
    assert read_csv_rows(ratios_dir / "wide") == [
        {"country": "Germany", "male": "1", "female": "1", "male_female_ratio": "1.0"}
    ]


def test_changing_years_recomputes_completed_report(spark, inputs, tmp_path):
    for years, expected_total in [([2020], 3), ([2015, 2020], 6), ([1999], 0)]:
        summary_df = study.run_reports(
            spark,
            replace(inputs, years=years),
            str(tmp_path / "out"),
            ["top_countries_per_year"],
        )
        assert summary_df.first().total == expected_total


def test_new_corpus_files_are_counted_only_with_redo(spark, inputs, tmp_path):
    run_report = partial(
        study.run_reports, spark, inputs, f"{tmp_path}/out", ["monthly_language_counts"]
    )
    run_report()
    write_articles(Path(inputs.corpus, "2020", "b.parquet"), [{}])
    assert run_report().first().total == 3
    assert run_report(redo=True).first().total == 4


def test_invalid_inputs_fail_before_writing_output(spark, inputs, tmp_path):
    write_articles(
        tmp_path / "textless" / "2020" / "a.parquet", [{}], drop=["plain_text"]
    )
    cases = [
        (FileNotFoundError, {"lexicon": None}),
        (FileNotFoundError, {"corpus": str(tmp_path / "nowhere")}),
        (SchemaError, {"names_by_country": inputs.lexicon}),
        (SchemaError, {"corpus": str(tmp_path / "textless")}),
    ]
    for expected_error, overrides in cases:
        with pytest.raises(expected_error):
            study.run_reports(
                spark, replace(inputs, **overrides), str(tmp_path / "out")
            )
    assert not (tmp_path / "out").exists()


def test_cli_runs_selected_reports(spark, inputs, tmp_path, capsys):
    cli.main(
        [
            "reports",
            "--corpus",
            inputs.corpus,
            "--years",
            "2015-2020",
            "--lexicon",
            inputs.lexicon,
        ]
        + ["--reports", "topic_counts", "--output", str(tmp_path / "out")]
    )
    assert "|topic_counts|2     |2    |" in capsys.readouterr().out


def test_cli_writes_analysis_to_csv(spark, awkward_dir, tmp_path):
    cli.main(
        ["run", "gender_counts_total", "--data", awkward_dir, "--csv", str(tmp_path)]
    )
    assert {row["gender"] for row in read_csv_rows(tmp_path)} >= {"F", "M"}


def test_cli_streams_from_inbox(spark, inputs, tmp_path, capsys):
    cli.main(
        [
            "stream",
            "monthly-counts",
            "--inbox",
            inputs.corpus,
            "--store",
            f"{tmp_path}/store",
        ]
    )
    assert "|3    |en      |4 " in capsys.readouterr().out


def test_cli_reports_missing_inputs(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            [
                "stream",
                "topic-weekly",
                "--inbox",
                str(tmp_path),
                "--store",
                str(tmp_path),
            ]
        )
    assert "topic-weekly needs --lexicon" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", "crawl_gaps", "--data", str(tmp_path)])
    assert "articles.parquet" in capsys.readouterr().err


def test_study_handles_mixed_date_types_across_shards(spark, inputs, tmp_path):
    common_columns = {
        "language": ["en"],
        "publisher": ["a.de"],
        "author": ["Ann"],
        "plain_text": ["heat, dry"],
    }
    shard_dates = {"2019_0.parquet": date(2019, 3, 1), "2020_0.parquet": "2020-03-09"}
    (tmp_path / "source").mkdir()
    for name, published_date in shard_dates.items():
        pq.write_table(
            pa.table(common_columns | {"published_date": [published_date]}),
            tmp_path / "source" / name,
        )
    (tmp_path / "full.json").write_text(
        json.dumps([{"rfilename": name} for name in shard_dates])
    )
    option_paths = {"listing": "full.json", "lexicon": "lexicon.csv"}
    option_paths |= dict.fromkeys(
        ["names-by-language", "names-by-country"], "names.csv"
    )
    option_paths |= {
        directory: directory for directory in ["source", "destination", "output", "csv"]
    }
    cli.main(
        [
            "study",
            *(f"--{option}={tmp_path / name}" for option, name in option_paths.items()),
        ]
    )
    totals = {
        row["report"]: int(row["total"]) for row in read_csv_rows(tmp_path / "csv")
    }
    assert totals == dict.fromkeys(study.REPORTS, 2) | {"byline_gender_report": 4}
    (monthly_row,) = read_csv_rows(
        tmp_path / "output" / "monthly_language_counts" / "report"
    )
    assert monthly_row == {"month": "3", "language": "en", "total_article_count": "2"}
