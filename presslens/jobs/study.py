"""Run all study reports as a single resumable job."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from presslens.defaults import STUDY_YEARS
from presslens.functions.numbers import zero_if_null
from presslens.jobs import ingest, reports
from presslens.sources import files, schemas
from presslens.sources.corpus import union_all, discover_schema_groups
from presslens.sources.csv_files import read_countries, read_csv, read_names

log = logging.getLogger(__name__)

_DATE_TYPES = (DateType(), TimestampNTZType())


@dataclass(frozen=True)
class Inputs:
    """Input paths and years for a study. Only paths used by the selected reports are required.

    The side inputs are CSV files. Without ``countries``, the default country map is used.
    """

    corpus: str
    years: Sequence[int] = STUDY_YEARS
    lexicon: str | None = None
    names_by_language: str | None = None
    names_by_country: str | None = None
    countries: str | None = None


@dataclass(frozen=True)
class _ReportSpec:
    """A report's job, its required inputs, and the expression summed for its control total."""

    job: Callable[..., reports.Report]
    columns: tuple[str, ...]
    side_inputs: tuple[str, ...]
    amount: Callable[[DataFrame], Column]


_REPORT_SPECS = {
    "monthly_language_counts": _ReportSpec(
        reports.monthly_language_counts,
        ("published_date", "language"),
        (),
        lambda df: df["total_article_count"],
    ),
    "top_countries_per_year": _ReportSpec(
        reports.top_countries_per_year,
        ("published_date", "publisher"),
        ("countries",),
        lambda df: df["count"],
    ),
    "topic_counts": _ReportSpec(
        reports.topic_counts,
        ("language", "plain_text"),
        ("lexicon",),
        lambda df: df["no_climate_articles"],
    ),
    "byline_gender_report": _ReportSpec(
        reports.byline_gender_report,
        ("author",),
        ("names_by_language",),
        lambda df: F.when(df["year"].isNotNull(), df["count"]),
    ),
    "gender_ratio_by_country": _ReportSpec(
        reports.gender_ratio_by_country,
        ("author", "publisher"),
        ("names_by_country", "countries"),
        lambda df: df["male"] + df["female"],
    ),
    "gender_ratio_matrix": _ReportSpec(
        reports.gender_ratio_matrix,
        ("author", "publisher", "published_date"),
        ("names_by_country", "countries"),
        lambda df: F.size(F.array_compact(F.array(df.drop("country").columns))),
    ),
}

REPORTS = tuple(_REPORT_SPECS)


def run_reports(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    names: Sequence[str] = REPORTS,
    redo: bool = False,
) -> DataFrame:
    """Write the named reports under ``output`` and return a ``report, n_rows, total`` summary.

    Once all of a report's tables are written, a completion marker records its inputs. Later runs
    with the same paths and years skip the report. Set ``redo`` to force a rebuild when the files
    at those paths have changed.
    """
    names = list(dict.fromkeys(names))
    check_inputs(spark, inputs, names)
    summaries = []
    for name in names:
        report_df = _get_or_create_report(
            spark, inputs, name, files.join(output, name), redo
        )
        total = zero_if_null(F.sum(_REPORT_SPECS[name].amount(report_df)))
        summaries.append(
            report_df.agg(F.lit(name), F.count("*"), total).toDF(
                "report", "n_rows", "total"
            )
        )
    return union_all(summaries)


def run_study_from_shards(
    spark: SparkSession,
    manifest_path: str,
    source: str,
    inputs: Inputs,
    output: str,
    start_shard: str | None = None,
) -> DataFrame:
    """Ingest the manifest's shards from ``source`` into ``inputs.corpus``, then run all reports.

    Returns the :func:`run_reports` summary. Reports are always rebuilt because ingestion may have
    changed the corpus. An interrupted run can be retried, or resumed from ``start_shard``.
    """
    for side_input in sorted(
        {kind for spec in _REPORT_SPECS.values() for kind in spec.side_inputs}
    ):
        _check_side_input(spark, side_input, getattr(inputs, side_input))
    ingest.ingest_full_corpus(spark, manifest_path, source, inputs.corpus, start_shard)
    return run_reports(spark, inputs, output, redo=True)


def check_inputs(
    spark: SparkSession, inputs: Inputs, names: Sequence[str] = REPORTS
) -> None:
    """Raise if the named reports lack valid inputs. Reads only file headers and footers."""
    if not names or set(names) - set(REPORTS):
        raise ValueError(
            f"reports must be some of {', '.join(REPORTS)}, not {list(names)}"
        )
    specs = [_REPORT_SPECS[name] for name in names]
    for side_input in sorted({kind for spec in specs for kind in spec.side_inputs}):
        _check_side_input(spark, side_input, getattr(inputs, side_input))
    if schema_groups := discover_schema_groups(spark, inputs.corpus, inputs.years):
        columns = sorted({column for spec in specs for column in spec.columns})
        required_fields = [schemas.ARTICLES[column] for column in columns]
        # Dates are read as strings. A column missing from some files is read as null for those.
        fields = [
            (
                StructField(field.name, StringType())
                if field.dataType in _DATE_TYPES
                else field
            )
            for _, schema in schema_groups
            for field in schema
        ]
        fields.sort(key=lambda field: field.dataType != StringType())
        schemas.require_columns(
            StructType(fields), required_fields, f"corpus {inputs.corpus}"
        )


def _check_side_input(spark: SparkSession, kind: str, path: str | None) -> None:
    if kind == "countries" and path is None:
        return
    if path is None or not files.exists(spark, path):
        raise FileNotFoundError(
            f"the chosen reports need a {kind} file; there is none at {path}"
        )
    if kind == "countries":
        read_countries(spark, path)
    elif kind != "lexicon":
        read_names(spark, path)
    elif len(read_csv(spark, path).columns) != len(schemas.LEXICON):
        raise schemas.SchemaError(
            f"lexicon {path}: two columns are needed, language and term"
        )


def _get_or_create_report(
    spark: SparkSession, inputs: Inputs, name: str, report_dir: str, redo: bool
) -> DataFrame:
    """Read a report's main table, building the report first unless a completed run is reusable."""
    spec = _REPORT_SPECS[name]
    paths = {kind: getattr(inputs, kind) for kind in spec.side_inputs}
    lineage = {"corpus": inputs.corpus, "years": list(inputs.years), **paths}
    marker_path = files.join(report_dir, "_finished")
    table_path = files.join(report_dir, reports.MAIN_TABLE)
    metadata = json.loads(files.read_marker(spark, marker_path) or "{}")
    if (
        not redo
        and metadata.get("made_from") == lineage
        and files.exists(spark, table_path)
    ):
        log.info("skipping %s, which is finished", name)
    else:
        if metadata:
            files.write_marker(spark, marker_path, "{}")
        side_inputs = [
            read_countries(spark, path) if kind == "countries" else path
            for kind, path in paths.items()
        ]
        report = spec.job(
            spark, inputs.corpus, *side_inputs, years=inputs.years, output=report_dir
        )
        metadata = {"made_from": lineage, "schema": report.table.schema.jsonValue()}
        files.write_marker(spark, marker_path, json.dumps(metadata))
        log.info("finished %s", name)
    return read_csv(spark, table_path, StructType.fromJson(metadata["schema"]))
