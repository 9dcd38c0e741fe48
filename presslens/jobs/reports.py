"""The six study reports. Each reads the corpus and any side inputs it needs, and writes CSV.

Schemas may differ between years, and the publication date may be stored as a string or a date.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from presslens.defaults import STUDY_YEARS
from presslens.operators import bylines, names, patterns, publishers, volume
from presslens.sources import files
from presslens.sources.corpus import (
    read_with_schema_drift,
    discover_columns,
    list_year_partitions,
)
from presslens.sources.csv_files import read_lexicon, read_names, write_csv
from presslens.sources.tables import describe_schema
from presslens.sources.workspace import materialize

log = logging.getLogger(__name__)

MAIN_TABLE = "report"


@dataclass(frozen=True)
class Report:
    """A report's main table and the named detail tables used to verify it."""

    table: DataFrame
    details: Mapping[str, DataFrame] = field(default_factory=dict)

    def save(self, output: str | None) -> "Report":
        """Write each table as CSV to its own subdirectory of ``output``, if provided."""
        if output is not None:
            for name, table in {**self.details, MAIN_TABLE: self.table}.items():
                write_csv(table, files.join(output, name))
        return self


def monthly_language_counts(
    spark: SparkSession,
    corpus: str,
    years: Sequence[int] = STUDY_YEARS,
    output: str | None = None,
) -> Report:
    """Count articles by calendar month and language.

    The ``schema`` detail table describes the earliest year partition.
    """
    first_year = sorted(list_year_partitions(spark, corpus, years).values())[:1]
    schema = discover_columns(spark, corpus, first_year)
    log.info("merged schema of %s in %s: %s", first_year, corpus, schema.simpleString())
    counts = volume.monthly_language_counts(
        read_with_schema_drift(spark, corpus, years)
    )
    return Report(counts, {"schema": describe_schema(spark, schema)}).save(output)


def top_countries_per_year(
    spark: SparkSession,
    corpus: str,
    countries: DataFrame,
    years: Sequence[int] = STUDY_YEARS,
    k: int = 5,
    output: str | None = None,
) -> Report:
    """Report the top ``k`` publisher countries by article count for each publication year."""
    articles = read_with_schema_drift(spark, corpus, years)
    return Report(publishers.top_countries_per_year(articles, countries, k)).save(
        output
    )


def topic_counts(
    spark: SparkSession,
    corpus: str,
    lexicon_file: str,
    years: Sequence[int] = STUDY_YEARS,
    output: str | None = None,
    unicode_case: bool = False,
    literal: bool = False,
) -> Report:
    """Count articles that mention a lexicon term, by partition year and language."""
    articles = read_with_schema_drift(spark, corpus, years)
    lexicon = read_lexicon(spark, lexicon_file)
    counts = patterns.topic_counts(articles, lexicon, unicode_case, literal)
    return Report(materialize(counts, "topic-counts")).save(output)


def byline_gender_report(
    spark: SparkSession,
    corpus: str,
    names_file: str,
    years: Sequence[int] = STUDY_YEARS,
    output: str | None = None,
    normalize_first: bool = False,
) -> Report:
    """Count bylines by partition year and gender label, with per-label totals under a null year.

    By default a byline counts once for each spelling of its first name in the dictionary; set
    ``normalize_first`` to count it once. The detail tables are the dictionary's ``schema``, byline
    counts before and after matching (``coverage``), ``matched`` bylines and ``unmatched`` names.
    """
    articles = read_with_schema_drift(spark, corpus, years)
    dictionary = read_names(spark, names_file)
    yearly_names = materialize(names.yearly_first_names(articles), "first-names")
    labels = materialize(names.name_labels(dictionary, normalize_first), "labels")
    details = {
        "schema": describe_schema(spark, dictionary.schema),
        "coverage": names.coverage(yearly_names, labels),
        "matched": bylines.label_bylines(articles, labels),
        "unmatched": names.unknown_names(yearly_names, labels),
    }
    return Report(
        bylines.yearly_counts_with_totals(yearly_names, labels), details
    ).save(output)


def gender_ratio_by_country(
    spark: SparkSession,
    corpus: str,
    names_file: str,
    countries: DataFrame,
    years: Sequence[int] = STUDY_YEARS,
    output: str | None = None,
) -> Report:
    """Report male and female bylines by country, with ``labels`` and ``wide`` detail tables."""
    articles = read_with_schema_drift(spark, corpus, years)
    dictionary = read_names(spark, names_file)
    counts = bylines.gender_counts_by_country(articles, dictionary, countries)
    counts = materialize(counts, "label-counts")
    details = {
        "labels": bylines.distinct_labels(counts),
        "wide": bylines.pivot_labels(counts),
    }
    return Report(bylines.ratio_by_country(counts), details).save(output)


def gender_ratio_matrix(
    spark: SparkSession,
    corpus: str,
    names_file: str,
    countries: DataFrame,
    years: Sequence[int] = STUDY_YEARS,
    output: str | None = None,
    repair_dates: bool = False,
) -> Report:
    """Report the male-to-female byline ratio by country and publication year."""
    articles = read_with_schema_drift(spark, corpus, years)
    dictionary = read_names(spark, names_file)
    matrix = bylines.gender_ratio_matrix(
        articles, dictionary, countries, years, repair_dates
    )
    return Report(matrix).save(output)
