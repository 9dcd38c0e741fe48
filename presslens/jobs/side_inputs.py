"""Jobs that build the lexicons and name dictionaries used by the reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.defaults import GLOSSARY_SKIP_LAST_PAGES, GLOSSARY_CODES
from presslens.operators import glossary, names, topics
from presslens.operators.matching import normalize_lexicon
from presslens.sources import files
from presslens.sources.corpus import union_all
from presslens.sources.csv_files import read_names, write_csv, write_lexicon
from presslens.sources.snapshots import SnapshotTable
from presslens.sources.tables import read_pages, save_table
from presslens.sources.workspace import materialize

_LEXICON_TABLE_SCHEMA = "language string, term string, n_docs long, status string"
_TERM_SOURCES_SCHEMA = "language string, term string, doc_id long"


def prepare_names(
    spark: SparkSession, dictionary_paths: Mapping[str, str], output: str
) -> DataFrame:
    """Deduplicate each named CSV dictionary to one label per name and save their union."""
    dictionaries = [
        names.prepare_names(read_names(spark, path)).select(
            F.lit(name).alias("dictionary"), "*"
        )
        for name, path in dictionary_paths.items()
    ]
    return save_table(union_all(dictionaries), output)


def extract_glossary(
    spark: SparkSession,
    pages_path: str,
    output: str,
    codes: Sequence[str] = GLOSSARY_CODES,
    skip_last_pages: int = GLOSSARY_SKIP_LAST_PAGES,
) -> DataFrame:
    """Extract entries from stored glossary pages and write them as a lexicon file."""
    entries = glossary.extract_glossary(
        read_pages(spark, pages_path), codes, skip_last_pages
    )
    entries = materialize(entries, "entries")
    write_lexicon(glossary.glossary_to_lexicon(entries), output)
    return entries


def merge_glossary_into_lexicon(
    pages: DataFrame, lexicon: DataFrame, store: str
) -> DataFrame:
    """Merge glossary terms into the lexicon ``table`` under ``store`` and export it to ``csv``.

    The ``sources`` table tracks each term's provenance: the manually curated ``lexicon`` and every
    document that lists it. Incremental merges therefore give the same result as a single merge of
    all inputs.
    """
    sources_table = SnapshotTable(
        pages.sparkSession, files.join(store, "sources"), _TERM_SOURCES_SCHEMA
    )
    new_sources = glossary.term_sources(lexicon, glossary.extract_glossary(pages))
    sources_table.publish(
        sources_table.read().unionByName(new_sources).distinct(),
        (sources_table.progress() or 0) + 1,
    )
    lexicon_table = SnapshotTable(
        pages.sparkSession, files.join(store, "table"), _LEXICON_TABLE_SCHEMA
    )
    lexicon_table.publish(
        glossary.merge_term_sources(sources_table.read()), sources_table.progress()
    )
    write_lexicon(lexicon_table.read(), files.join(store, "csv"))
    return lexicon_table.read()


def glossary_topic_counts(
    pages: DataFrame, articles: DataFrame, output: str
) -> DataFrame:
    """Search the corpus for every glossary term and write the ``lexicon`` and the ``report``."""
    terms = normalize_lexicon(
        glossary.glossary_to_lexicon(glossary.extract_glossary(pages))
    )
    lexicon = materialize(terms.select("language", "term").distinct(), "lexicon")
    write_lexicon(lexicon, files.join(output, "lexicon"))
    report = materialize(topics.topic_reach(articles, lexicon), "topic-counts")
    write_csv(report, files.join(output, "report"))
    return report
