"""Terms from glossary pages. See ``operators.glossary`` and ``jobs.side_inputs``."""

from pyspark.sql import DataFrame, SparkSession

from presslens.jobs import side_inputs
from presslens.operators import glossary
from presslens.plans.sql import ENTRIES
from presslens.sources.tables import read_table, read_tables, table_path
from presslens.sources.workspace import new_scratch_path


def extract_glossary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract terms and language codes from the glossary pages and write them as a lexicon file."""
    path = table_path(data_dir, "glossary_pages")
    return side_inputs.extract_glossary(
        spark, path, output or new_scratch_path(spark, "glossary")
    )


EXTRACT_GLOSSARY_SQL = f"WITH {ENTRIES} SELECT * FROM entries"


def merge_glossary_into_lexicon(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all glossary terms into the stored lexicon, with a source document count per term."""
    pages, lexicon = read_tables(spark, data_dir, "glossary_pages", "lexicon")
    output_path = output or new_scratch_path(spark, "lexicon")
    return side_inputs.merge_glossary_into_lexicon(pages, lexicon, output_path)


MERGE_GLOSSARY_INTO_LEXICON_SQL = f"""
WITH {ENTRIES}
SELECT lower(language) AS language, lower(term) AS term, count(DISTINCT doc_id) AS n_docs,
    CASE WHEN n_docs = 0 THEN 'kept' WHEN count(doc_id) < count(*) THEN 'confirmed' ELSE 'added' END
        AS status
FROM (
    SELECT code AS language, term, doc_id FROM entries
    UNION ALL SELECT language, term, NULL FROM lexicon WHERE language <> '' AND term <> ''
)
GROUP BY 1, 2"""


def glossary_topic_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count articles containing any glossary term, per partition year and language."""
    pages, articles = read_tables(spark, data_dir, "glossary_pages", "articles")
    return side_inputs.glossary_topic_counts(
        pages, articles, output or new_scratch_path(spark, "topics")
    )


GLOSSARY_TOPIC_COUNTS_SQL = f"""
WITH {ENTRIES},
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS nth, partition_year AS year, language, lower(plain_text) AS text
    FROM articles
)
SELECT year, language, count(DISTINCT nth) AS n_articles, count(DISTINCT term) AS n_terms
FROM texts JOIN (SELECT DISTINCT lower(code) AS language, lower(term) AS term FROM entries)
    USING (language)
WHERE contains(text, term) GROUP BY ALL"""


def missing_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find translations of lexicon terms that appear in the glossaries but not in the lexicon."""
    pages, lexicon = read_tables(spark, data_dir, "glossary_pages", "lexicon")
    return glossary.missing_translations(glossary.extract_glossary(pages), lexicon)


MISSING_TRANSLATIONS_SQL = f"""
WITH {ENTRIES},
found AS (SELECT doc_id, page_idx, lower(code) AS language, lower(term) AS term FROM entries),
listed AS (SELECT lower(language) AS language, lower(term) AS term FROM lexicon)
SELECT absent.language, absent.term, count(DISTINCT doc_id) AS n_docs,
    min(present.term) AS translates
FROM (FROM found ANTI JOIN listed USING (language, term)) AS absent
    JOIN (FROM found SEMI JOIN listed USING (language, term)) AS present USING (doc_id, page_idx)
GROUP BY 1, 2"""


def glossary_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group glossary terms into concepts across languages."""
    entries = glossary.extract_glossary(read_table(spark, data_dir, "glossary_pages"))
    return glossary.glossary_concepts(entries)
