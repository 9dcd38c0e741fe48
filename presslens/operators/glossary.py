"""Extract terms and concepts from the page text of multilingual glossaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslens.defaults import GLOSSARY_SKIP_LAST_PAGES, GLOSSARY_CODES
from presslens.functions.pages import entry_code, entry_term, split_page_blocks
from presslens.operators.graphs import connected_components
from presslens.operators.joins import lookup
from presslens.operators.matching import normalize_lexicon


def extract_glossary(
    pages: DataFrame,
    codes: Sequence[str] = GLOSSARY_CODES,
    skip_last_pages: int = GLOSSARY_SKIP_LAST_PAGES,
) -> DataFrame:
    """Parse pages into glossary entries: ``doc_id, page_idx, entry_idx, code, term``.

    A line starting with one of ``codes`` begins an entry, and other lines continue it. Entries
    never span pages, so each page is parsed in the task that reads it, regardless of document size.
    """
    last_pages = pages.groupBy("doc_id").agg(
        F.max("page_idx").cast("long").alias("last_page")
    )
    blocks = F.posexplode(split_page_blocks(F.col("text"), codes)).alias(
        "entry_idx", "block"
    )
    return (
        lookup(pages, last_pages, "doc_id")
        .filter(F.col("page_idx") <= F.col("last_page") - skip_last_pages)
        .select("doc_id", "page_idx", blocks)
        .filter(F.col("entry_idx") > 0)
        .withColumn("code", entry_code(F.col("block")))
        .withColumn("term", entry_term(F.col("block")))
        .drop("block")
    )


def glossary_to_lexicon(entries: DataFrame) -> DataFrame:
    """Convert glossary entries to a lexicon by renaming ``code`` to ``language``."""
    return entries.withColumnRenamed("code", "language")


def curated_terms(lexicon: DataFrame) -> DataFrame:
    """Return the distinct normalized ``language, term`` pairs of a curated lexicon."""
    terms = normalize_lexicon(lexicon).filter(F.col("language") != "")
    return terms.select("language", "term").distinct()


def term_sources(lexicon: DataFrame, entries: DataFrame) -> DataFrame:
    """Union glossary and curated terms as ``language, term, doc_id``, with a null ID if curated."""
    extracted = normalize_lexicon(glossary_to_lexicon(entries)).select(
        "language", "term", "doc_id"
    )
    return extracted.unionByName(curated_terms(lexicon), allowMissingColumns=True)


def merge_term_sources(sources: DataFrame) -> DataFrame:
    """Aggregate deduplicated :func:`term_sources` rows into ``language, term, n_docs, status``.

    ``status`` is ``kept`` for a term found only in the curated lexicon, ``added`` for one found
    only in glossaries, and ``confirmed`` for one found in both.
    """
    n_docs = F.count("doc_id")
    status = (
        F.when(n_docs == 0, "kept")
        .when(n_docs < F.count("*"), "confirmed")
        .otherwise("added")
    )
    return sources.groupBy("language", "term").agg(
        n_docs.alias("n_docs"), status.alias("status")
    )


def missing_translations(entries: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Find glossary terms that share a page with a lexicon term but are not in the lexicon.

    Each page translates one concept, so these terms would fill gaps in the lexicon's language
    coverage. Returns ``language``, ``term``, ``n_docs`` (the number of supporting documents) and
    ``translates`` (the lexicographically smallest lexicon term on a shared page).
    """
    curated = curated_terms(lexicon).select(
        "language", "term", F.col("term").alias("listed")
    )
    min_curated_term = F.min("listed").over(Window.partitionBy("doc_id", "page_idx"))
    return (
        lookup(
            normalize_lexicon(glossary_to_lexicon(entries)),
            curated,
            "language",
            "term",
            how="left",
        )
        .withColumn("translates", min_curated_term)
        .filter(F.col("listed").isNull() & F.col("translates").isNotNull())
        .groupBy("language", "term")
        .agg(
            F.count_distinct("doc_id").alias("n_docs"),
            F.min("translates").alias("translates"),
        )
    )


def glossary_concepts(entries: DataFrame) -> DataFrame:
    """Group terms into concepts, the connected components of the page co-occurrence graph.

    Each concept is named after its lexicographically smallest ``CODE:term`` node.
    """
    node = F.concat_ws(":", "code", F.lower("term"))
    page_nodes = entries.groupBy("doc_id", "page_idx").agg(
        F.collect_set(node).alias("members")
    )
    terms = (
        connected_components(page_nodes)
        .withColumn("code", F.substring_index("node", ":", 1))
        .withColumn("term", F.substr("node", F.length("code") + 2))
    )
    concepts = (
        terms.groupBy("component", "code")
        .agg(F.min("node").alias("lowest"), F.count("*").alias("n"))
        .groupBy("component")
        .agg(
            F.min("lowest").alias("concept"),
            F.sum("n").alias("n_terms"),
            F.count("*").cast("int").alias("n_languages"),
        )
    )
    return lookup(terms, concepts, "component").drop("component", "node")
