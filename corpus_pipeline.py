"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns,
including extra ones. Nulls in columns other than ``doc_id`` and ``text`` pass through, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.llm import (
    decontamination,
    jaccard_join,
    packing,
    personal_data,
    tables,
    toxicity,
)
from presslens.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain fitted on the labelled data in ``sf_dir``.

    Each row is classified by its own text, regardless of id. Null and empty texts are kept.
    """
    training_tables = (
        tables.read(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return docs.filter(
        ~toxicity.classify_text(toxicity.fit_toxicity_chain(*training_tables))["toxic"]
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group.

    Texts with no words are never grouped and are kept. Output ids are unique: rows with a null id
    are dropped, and for duplicate ids the row whose text sorts first is kept.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    groups = jaccard_join.find_near_duplicates(docs_with_id).groups
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    canonical_docs = docs_with_id.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    first_row = F.min_by("row", tables.text_or_empty("row.text"))
    return canonical_docs.groupBy("doc_id").agg(first_row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or a shorter item in full.

    Null and empty texts are kept. Rows with the same id (even null) are kept or dropped together.
    """
    contamination = decontamination.find_contamination(
        docs, tables.read(spark, sf_dir, "benchmark")
    )
    contaminated_ids = materialize(
        contamination.filter(F.col("n_hit") > 0).select("doc_id"), "contaminated"
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholder tags and recompute ``n_chars``, preserving all rows and nulls."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return one row of token ids per chunk.

    A null or empty text is encoded as just the end-of-text token.
    """
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_identifiers),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
