"""Queries that run each operator with default settings on a full table in a data directory.

Each query returns a report with one row per document, page or chunk. Large values are replaced by
checksums so that two runs or two copies of a corpus are cheap to compare.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.llm import (
    decontamination,
    jaccard_join,
    packing,
    personal_data,
    secret_scan,
    sharding,
    site_templates,
    token_store,
    toxicity,
)
from presslens.llm.tables import join_spans, read
from presslens.sources.workspace import new_scratch_path


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to ORC, then read them back and report their checksums."""
    store_path = new_scratch_path(spark, "tokens")
    token_store.write_tokens(read(spark, data_dir, "documents"), store_path)
    checksum = token_store.ids_crc32("ids").alias("ids_crc32")
    return token_store.read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    contamination = decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a checksum of the unobfuscated ones."""
    findings = personal_data.find_personal_data(read(spark, data_dir, "documents"))
    findings = findings.withColumn(
        "base", F.filter("spans", lambda span: ~span.disguised)
    )
    return findings.select(
        "doc_id",
        *_span_summary(F.col("base"), F.col("spans"), personal_data.PII_KINDS),
        (F.size("spans") - F.size("base")).cast("long").alias("n_disguised"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join.find_near_duplicates(read(spark, data_dir, "documents")).groups


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and report the position of each chunk."""
    chunks = packing.pack_documents(read(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets, with counts of copied examples and likely live secrets."""
    kinds = [detector.kind for detector in secret_scan.GENERIC_DETECTORS]
    findings = secret_scan.scan_secrets(read(spark, data_dir, "documents"))
    generic_secrets = F.filter("secrets", lambda secret: secret.kind.isin(kinds))
    live_secrets = F.filter("secrets", lambda secret: secret.verdict == "live")
    return findings.select(
        "doc_id",
        *_span_summary(generic_secrets, F.col("secrets"), kinds),
        _count_occurrences(F.col("secrets.verdict"), "example").alias("n_example"),
        F.size(live_secrets).cast("long").alias("n_live"),
        join_spans(live_secrets).alias("live_spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity prediction and classifier chain probabilities."""
    docs = read(spark, data_dir, "documents")
    chain = toxicity.fit_toxicity_chain(docs, read(spark, data_dir, "labels"))
    return toxicity.score_documents(docs, chain).select(
        "doc_id", "toxic", "p_toxic", "p_junk"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    return site_templates.extract_main_text(read(spark, data_dir, "pages"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards balanced by byte size.

    ``law`` names the balancing metric. ``grown_shard``, the document's shard after adding one more
    shard, is null because it is only defined when the assignment depends on ids alone.
    """
    return sharding.shard_documents(read(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _span_summary(
    base_spans: Column, all_spans: Column, kinds: Iterable[str]
) -> list[Column]:
    return [
        *(
            _count_occurrences(base_spans.kind, kind).alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(join_spans(base_spans), 256).alias("base_sha256"),
        join_spans(all_spans).alias("spans"),
    ]


def _count_occurrences(values: Column, target: str) -> Column:
    return F.size(F.filter(values, lambda value: value == target)).cast("long")
