"""Exact Jaccard join of word shingles using vertical partitioning (Rong et al., ICDE 2017).

Shingles are globally ordered by ascending frequency and range-partitioned into fragments at pivot
values. Each document's shingle set is split into disjoint segments, one per fragment. The overlap
of two documents is computed per fragment, and the partial counts are summed per pair.

Overlaps are computed only for candidate pairs that can meet the threshold. Candidates must share a
prefix shingle and pass the length, position and bitmap filters, none of which has false negatives.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.llm import linking, shingle_order
from presslens.operators.joins import SaltedJoin
from presslens.sources.workspace import materialize


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    n_fragments: int = 8,
    all_links: bool = False,
) -> linking.NearDuplicates:
    """Group documents into connected components by Jaccard similarity of at least ``threshold``.

    Texts are tokenized on ASCII whitespace, with A-Z lower-cased. A document's shingle set holds
    its distinct n-grams of ``shingle_words`` words; a shorter document becomes a single shingle.

    ``groups`` has ``doc_id, n_shingles, component_id`` for every row, where ``component_id`` is the
    smallest id in the component. ``links`` has ``overlap, jaccard, doc_id, other_id`` for enough
    pairs of distinct sets to connect every group.

    With ``all_links``, ``links`` has every matching pair of distinct sets, which is quadratic in
    the size of a near-duplicate group. ``groups`` then also has ``representative_id``, which
    identifies the row's set in ``links``, and ``n_links``, the number of other rows it matches,
    including exact duplicates.

    Null texts and texts without words have an empty set and never match. ``threshold`` is
    inclusive. Rows with null or duplicate ids are preserved, but a null id is never chosen to
    identify a group. Empty input produces empty output. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or n_fragments < 1:
        raise ValueError(
            "need 0 < threshold <= 1, and at least one word and one fragment"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    shingle_sets = materialize(
        shingle_order.build_ranked_shingle_sets(docs, shingle_words, min_jaccard),
        "shingle-sets",
    )
    records = materialize(
        _build_set_records(
            shingle_sets.filter(F.size("ranks") > 0), min_jaccard, n_fragments
        ),
        "segments",
    )

    sketches = records.select(
        "node", F.struct("size", "n_shared", "bitmap").alias("sketch")
    )
    connect = linking.connect_all if all_links else linking.connect
    links, labels = connect(
        _build_prefix_postings(records, min_jaccard),
        partial(_sum_partial_overlaps, records=records, share=min_jaccard),
        linking.PairPrefilter(
            sketches, partial(_passes_bitmap_filter, share=min_jaccard)
        ),
    )
    doc_nodes = shingle_sets.select(
        "doc_id", F.col("size").alias("n_shingles"), "node", "digest"
    )
    if all_links:
        doc_nodes = linking.with_link_counts(doc_nodes, links)
    return linking.assign_component_ids(doc_nodes, links, labels)


def _build_set_records(
    shingle_sets: DataFrame, share: Fraction, n_fragments: int
) -> DataFrame:
    """Deduplicate shingle sets and compute each one's ``prefix`` and per-fragment ``segments``."""
    pivots = _select_pivots(shingle_sets, n_fragments)

    def build_segment(low: int, high: int) -> Column:
        return F.filter("ranks", lambda rank: (rank >= low) & (rank < high))

    # These values are identical across duplicates, so any row can supply them.
    first_values = [F.first(name).alias(name) for name in ("size", "ranks", "bitmap")]
    min_overlap = F.ceil(F.col("size") * share.numerator / share.denominator).cast(
        "int"
    )
    return (
        shingle_sets.groupBy("digest")
        .agg(F.min("node").alias("node"), *first_values)
        .select(
            "node",
            "size",
            "bitmap",
            F.size("ranks").cast("long").alias("n_shared"),
            F.slice("ranks", 1, F.size("ranks") - min_overlap + 1).alias("prefix"),
            F.array(*map(build_segment, pivots, pivots[1:])).alias("segments"),
        )
    )


def _select_pivots(shingle_sets: DataFrame, n_fragments: int) -> list[int]:
    """Choose balanced fragment boundaries by sampling one shingle per set.

    The choice of pivots affects load balancing, not correctness.
    """
    sampled_rank = F.get("ranks", F.pmod(F.hash("node"), F.size("ranks")))
    probabilities = [(i + 1) / n_fragments for i in range(n_fragments)]
    quantiles = (
        shingle_sets.agg(F.percentile_approx(sampled_rank, probabilities)).first()[0]
        or []
    )
    return sorted({0, *quantiles[:-1], 2**63 - 1})


def _build_prefix_postings(records: DataFrame, share: Fraction) -> DataFrame:
    """Build an inverted index of prefixes. Shingles unique to one set sort first and are omitted.

    The overlap of two sets is bounded by the length of either suffix starting at their first common
    shingle. It must be at least ``t / (1 + t)`` of their combined size, which determines the
    posting's ``reach``, the largest set size it can match.
    """
    postings = records.select(
        "node", "size", "n_shared", F.posexplode("prefix").alias("at", "bucket")
    )
    suffix_length = F.col("n_shared") - F.col("at")
    max_match_size = F.floor(
        suffix_length * (share.numerator + share.denominator) / share.numerator
    ) - F.col("size")
    return postings.select("bucket", "node", "size", max_match_size.alias("reach"))


def _passes_bitmap_filter(one: Column, other: Column, share: Fraction) -> Column:
    """Check whether the overlap upper bound from two parity bitmaps meets the threshold.

    Each differing bit implies a shingle that is in only one of the sets.
    """
    hamming_distance = sum(
        F.bit_count(one.bitmap[cell].bitwiseXOR(other.bitmap[cell]))
        for cell in range(shingle_order.BITMAP_CELLS)
    )
    max_overlap = F.shiftright(one.n_shared + other.n_shared - hamming_distance, 1)
    return _is_similar(max_overlap, one.size + other.size, share)


def _sum_partial_overlaps(
    pairs: DataFrame, records: DataFrame, share: Fraction
) -> DataFrame:
    """Sum each pair's per-fragment overlaps and keep the pairs that meet the threshold."""

    def select_side(side: str) -> DataFrame:
        return records.select(
            F.col("node").alias(side), F.col("size").alias(f"{side}_size"), "segments"
        )

    def explode_segments(df: DataFrame, side: str) -> DataFrame:
        exploded = df.select(
            "*", F.posexplode("segments").alias("fragment", f"{side}_segment")
        )
        return exploded.drop("segments").filter(F.size(f"{side}_segment") > 0)

    left = explode_segments(SaltedJoin(pairs, "a").join(select_side("a")), "a")
    partial_overlap = F.size(F.array_intersect("a_segment", "b_segment"))
    overlap = F.col("overlap")
    total_size = F.col("sizes")
    return (
        left.join(explode_segments(select_side("b"), "b"), ["b", "fragment"])
        .groupBy("a", "b", (F.col("a_size") + F.col("b_size")).alias("sizes"))
        .agg(F.sum(partial_overlap).alias("overlap"))
        .filter(_is_similar(overlap, total_size, share))
        .select(
            "a", "b", "overlap", (overlap / (total_size - overlap)).alias("jaccard")
        )
    )


def _is_similar(overlap: Column, total_size: Column, share: Fraction) -> Column:
    return overlap * share.denominator >= (total_size - overlap) * share.numerator
