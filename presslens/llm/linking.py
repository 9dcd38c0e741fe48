"""Connected components of similar texts that share buckets, without enumerating all pairs.

The members of each bucket are first compared with a single hub, which connects a group of
near-duplicates in linear time. After that, only members in different components need comparing, so
the resulting components are identical to those from an all-pairs comparison within each bucket.

A posting is ``bucket, node, size, reach``, where ``reach`` is the largest size the node can match.
Two nodes can link through a bucket only if neither one's ``size`` exceeds the other's ``reach``.
"""

import math
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.operators import graphs
from presslens.operators.joins import lookup
from presslens.sources.corpus import union_all
from presslens.sources.workspace import materialize

# Hub rounds stop when the remaining comparisons are within either limit, or when progress stalls.
FEW_COMPARISONS = 50_000_000
FEW_COMPARISONS_PER_POSTING = 100
_PATIENCE = 3

# A bucket's final comparisons are split across tasks in square tiles of this many members per side.
TILE_SIDE = 256

_POSTING = ["bucket", "node", "size", "reach"]


class PairPrefilter(NamedTuple):
    """A cheap filter with no false negatives: ``node, sketch`` rows and a pairwise predicate."""

    sketches: DataFrame
    may_link: Callable[[Column, Column], Column]


class NearDuplicates(NamedTuple):
    """Documents with their ``component_id``, and verified links that connect each component."""

    groups: DataFrame
    links: DataFrame


def connect(
    postings: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    screen: PairPrefilter | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the verified links and the component label (``node, label``) of every linked node.

    ``verify`` takes candidate pairs ``a, b`` and returns those that match.
    """
    members, components = _init_singleton_components(postings)
    links_by_round, comparison_counts = [], []
    for round_index in count():
        buckets = materialize(_summarize_unresolved_buckets(components), "buckets")
        comparisons = F.sum(F.col("n_members").cast("double") * F.col("n_outside"))
        n_postings, n_comparisons = buckets.agg(F.sum("n_members"), comparisons).first()
        if links_by_round and not n_postings:
            break
        comparison_counts.append(n_comparisons)
        is_final_round = round_index > 0 and _should_stop_hub_rounds(
            comparison_counts, n_postings
        )

        members = _apply_length_filter(members, buckets)
        pairs = (
            _generate_cross_component_pairs(members, screen)
            if is_final_round
            else _generate_hub_pairs(members)
        )
        links_by_round.append(
            materialize(verify(materialize(pairs.distinct(), "pairs")), "links")
        )
        labels = _label_components(union_all(links_by_round))
        if is_final_round:
            break
        members = materialize(_get_remaining_postings(members, labels), "members")
        components = (
            members.select("*", _hub_candidate())
            .groupBy("bucket", "label")
            .agg(
                F.min("size").alias("size"),
                F.max("reach").alias("reach"),
                F.count("*").alias("n"),
                F.max("hub").alias("hub"),
            )
        )
    return union_all(links_by_round), labels


def connect_all(
    postings: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    screen: PairPrefilter | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`connect`, but return every link exactly once. Large buckets are tiled."""
    members, components = _init_singleton_components(postings)
    members = _apply_length_filter(
        members, materialize(_summarize_unresolved_buckets(components), "buckets")
    )
    pairs = _generate_cross_component_pairs(members, screen)
    pairs = (
        pairs.select(F.least("a", "b"), F.greatest("a", "b")).toDF("a", "b").distinct()
    )
    links = materialize(verify(materialize(pairs, "pairs")), "links")
    return links, _label_components(links)


def with_link_counts(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Add each row's link count (``n_links``) and its ``representative_id`` in the links.

    ``rows`` has the same schema as in :func:`assign_component_ids`. Exact duplicates are counted
    without being expanded into pairs.
    """
    digest_groups = materialize(_group_exact_duplicates(rows), "classes")
    edges = (
        links.select("a", "b").union(links.select("b", "a")).toDF("node", "neighbour")
    )
    group_sizes = digest_groups.select(F.col("node").alias("neighbour"), "n")
    neighbour_counts = (
        lookup(edges, group_sizes, "neighbour")
        .groupBy("node")
        .agg(F.sum("n").alias("n_around"))
    )
    n_links = F.col("n") - 1 + F.coalesce("n_around", F.lit(0))
    link_counts = digest_groups.join(neighbour_counts, "node", "left").select(
        "digest", F.col("first_id").alias("representative_id"), n_links.alias("n_links")
    )
    rows = lookup(rows, link_counts.filter(F.col("n_links") > 0), "digest", how="left")
    representative = F.coalesce("representative_id", "doc_id")
    return rows.withColumn("representative_id", representative).fillna(0, "n_links")


def assign_component_ids(
    rows: DataFrame, links: DataFrame, labels: DataFrame
) -> NearDuplicates:
    """Assign each document a ``component_id`` and map link endpoints back to document ids.

    ``rows`` has ``doc_id, node, digest``. Rows with the same digest are exact duplicates and are
    represented by their smallest node; a row with a null digest is a singleton. Each link's
    ``doc_id`` and ``other_id`` are the smallest ids among the duplicates at its two endpoints.
    """
    digest_groups = _group_exact_duplicates(rows).join(labels, "node", "left")
    digest_groups = digest_groups.filter((F.col("n") > 1) | F.col("label").isNotNull())
    digest_groups = materialize(
        digest_groups.withColumn("label", F.coalesce("label", "node")), "classes"
    )

    component_ids = digest_groups.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    digest_components = lookup(digest_groups, component_ids, "label").select(
        "digest", "component_id"
    )
    groups = lookup(rows, digest_components, "digest", how="left").drop(
        "node", "digest"
    )
    for side, id_column in [("a", "doc_id"), ("b", "other_id")]:
        ids = digest_groups.select(
            F.col("node").alias(side), F.col("first_id").alias(id_column)
        )
        links = links.join(ids, side).drop(side)
    return NearDuplicates(
        groups.withColumn("component_id", F.coalesce("component_id", "doc_id")), links
    )


def _group_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Return the minimum ``node``, minimum id (``first_id``) and row count ``n`` per ``digest``."""
    by_digest = rows.filter(F.col("digest").isNotNull()).groupBy("digest")
    return by_digest.agg(
        F.min("node").alias("node"),
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("n"),
    )


def _init_singleton_components(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the initial bucket members and components, with each node in its own component."""
    members = postings.withColumn("label", F.col("node"))
    components = members.select(
        "bucket", "label", "size", "reach", F.lit(1).alias("n"), _hub_candidate()
    )
    return members, components


def _apply_length_filter(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join members to their bucket's summary and drop those whose size rules out any match."""
    can_link = (F.col("reach") >= F.col("least_size")) & (
        F.col("size") <= F.col("most_reach")
    )
    return materialize(lookup(members, buckets, "bucket").filter(can_link), "members")


def _hub_candidate() -> Column:
    """Build a sortable struct whose maximum is the posting with the highest reach-to-size ratio."""
    return F.struct(
        F.try_divide("reach", "size"), "node", "size", "reach", "label"
    ).alias("hub")


def _summarize_unresolved_buckets(components: DataFrame) -> DataFrame:
    """Summarize buckets that span multiple components, given one row per bucket and component."""
    buckets = components.groupBy("bucket").agg(
        F.sum("n").alias("n_members"),
        (F.sum("n") - F.max("n")).alias("n_outside"),
        F.max(F.struct("n", "label"))["label"].alias("main_label"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.max("hub").alias("hub"),
    )
    return buckets.filter(
        (F.col("n_outside") > 0) & (F.col("least_size") <= F.col("most_reach"))
    )


def _should_stop_hub_rounds(comparison_counts: list[float], n_postings: int) -> bool:
    is_stalled = (
        len(comparison_counts) > _PATIENCE
        and comparison_counts[-1] > comparison_counts[-1 - _PATIENCE] / 2
    )
    return is_stalled or comparison_counts[-1] <= max(
        FEW_COMPARISONS, FEW_COMPARISONS_PER_POSTING * n_postings
    )


def _is_candidate_pair(one: Column, other: Column) -> Column:
    return (
        (one.label != other.label)
        & (one.size <= other.reach)
        & (other.size <= one.reach)
    )


def _generate_hub_pairs(members: DataFrame) -> DataFrame:
    member = F.struct("size", "reach", "label")
    return (
        members.filter(_is_candidate_pair(member, F.col("hub")))
        .select("hub.node", "node")
        .toDF("a", "b")
    )


def _get_remaining_postings(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the postings that still need comparing within their bucket, with updated labels."""
    remaining = members.filter(
        (F.col("node") != F.col("hub.node")) & (F.col("n_members") > 2)
    )
    labelled = remaining.select(*_POSTING).join(labels, "node", "left")
    return labelled.withColumn("label", F.coalesce("label", "node"))


def _generate_cross_component_pairs(
    members: DataFrame, screen: PairPrefilter | None
) -> DataFrame:
    """Pair each member outside its bucket's largest component with members of other components."""
    fields = ["node", "size", "reach", "label", "main_label"]
    if screen:
        members, fields = members.join(screen.sketches, "node"), [*fields, "sketch"]

    def assign_tiles(
        rows: DataFrame, alias: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        n_partitions, n_replicas = (
            F.ceil(F.col(f"n_{axis}") / TILE_SIDE)
            for axis in (hashed_axis, replicated_axis)
        )
        return rows.select(
            "bucket",
            F.pmod(F.xxhash64("node"), n_partitions).alias(hashed_axis),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(replicated_axis),
            F.struct(*fields).alias(alias),
        )

    non_main_members = members.filter(F.col("label") != F.col("main_label"))
    pairs = assign_tiles(non_main_members, "one", "outside", "members").join(
        assign_tiles(members, "other", "members", "outside"),
        ["bucket", "outside", "members"],
    )
    one, other = F.col("one"), F.col("other")
    is_candidate = _is_candidate_pair(one, other) & (
        (other.label == other.main_label) | (one.node < other.node)
    )
    if screen:
        is_candidate &= screen.may_link(one.sketch, other.sketch)
    return pairs.filter(is_candidate).select(one.node.alias("a"), other.node.alias("b"))


def _label_components(links: DataFrame) -> DataFrame:
    n_partitions = max(math.ceil(2 * links.count() / graphs.EDGES_PER_RUN), 1)
    edges = links.select(F.array("a", "b").alias("members")).coalesce(n_partitions)
    return graphs.connected_components(edges).toDF("node", "label")
