"""Shard documents using balanced label propagation (Ugander and Backstrom, WSDM 2013).

Linked documents start evenly distributed. In each iteration, every document's edge weights are
summed by neighbouring shard, and a move is proposed if it would reduce the edge cut. Proposals are
aggregated into buckets, which are approved highest gain first within each shard's byte quota.
Unlinked documents are then assigned to balance the shard sizes, with the small ones placed last.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from presslens.llm import tables
from presslens.operators.joins import SaltedJoin, lookup
from presslens.sources.tables import literal_table
from presslens.sources.workspace import materialize

# Storage overhead per document, in addition to its text.
ROW_BYTES = 8

# Approximate total number of move buckets per gain value, regardless of the document count.
# This bounds both the buckets collected to the driver and the approved ones that are broadcast.
_BUCKETS_PER_GAIN = 1 << 13

# Stop after two consecutive iterations that approve less than this fraction of the buckets.
_CONVERGENCE_THRESHOLD = 0.1

_MOVE_BUCKET_KEY = ["shard", "target", "gain", "lot"]


def shard_documents(docs: DataFrame, n_shards: int = 24) -> DataFrame:
    """Assign documents to size-balanced shards, co-locating duplicate texts where they fit.

    Returns ``doc_id, size, text_crc32, shard, slot`` for every row. The size is the text's UTF-8
    byte length plus ``ROW_BYTES``. Null text is treated as empty, and other columns are ignored;
    see :func:`assign_shards` for the remaining edge cases.
    """
    doc_metadata = tables.select_doc_texts(docs).select(
        "doc_id",
        (F.octet_length("text").cast("long") + ROW_BYTES).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    doc_metadata = materialize(doc_metadata, "sizes")
    return assign_shards(
        doc_metadata.drop("digest"), build_star_links(doc_metadata, "digest"), n_shards
    )


def build_star_links(docs: DataFrame, key: str) -> DataFrame:
    """Return ``a, b, weight`` links from the smallest id in each group to its other members.

    Each group's weights sum to one, so the largest group is split first when shards fill up.
    """
    groups = docs.groupBy(key).agg(F.min("doc_id").alias("a"), F.count("*").alias("n"))
    members = lookup(
        docs.select(key, F.col("doc_id").alias("b")), groups.filter("n > 1"), key
    )
    return members.select("a", "b", (1 / (F.col("n") - 1)).alias("weight"))


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    max_iterations: int = 6,
    slack: float = 0.03,
) -> DataFrame:
    """Add a ``shard`` and a ``slot`` within it to rows with ``doc_id, size``.

    Shards and slots are numbered consecutively from 0. ``links`` are undirected: ``a, b`` and an
    optional positive ``weight``. Each shard's quota is the mean shard size. It is raised by up to
    ``slack`` only if nearly all documents are linked, to leave headroom for moves. No shard exceeds
    its quota by more than one document, so a group too large for a shard is split.

    A null size defaults to zero and a null weight to one. Links to null or unknown ids are ignored,
    and duplicate links count once. Rows that share a linked id move together; rows with a null id
    have no links. On a tie, a document stays in its current shard. Either input may be empty. Other
    columns are preserved, except that existing ``shard`` and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("need at least one shard")
    size = F.coalesce(F.col("size").cast("long"), F.lit(0))
    rows = docs.drop("shard", "slot").select(
        F.col("doc_id").cast("long"), size, F.struct("*")
    )
    rows = rows.toDF("node", "size", "row")
    edges = materialize(_build_symmetric_edges(links), "edges")
    linked_nodes = (
        rows.join(edges.select("node").distinct(), "node").groupBy("node").sum("size")
    )
    linked_nodes = materialize(linked_nodes.toDF("node", "size"), "linked")

    total_bytes, linked_bytes = (
        df.agg(F.sum("size")).first()[0] or 0 for df in (rows, linked_nodes)
    )
    quota = math.ceil(max(total_bytes, linked_bytes * (1 + slack)) / n_shards)
    assignments = materialize(
        _fill_smallest_shards(linked_nodes, [0] * n_shards, linked_bytes), "placement"
    )
    assignments = _propagate_labels(assignments, edges, n_shards, quota, max_iterations)

    sharded = materialize(rows.join(assignments.drop("size"), "node", "left"), "placed")
    is_unassigned = F.col("shard").isNull()
    for size_threshold in (
        sharded.filter(is_unassigned).agg(F.avg("size")).first()[0] or 0,
        -math.inf,
    ):
        in_batch = is_unassigned & (F.col("size") > size_threshold)
        batch_bytes = sharded.filter(in_batch).agg(F.sum("size")).first()[0] or 0
        assigned_batch = _fill_smallest_shards(
            sharded.filter(in_batch),
            _compute_shard_loads(sharded, n_shards),
            batch_bytes,
        )
        sharded = materialize(
            sharded.filter(~in_batch).unionByName(assigned_batch), "placed"
        )
    with_slots = tables.with_exclusive_cumsum(
        sharded, "slot", F.lit(1), ["node", "size"], ["shard"]
    )
    return with_slots.select("row.*", "shard", "slot")


def _build_symmetric_edges(links: DataFrame) -> DataFrame:
    """Return deduplicated ``node, neighbour, weight`` edges in both directions."""
    weight = F.coalesce(
        F.col("weight") if "weight" in links.columns else F.lit(1), F.lit(1.0)
    )
    endpoints = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("neighbour"))
        for a, b in ("ab", "ba")
    ]
    edges = links.filter(F.col("a") != F.col("b")).select(
        F.inline(F.array(*endpoints)), weight
    )
    edges = edges.toDF("node", "neighbour", "weight")
    return edges.groupBy("node", "neighbour").agg(F.max("weight").alias("weight"))


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    n_shards: int,
    quota: int,
    max_iterations: int,
) -> DataFrame:
    """Propagate labels until convergence or ``max_iterations`` and return ``node, size, shard``."""
    loads = _compute_shard_loads(assignments, n_shards)
    salted_edges = SaltedJoin(edges, "neighbour")
    n_stalled = 0
    for iteration in range(max_iterations):
        proposals = materialize(
            _propose_moves(assignments, salted_edges, iteration, n_shards), "requests"
        )
        buckets = (
            proposals.filter(F.col("gain").isNotNull())
            .groupBy(*_MOVE_BUCKET_KEY)
            .sum("size")
            .collect()
        )
        if not buckets:
            break
        approved, loads = _approve_moves(buckets, loads, quota)
        schema = (
            ", ".join(f"{name} int" for name in _MOVE_BUCKET_KEY) + ", moves_to int"
        )
        moves = literal_table(edges.sparkSession, approved, schema)
        shard = F.coalesce("moves_to", "shard").alias("shard")
        assignments = proposals.join(
            F.broadcast(moves), _MOVE_BUCKET_KEY, "left"
        ).select("node", "size", shard)
        n_stalled = (
            n_stalled + 1
            if len(approved) < _CONVERGENCE_THRESHOLD * len(buckets)
            else 0
        )
        if n_stalled == 2:
            break
    return assignments


def _compute_shard_loads(assignments: DataFrame, n_shards: int) -> list[int]:
    bytes_by_shard = dict(assignments.groupBy("shard").sum("size").collect())
    return [bytes_by_shard.get(shard, 0) for shard in range(n_shards)]


def _propose_moves(
    assignments: DataFrame, edges: SaltedJoin, iteration: int, n_shards: int
) -> DataFrame:
    """Add each node's best ``target`` shard, floored log2 ``gain`` if any, and bucket (``lot``).

    Nodes move towards neighbours with smaller ids in even iterations and larger ids in odd ones,
    so that two neighbours do not simply swap shards. A node that must wait has a null target.
    """
    neighbours = assignments.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("target")
    )
    is_eligible = (F.col("neighbour") < F.col("node")) == (iteration % 2 == 0)
    affinities = (
        edges.join(neighbours)
        .groupBy("node", "target")
        .agg(
            F.sum("weight").cast("float").alias("pull"),
            F.bool_or(is_eligible).alias("is_open"),
        )
    )
    tie_breaker = F.xxhash64("node", "target", F.lit(iteration))
    current_affinity = F.max(
        F.when(F.col("target") == F.col("shard"), F.col("pull")).otherwise(0)
    )
    best = F.max(F.struct("pull", "is_open", tie_breaker, "target"))
    n_buckets = max(_BUCKETS_PER_GAIN // n_shards**2, 1)
    return (
        assignments.join(affinities, "node", "left")
        .groupBy("node", "size", "shard")
        .agg(
            F.when(best.is_open, best.target).alias("target"),
            F.floor(F.log2(best.pull - current_affinity)).cast("int").alias("gain"),
        )
        .withColumn("lot", F.pmod(F.hash("node", F.lit(iteration)), n_buckets))
    )


def _approve_moves(
    buckets: list[Row], loads: Sequence[int], quota: int
) -> tuple[list[tuple], list[int]]:
    """Return the approved move buckets with their targets, and the resulting shard loads.

    All moves are tentatively approved so that shards can swap nodes. Overloaded shards then reject
    their lowest-gain incoming moves, which may in turn overload the source shards.
    """
    limits = [max(load, quota) for load in loads]
    loads = list(loads)
    incoming: list[list[tuple]] = [[] for _ in loads]
    for shard, target, gain, bucket_id, size in buckets:
        if target is not None:
            incoming[target].append((gain, bucket_id, shard, size))
            loads[shard] -= size
            loads[target] += size
    incoming = [sorted(queue, reverse=True) for queue in incoming]
    while overloaded := [
        shard for shard, load in enumerate(loads) if load > limits[shard]
    ]:
        for target in overloaded:
            while loads[target] > limits[target]:
                *_, shard, size = incoming[target].pop()
                loads[target] -= size
                loads[shard] += size
    approved = [
        (shard, target, gain, bucket_id, target)
        for target, queue in enumerate(incoming)
        for gain, bucket_id, shard, _ in queue
    ]
    return approved, loads


def _fill_smallest_shards(
    df: DataFrame, loads: Sequence[int], total_bytes: int
) -> DataFrame:
    """Assign each row a ``shard`` by water-filling the least loaded shards with ``total_bytes``."""
    cumulative_loads = accumulate(sorted(loads))
    target_load = min(
        (total_bytes + load_sum) / n
        for n, load_sum in enumerate(cumulative_loads, start=1)
    )
    bounds = list(accumulate(max(target_load - load, 0.0) for load in loads))
    bounds = F.lit([bound if bound < bounds[-1] else math.inf for bound in bounds])
    with_offsets = tables.with_exclusive_cumsum(
        df, "before", F.col("size"), ["node", "size"]
    )
    midpoint = F.col("before") + F.col("size") / 2
    shard_index = F.size(F.filter(bounds, lambda bound: bound <= midpoint))
    return with_offsets.withColumn("shard", shard_index).drop("before")
