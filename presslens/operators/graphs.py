"""Distributed connected components for graphs that do not fit on one machine."""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslens.kernels import union_find
from presslens.operators.grouping import explode_non_null
from presslens.operators.joins import lookup
from presslens.sources.workspace import materialize

# Maximum number of edges a task holds in memory at once.
EDGES_PER_RUN = 1_000_000


def connected_components(groups: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given arrays of connected ``members``.

    Members are strings or numbers, and the label is an arbitrary member of the component. Each
    group becomes a star graph, with one edge per member instead of one per pair.

    Each iteration runs union-find within every task and contracts the graph to the local roots,
    linking those that share a node. A node yields one row per batch of edges regardless of its
    degree, so high-degree nodes cause no skew. Roots are re-ranked in each iteration, which shrinks
    even a long chain by a constant factor. Labels are then propagated back through the iterations.
    """
    edges = explode_non_null(
        groups.withColumn("a", F.array_min("members")), "members", "b", "a"
    )
    is_parent = F.col("root") == F.col("parent")
    parent_mappings = []
    for iteration in count():
        roots = materialize(_contract_edges(edges, iteration), "components")
        parent_mappings.append(roots.filter(is_parent).select("node", "parent"))
        edges = roots.filter(~is_parent).select("parent", "root").toDF("a", "b")
        if edges.isEmpty():
            break
        edges = edges.distinct().hint("rebalance", "a")

    labels = parent_mappings.pop().toDF("node", "component")
    for parents in reversed(parent_mappings):
        propagated = lookup(
            parents, labels.toDF("parent", "component"), "parent", how="left"
        )
        component = F.coalesce("component", "parent").alias("component")
        labels = materialize(propagated.select("node", component), "components")
    return labels


def _contract_edges(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each ``node, root`` pair, with the node's lowest-ranked local root as ``parent``."""
    ranks = {
        f"{endpoint}_rank": F.xxhash64(F.lit(iteration), endpoint) for endpoint in "ab"
    }
    find_local_roots = partial(union_find.local_roots, max_edges=EDGES_PER_RUN)
    node_type = edges.schema["a"].dataType.simpleString()
    # Sort so that edge batches, and hence a retried task's output, do not depend on fetch order.
    roots = (
        edges.sortWithinPartitions("a", "b")
        .withColumns(ranks)
        .mapInArrow(find_local_roots, f"node {node_type}, root {node_type}")
    )
    rank_window = Window.partitionBy("node").orderBy(
        F.xxhash64(F.lit(iteration), "root"), "root"
    )
    return roots.withColumn("parent", F.first("root").over(rank_window)).distinct()
