"""Union-find over the edges of a single partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def local_roots(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Find the connected components within each chunk of about ``max_edges`` edges.

    Input columns are ``a, b, a_rank, b_rank``. Output columns are ``node, root``, where ``root``
    is the lowest-ranked node in the component.
    """
    pending, n_edges = [], 0
    for batch in batches:
        pending.append(batch)
        n_edges += len(batch)
        if n_edges >= max_edges:
            yield _find_roots(pa.Table.from_batches(pending))
            pending, n_edges = [], 0
    if n_edges:
        yield _find_roots(pa.Table.from_batches(pending))


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    endpoints = [
        edges.select([side, f"{side}_rank"]).rename_columns(["node", "rank"])
        for side in "ab"
    ]
    ranked = (
        pa.concat_tables(endpoints)
        .group_by(["rank", "node"], use_threads=False)
        .aggregate([])
    )
    nodes = ranked.sort_by([("rank", "ascending"), ("node", "ascending")])[
        "node"
    ].combine_chunks()
    a, b = (pc.index_in(edges[side], nodes).to_numpy() for side in "ab")
    parent = np.arange(len(nodes))
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        a, b = parent[a], parent[b]
    return pa.record_batch({"node": nodes, "root": nodes.take(parent)})
