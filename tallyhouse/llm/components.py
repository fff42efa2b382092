"""Connected components of a graph of near-duplicate links.

Every edge points from a node to a smaller one, its parent. Each iteration redirects edges to the
smallest grandparent (pointer jumping), repartitions them by node, and contracts each partition
locally. This is the large-star/small-star algorithm, which converges in a logarithmic number of iterations.
Edges are never grouped by parent, so even very large components stay distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, isnotnull, least

from tallyhouse.operators.frames import pick
from tallyhouse.operators.joins import join_lookup
from tallyhouse.runtime.scratch import materialize, write_scratch

EDGES_PER_TASK = 1_000_000


def contract_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of an edge list and, for each, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots, (left, right) = np.arange(len(nodes)), endpoints.reshape(2, -1)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return nodes, nodes[roots]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        child, parent, jumped = (
            col.to_numpy() for col in pa.Table.from_batches(batches).columns
        )
        nodes, roots = contract_edges(child, parent)
        non_root = nodes != roots
        changed = jumped.any() or len(np.unique(child)) < len(child)
        yield pa.record_batch(
            {
                "node": nodes[non_root],
                "parent": roots[non_root],
                "moved": np.full(non_root.sum(), changed),
            }
        )


def find_component_roots(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.
    ``links`` is an edge list with bigint columns ``left`` and ``right``."""
    directed_edges = pick(
        links, node=greatest("left", "right"), parent=least("left", "right")
    )
    edges = write_scratch(directed_edges.filter("node != parent"), moved=count("*") > 0)
    while edges.figures["moved"]:
        grandparents = edges.rows.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        joined = join_lookup(edges.rows, grandparents, "parent", "left")
        redirected = pick(
            joined,
            "node",
            parent=coalesce("grandparent", "parent"),
            jumped=isnotnull("grandparent"),
        )
        partitioned = redirected.repartition(-(-edges.count // edges_per_task), "node")
        contracted = partitioned.mapInArrow(
            _contract_partition, "node bigint, parent bigint, moved boolean"
        )
        edges = write_scratch(contracted, moved=bool_or("moved"))
    return pick(edges.rows, "node", root="parent")


def with_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id`` to each group of exact duplicates (``node``, ``first_id``).

    ``component_id`` is the smallest ``first_id`` in the group's connected component, including its own.
    """
    with_roots = materialize(
        nodes.join(find_component_roots(links), "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(with_roots, component_ids, "root")
