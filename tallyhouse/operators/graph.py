"""Reachability in directed graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.frames import pick
from tallyhouse.runtime.scratch import write_scratch


def find_shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the transitive closure of (``source``, ``target``) edges, with shortest path lengths as ``depth``.

    A node on a cycle is paired with itself. Each iteration joins only the longest known paths to all
    known paths, so the search depth doubles and a depth of n takes log n iterations.
    """
    max_depth = F.max("depth")
    direct_paths_df = pick(
        edges_df, "source", "target", depth=lit(1).cast("bigint")
    ).distinct()
    paths = write_scratch(direct_paths_df, longest=max_depth)
    search_depth = 1
    while paths.figures["longest"] == search_depth:
        frontier_df = pick(
            paths.rows.filter(col("depth") == search_depth), "source", via="target"
        )
        extensions_df = pick(
            paths.rows, "target", via="source", depth=col("depth") + search_depth
        )
        candidates_df = paths.rows.unionByName(
            frontier_df.join(extensions_df, "via").drop("via")
        )
        shortest_df = candidates_df.groupBy("source", "target").agg(
            F.min("depth").alias("depth")
        )
        paths = write_scratch(shortest_df, longest=max_depth)
        search_depth = search_depth * 2
    return paths.rows
