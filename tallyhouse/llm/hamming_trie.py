"""Find all pairs of 64-bit fingerprints within a Hamming distance by self-joining their binary trie.

The traversal starts with the root paired with itself and descends both sides at once. Each pair of
mismatched child bits adds 1 to the distance, and a node pair is pruned once it exceeds the maximum.
The top of the trie is traversed in Spark, with one row per node pair, while either node is too large
for a task, so dense regions are expanded further. Tasks search the remaining subtrees locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    shiftrightunsigned,
    sort_array,
)

from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.operators.frames import pick, union_all
from tallyhouse.operators.joins import join_lookup
from tallyhouse.runtime.literals import create_literal_df
from tallyhouse.runtime.scratch import materialize, write_scratch
from tallyhouse.runtime.session import task_count

SUBTREE_SIZE = 1 << 16

_BITS = 64
_LEVELS_PER_PASS = 4
_PAIR_BATCH_SIZE = 1 << 16


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, subtree_size: int = SUBTREE_SIZE
) -> DataFrame:
    """Return one row (``left``, ``right``, ``distance``) per fingerprint pair within ``max_distance``.

    The ``fingerprint`` column must contain distinct bigints. The result is exact. No task holds more
    than two subtrees of ``subtree_size`` fingerprints.
    """
    spark = fingerprints.sparkSession
    pairs = create_literal_df(
        spark,
        [{"left": 0, "right": 0, "errors": 0}],
        "left bigint, right bigint, errors int",
    )
    members = fingerprints.select("fingerprint")
    subtree_dfs = []
    for depth in range(_LEVELS_PER_PASS, _BITS + 1, _LEVELS_PER_PASS):
        members = members.withColumn(
            "node", shiftrightunsigned("fingerprint", _BITS - depth)
        )
        children = _expand_node_pairs(
            pairs, members.groupBy("node").count(), max_distance
        )
        fits_in_task = greatest("left_count", "right_count") <= subtree_size
        level = write_scratch(
            pick(children, "left", "right", "errors", fits=fits_in_task),
            open=count_if(~col("fits")),
        )
        subtree_dfs.append(
            _with_subtrees(level.rows.filter("fits"), members).withColumn(
                "depth", lit(depth)
            )
        )
        if not level.figures["open"]:
            break
        pairs = level.rows.filter("NOT fits")
        members = materialize(
            _filter_subtree_members(pairs, members).select("fingerprint")
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lefts = RaggedArray.of_lists(batch["left_members"])
            rights = RaggedArray.of_lists(batch["right_members"])
            for i, pair in enumerate(batch.select(["depth", "errors"]).to_pylist()):
                for left, right in search_subtrees(
                    lefts[i], rights[i], pair["depth"], pair["errors"], max_distance
                ):
                    distance = np.bitwise_count((left ^ right).view(np.uint64)).astype(
                        np.int32
                    )
                    yield pa.record_batch(
                        {"left": left, "right": right, "distance": distance}
                    )

    subtrees = union_all(subtree_dfs).repartition(
        task_count(spark), "depth", "left", "right"
    )
    return subtrees.mapInArrow(
        search_partition, "left bigint, right bigint, distance int"
    )


def _select_child_nodes(side: str, node_counts: DataFrame) -> DataFrame:
    parent = shiftrightunsigned("node", _LEVELS_PER_PASS)
    return pick(
        node_counts, **{side: parent, f"{side}_child": "node", f"{side}_count": "count"}
    )


def _expand_node_pairs(
    pairs: DataFrame, node_counts: DataFrame, max_distance: int
) -> DataFrame:
    """Expand each node pair into descendant pairs (up to 16 nodes per side) within ``max_distance``."""
    joined = pairs.join(_select_child_nodes("left", node_counts), "left").join(
        _select_child_nodes("right", node_counts), "right"
    )
    diff_bits = (
        col("left_child")
        .bitwiseXOR(col("right_child"))
        .bitwiseAND((1 << _LEVELS_PER_PASS) - 1)
    )
    distance = col("errors") + bit_count(diff_bits)
    children = pick(
        joined,
        "left_count",
        "right_count",
        left="left_child",
        right="right_child",
        errors=distance,
    )
    return children.filter(
        (col("errors") <= max_distance) & (col("left") <= col("right"))
    )


def _filter_subtree_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the fingerprints under any node in ``pairs``."""
    nodes = pairs.select(explode(array("left", "right")).alias("node")).distinct()
    return join_lookup(members, nodes, "node", "left_semi")


def _with_subtrees(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add the sorted fingerprints of both nodes, which must already have passed the subtree size check."""
    sorted_fingerprints = sort_array(collect_list("fingerprint"))
    subtrees = (
        _filter_subtree_members(pairs, members)
        .groupBy("node")
        .agg(sorted_fingerprints.alias("members"))
    )
    for side in ("left", "right"):
        pairs = pairs.join(subtrees.toDF(side, f"{side}_members").hint("merge"), side)
    return pairs


def search_subtrees(
    left: np.ndarray,
    right: np.ndarray,
    depth: int,
    prefix_distance: int,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs within ``max_distance`` across two subtrees at ``depth``, or in one if both are the same.

    The trie is implicit: a node is a range of the sorted fingerprints, with its zero child first.
    """
    right_start = 0 if left[0] == right[0] else len(left)
    fingerprints = np.concatenate([left, right]).view(np.uint64)

    @cache
    def count_zeros_before(level: int) -> np.ndarray:
        return np.append(
            0, np.cumsum(fingerprints >> (_BITS - 1 - level) & 1 == 0)
        ).astype(np.int32)

    stack = [
        (
            depth,
            np.array(
                [
                    [0],
                    [len(left)],
                    [right_start],
                    [right_start + len(right)],
                    [prefix_distance],
                ],
                np.int32,
            ),
        )
    ]
    while stack:
        level, pairs = stack.pop()
        # Nodes with a single fingerprint cannot branch, so compare their remaining bits in one step.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left_leaves = fingerprints[pairs[0, is_leaf_pair]]
        right_leaves = fingerprints[pairs[2, is_leaf_pair]]
        is_match = (left_leaves != right_leaves) & (
            np.bitwise_count(left_leaves ^ right_leaves) <= max_distance
        )
        if is_match.any():
            yield left_leaves[is_match].view(np.int64), right_leaves[is_match].view(
                np.int64
            )
        if not is_leaf_pair.all():
            children = _step(
                pairs.compress(~is_leaf_pair, axis=1),
                count_zeros_before(level),
                max_distance,
            )
            starts = range(0, children.shape[1], _PAIR_BATCH_SIZE)
            stack.extend(
                (level + 1, children[:, start : start + _PAIR_BATCH_SIZE])
                for start in starts
            )


def _step(pairs: np.ndarray, zeros_before: np.ndarray, max_distance: int) -> np.ndarray:
    """Descend one level and return the pairs of non-empty children within ``max_distance``."""
    a_start, a_stop, b_start, b_stop, distances = pairs
    a_split = a_start + zeros_before[a_stop] - zeros_before[a_start]
    b_split = b_start + zeros_before[b_stop] - zeros_before[b_start]
    # For a node paired with itself, (one, zero) duplicates (zero, one), so force it to be pruned.
    mirror_distances = np.where(a_start == b_start, max_distance, distances)
    children = np.concatenate(
        [
            [a_start, a_split, b_start, b_split, distances],
            [a_split, a_stop, b_split, b_stop, distances],
            [a_start, a_split, b_split, b_stop, distances + 1],
            [a_split, a_stop, b_start, b_split, mirror_distances + 1],
        ],
        axis=1,
    )
    is_candidate = (
        (children[0] < children[1])
        & (children[2] < children[3])
        & (children[4] <= max_distance)
    )
    return children.compress(is_candidate, axis=1)
