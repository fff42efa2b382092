"""Flatten JSON documents with an unknown schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    count_if,
    isnotnull,
    lower,
    schema_of_variant,
    try_parse_json,
    when,
)

from tallyhouse.operators.frames import pick, union_all, with_column_evaluated_once
from tallyhouse.runtime.scratch import write_scratch
from tallyhouse.runtime.session import settings_of

# Nesting levels expanded per pass. Deeper documents require additional passes.
_LEVELS_PER_PASS = 6
_UNEXPANDED = "unopened"


def explode_json_leaves(
    df: DataFrame, id_cols: Sequence[str], json_col: str
) -> DataFrame:
    """Return one row per string, number or boolean at any depth of the JSON in ``json_col``.

    ``steps`` is the path of keys and array indexes to the leaf, and ``name`` joins them with ``_``.
    ``leaf_type`` is ``string``, ``boolean`` or ``number``. ``value`` is a string, with numbers retaining up
    to 38 digits. Nulls and empty arrays or objects are skipped. Duplicate keys resolve to the last value.
    """
    is_unexpanded = col("leaf_type") == _UNEXPANDED
    remaining = pick(df, *id_cols, steps=array().cast("array<string>"), value=json_col)
    leaf_dfs = []
    with settings_of(df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        while True:
            nodes = pick(remaining, *id_cols, "steps", node=try_parse_json("value"))
            for _ in range(_LEVELS_PER_PASS):
                nodes = _explode_containers(nodes, id_cols)
            written = write_scratch(
                _extract_type_and_value(nodes, id_cols),
                unopened=count_if(is_unexpanded),
            )
            leaf_dfs.append(written.rows.filter(~is_unexpanded))
            if not written.figures["unopened"]:
                return union_all(leaf_dfs).withColumn("name", array_join("steps", "_"))
            remaining = written.rows.filter(is_unexpanded)


def _extract_type_and_value(nodes: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return each node's type and value. Unexpanded arrays and objects are serialized back to JSON."""
    node_type, node = col("kind"), col("node")
    is_container = node_type.startswith("OBJECT") | node_type.startswith("ARRAY")
    is_number = ~is_container & ~node_type.isin("STRING", "BOOLEAN")
    is_empty = (node_type == "VOID") | (
        is_container & node.cast("string").isin("{}", "[]")
    )
    return pick(
        with_column_evaluated_once(nodes, "kind", schema_of_variant(node)).filter(
            ~is_empty
        ),
        *id_cols,
        "steps",
        leaf_type=when(is_number, "number")
        .when(is_container, _UNEXPANDED)
        .otherwise(lower(node_type)),
        value=node.cast("string"),
    )


def _explode_containers(nodes: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Explode each array or object into its children. Other nodes pass through unchanged."""
    children = nodes.sparkSession.tvf.variant_explode_outer(col("node").outer())
    is_child = isnotnull("pos")
    path_segment = coalesce("key", col("pos").cast("string"))
    return pick(
        nodes.lateralJoin(children),
        *id_cols,
        steps=when(is_child, array_append("steps", path_segment)).otherwise(
            col("steps")
        ),
        node=when(is_child, col("value")).otherwise(col("node")),
    )
