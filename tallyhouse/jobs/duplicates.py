"""Merge duplicate rows left by repeated loads so that natural keys can be enforced."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    zeroifnull,
)

from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.frames import all_present, pick, union_all
from tallyhouse.operators.joins import HotKeys, join_lookup
from tallyhouse.runtime.scratch import WriteResult, write_scratch
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.schema import Schema, Table
from tallyhouse.warehouse import Transaction, Warehouse


def merge_duplicates(
    warehouse: Warehouse,
    keys: Mapping[str, Sequence[str]] | None = None,
    fact_table: str = "measure",
) -> DataFrame:
    """Deduplicate rows by key, keeping the lowest id and remapping foreign keys to it.

    ``keys`` maps tables to key columns and defaults to the natural keys of all tables except ``fact_table``.
    Rows with a null key column are never merged. Foreign keys within a key are compared after remapping,
    and any resulting duplicate subtype or bridge rows are dropped. Returns each removed row's
    ``table_name``, ``id``, ``kept_id`` and ``measures_moved`` (its reference count in ``fact_table``).
    """
    schema = warehouse.schema
    keys = keys or {
        name: table.natural_key
        for name, table in schema.items()
        if table.natural_key and name != fact_table
    }
    with warehouse.transaction() as tx:
        id_mappings = _build_id_mappings(tx, keys)
        reference_counts = _count_references(
            tx[fact_table], _resolve_referenced_tables(schema, fact_table)
        )
        run_concurrently(
            tx.spark,
            *[
                partial(_rewrite_table, tx, table, id_mappings)
                for table in schema.values()
            ],
        )
    removed = union_all(
        mapping.rows.withColumn("table_name", lit(name))
        for name, mapping in id_mappings.items()
    )
    removed_with_counts = removed.join(reference_counts, ["table_name", "id"], "left")
    return pick(
        removed_with_counts,
        "table_name",
        "id",
        "kept_id",
        measures_moved=zeroifnull("count"),
    )


def _resolve_referenced_tables(schema: Schema, table: str) -> dict[str, str]:
    """Map each foreign key column to its referenced table, resolving subtypes to their base table."""
    return {
        key.column: schema[key.parent].base or key.parent
        for key in schema.table(table).foreign_keys
    }


def _count_references(df: DataFrame, referenced_tables: Mapping[str, str]) -> DataFrame:
    references = [
        struct(lit(parent).alias("table_name"), col(name).alias("id"))
        for name, parent in referenced_tables.items()
    ]
    return df.select(inline(array(*references))).groupBy("table_name", "id").count()


def _build_id_mappings(
    tx: Transaction, keys: Mapping[str, Sequence[str]]
) -> dict[str, WriteResult]:
    """Map each duplicate ``id`` to its ``kept_id``, per table. Tables referenced by a key are processed first."""

    def get_key_dependencies(name: str) -> dict[str, str]:
        return {
            column: parent
            for column, parent in _resolve_referenced_tables(tx.schema, name).items()
            if column in keys[name]
        }

    def build_mapping(name: str) -> WriteResult:
        key = list(keys[name])
        df = _remap_foreign_keys(
            tx[name].select("id", *key).filter(all_present(key)),
            get_key_dependencies(name),
            id_mappings,
        )
        groups = df.groupBy(*key).agg(
            F.min("id").alias("kept_id"), count("*").alias("copies")
        )
        duplicates = join_lookup(df, groups.filter("copies > 1"), key).filter(
            "id > kept_id"
        )
        return write_scratch(duplicates.select("id", "kept_id"))

    id_mappings: dict[str, WriteResult] = {}
    sorter = TopologicalSorter(
        {name: keys.keys() & get_key_dependencies(name).values() for name in keys}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        id_mappings |= zip(
            ready,
            run_concurrently(
                tx.spark, *[partial(build_mapping, name) for name in ready]
            ),
        )
        sorter.done(*ready)
    return id_mappings


def _remap_foreign_keys(
    df: DataFrame,
    referenced_tables: Mapping[str, str],
    moves: Mapping[str, WriteResult],
) -> DataFrame:
    """Remap duplicate ids in the given columns. Returns ``df`` itself if no referenced table has duplicates."""
    mappings_by_column = {
        name: moves[parent].rows
        for name, parent in referenced_tables.items()
        if parent in moves and moves[parent].count
    }
    hot_keys = HotKeys(df, *mappings_by_column)
    for name, mapping in mappings_by_column.items():
        joined = join_lookup(
            df, mapping.withColumnRenamed("id", name), name, "left", keys_like=hot_keys
        )
        df = joined.withColumn(name, coalesce("kept_id", name)).drop("kept_id")
    return df


def _rewrite_table(
    tx: Transaction, table: Table, moves: Mapping[str, WriteResult]
) -> None:
    original_df = (
        tx[table.name].withColumn("_old_id", col("id"))
        if table.base
        else tx[table.name]
    )
    df = _remap_foreign_keys(
        original_df, _resolve_referenced_tables(tx.schema, table.name), moves
    )
    if table.name in moves and moves[table.name].count:
        df = df.join(moves[table.name].rows, "id", "left_anti")
    if df is original_df:
        return
    if table.base:
        df = keep_first(df, ["id"], ["_old_id"])
    tx.replace(table.name, df if table.has_id else df.distinct())
