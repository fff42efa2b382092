"""Uniqueness and referential integrity checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from tallyhouse.errors import IntegrityError
from tallyhouse.operators.frames import all_present, pick, union_all
from tallyhouse.operators.joins import HotKeys, join_lookup
from tallyhouse.runtime.literals import typed_literal
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schema import ForeignKey, Table
from tallyhouse.warehouse import Tables, Transaction

_MAX_ERROR_EXAMPLES = 5


def find_duplicate_keys(
    tables: Tables, keys: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Return one row per table and duplicate key value, ignoring keys that contain a null.

    ``keys`` maps table names to key columns and defaults to the schema's natural keys.
    """
    keys = keys or {
        name: table.natural_key
        for name, table in tables.schema.items()
        if table.natural_key
    }
    agg_exprs = (
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        count("*").alias("row_count"),
    )
    key_counts = union_all(
        tables[name]
        .filter(all_present(key))
        .groupBy(*key)
        .agg(lit(name).alias("table_name"), *agg_exprs)
        .drop(*key)
        for name, key in keys.items()
    )
    return key_counts.filter(col("row_count") > 1)


def find_orphan_keys(
    tables: Tables,
    keys: Sequence[ForeignKey] | None = None,
    child_tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per foreign key column and value with no match in the parent table.

    ``keys`` defaults to all declared foreign keys. Pass ``child_tables`` to check those DataFrames
    instead of the stored child tables. Each child table is scanned once for all its keys and reduced
    to distinct values before the join, so a frequent value such as a placeholder id causes no skew.
    """
    keys = tables.schema.foreign_keys if keys is None else keys
    child_tables = tables if child_tables is None else child_tables

    def unpivot_foreign_keys(table_name: str) -> DataFrame:
        fk_columns = [
            (index, key.column)
            for index, key in enumerate(keys)
            if key.table == table_name
        ]
        fk_map = create_map(
            *[part for index, name in fk_columns for part in (lit(index), name)]
        )
        return child_tables[table_name].select(
            explode(fk_map).alias("key", "missing_id")
        )

    fk_counts = (
        union_all(map(unpivot_foreign_keys, dict.fromkeys(key.table for key in keys)))
        .filter(isnotnull("missing_id"))
        .groupBy("key", "missing_id")
        .agg(count("*").alias("row_count"))
    )
    fk_spec = get(typed_literal(keys, "array<array<string>>"), "key")
    references = pick(
        fk_counts,
        "missing_id",
        "row_count",
        table_name=fk_spec[0],
        column_name=fk_spec[1],
        parent_table=fk_spec[2],
    )
    parent_ids = union_all(
        pick(tables[parent], parent_table=lit(parent), missing_id="id")
        for parent in dict.fromkeys(key.parent for key in keys)
    )
    return references.join(
        parent_ids, ["parent_table", "missing_id"], "left_anti"
    ).select("table_name", "column_name", "missing_id", "parent_table", "row_count")


def find_cascading_orphans(tables: Tables) -> DataFrame:
    """Return all entity rows that must be deleted before foreign keys can be enforced.

    Orphans have ``depth`` 0; a dependent row has the minimum depth of its affected parents plus one.
    Tables are processed in topological order, so each foreign key needs one join and no iteration.
    """
    depths_by_table: dict[str, DataFrame] = {}
    null_depth = lit(None).cast("bigint")
    parent_tables = {
        key.parent for table in tables.schema.entities for key in table.foreign_keys
    }
    for table in tables.schema.parents_first():
        if not table.has_id:
            continue
        df = tables[table.name].withColumn("depth", null_depth)
        hot_keys = HotKeys(df, *[key.column for key in table.foreign_keys])
        for key in table.foreign_keys:
            parent_df = pick(
                depths_by_table[key.parent],
                parent_id="id",
                parent_depth="depth",
                **{key.column: "id"},
            )
            is_orphan = isnotnull(key.column) & isnull("parent_id")
            candidate_depth = when(is_orphan, 0).otherwise(col("parent_depth") + 1)
            df = join_lookup(df, parent_df, key.column, "left", keys_like=hot_keys)
            df = pick(df, *table.columns, depth=least("depth", candidate_depth))
        is_reused = table.name in parent_tables and table.foreign_keys
        depths_by_table[table.name] = (
            materialize(df.select("id", "depth")) if is_reused else df
        )
    combined_df = union_all(
        pick(df, "id", "depth", table_name=lit(name))
        for name, df in depths_by_table.items()
    )
    return combined_df.filter(isnotnull("depth")).select("table_name", "id", "depth")


def require_parents(tx: Transaction) -> None:
    """Raise ``IntegrityError`` before writing to the warehouse if an appended row violates a foreign key."""
    appended = tx.appended()
    keys = [key for key in tx.schema.foreign_keys if key.table in appended]
    orphans = (
        find_orphan_keys(tx, keys, appended).take(_MAX_ERROR_EXAMPLES) if keys else []
    )
    if orphans:
        examples = ", ".join(
            f"{row.table_name}.{row.column_name} = {row.missing_id}" for row in orphans
        )
        raise IntegrityError(f"new rows refer to rows that do not exist: {examples}")


def validate_new_primary_keys(tables: Tables, table: Table, df: DataFrame) -> None:
    """Raise ``IntegrityError`` if a primary key is duplicated within ``df`` or already exists in the table."""
    key = list(table.primary_key)
    incoming_keys = df.select(*key)
    combined_keys = incoming_keys.unionByName(
        tables[table.name].select(*key).join(incoming_keys, key, "left_semi")
    )
    duplicates = (
        combined_keys.groupBy(*key)
        .count()
        .filter("count > 1")
        .drop("count")
        .take(_MAX_ERROR_EXAMPLES)
    )
    if duplicates:
        raise IntegrityError(
            f"{table.name} would hold these keys twice: {[tuple(row) for row in duplicates]}"
        )
