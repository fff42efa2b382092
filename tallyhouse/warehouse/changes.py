"""Idempotent, key-based inserts and upserts within a transaction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.operators.frames import all_of
from tallyhouse.operators.keys import get_unmatched_rows, resolve_ids, filter_by_keys
from tallyhouse.operators.merge import (
    INSERTED,
    KEPT,
    UPDATED,
    replace_by_key,
    update_by_key,
    upsert,
)
from tallyhouse.runtime.literals import create_literal_df
from tallyhouse.runtime.scratch import WriteResult, write_scratch
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.warehouse.store import Transaction


@dataclass(frozen=True)
class MergeResult:
    """The full table after an upsert, with each row's ``action`` and the update and insert counts."""

    rows: DataFrame
    updated: int
    inserted: int


def literal_columns(**values: Any) -> dict[str, Column]:
    """Build literal columns for attributes that are constant across all new rows."""
    return {name: lit(value) for name, value in values.items()}


def get_or_create_row(
    tx: Transaction,
    table: str,
    key: Mapping[str, Any],
    values: Mapping[str, Any],
    refresh: bool = False,
) -> int:
    """Return the lowest id matching ``key``, inserting a row if there is no match.

    A new row is populated from ``values``. With ``refresh``, the matched row is updated with them.
    """
    existing_row = max_id = None
    if tx.has_table(table):
        matches_key = all_of(col(name) == value for name, value in key.items())
        existing_row, max_id = (
            tx[table]
            .agg(F.min(when(matches_key, struct("id", *values))), F.max("id"))
            .first()
        )

    row = {
        "id": existing_row.id if existing_row else (max_id or 0) + 1,
        **key,
        **values,
    }
    if existing_row is None:
        tx.append(table, create_literal_df(tx.spark, [row], tx.schema[table].ddl))
    elif refresh and any(existing_row[name] != value for name, value in values.items()):
        update_df = create_literal_df(tx.spark, [row], tx.schema[table].ddl).select(
            "id", *values
        )
        split = tx.portion_with(
            table, lambda target_df: target_df.filter(col("id") == existing_row.id)
        )
        tx.replace(table, update_by_key(split.rows, update_df, ["id"]), portion=split)
    return row["id"]


def get_or_create(
    tx: Transaction,
    table: str,
    candidates: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Insert a row for each new key, and return every distinct key with its ``id`` and ``created`` flag.

    Existing rows are never updated. See :func:`tallyhouse.operators.keys.resolve_ids` for id assignment.
    """
    resolved = resolve_ids(candidates, tx[table], key, order_by, tx.highest_id(table))
    if resolved.count:
        tx.append(table, resolved.rows.filter("created"))
    return resolved.rows


def merge_into(
    tx: Transaction,
    table: str,
    source_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    update_columns: Sequence[str],
    *,
    lowest_id_only: bool = False,
) -> MergeResult:
    """Upsert ``source_df`` into ``table`` using :func:`tallyhouse.operators.merge.upsert`.

    Only files containing a matching key are rewritten.
    """
    generates_ids = tx.schema[table].has_id and "id" not in source_df.columns
    split, max_id = run_concurrently(
        tx.spark,
        lambda: tx.portion_with(
            table, lambda target_df: filter_by_keys(target_df, source_df, key)
        ),
        lambda: tx.highest_id(table) if generates_ids else None,
    )
    merged_df = upsert(
        split.rows,
        source_df,
        key,
        order_by,
        update_columns,
        ids_after=max_id,
        lowest_id_only=lowest_id_only,
    )
    action_counts = {
        action: count_if(col("action") == action) for action in (UPDATED, INSERTED)
    }
    result = tx.replace(table, merged_df, ["action"], split, **action_counts)
    unchanged_df = split.other_rows.withColumn("action", lit(KEPT))
    return MergeResult(
        result.rows.unionByName(unchanged_df),
        result.figures[UPDATED],
        result.figures[INSERTED],
    )


def overwrite_by_primary_key(
    tx: Transaction, table: str, source_df: DataFrame, version_column: str | None = None
) -> None:
    """Upsert complete rows from ``source_df``, which must be unique by primary key.

    With a ``version_column``, an existing row is replaced only if the source row is newer. Only
    files containing a matching key are rewritten.
    """
    key = tx.schema[table].primary_key
    changes = write_scratch(conform_to_schema(source_df, tx.schema[table]))
    if changes.count:
        split = tx.portion_with(
            table, lambda target_df: filter_by_keys(target_df, changes.rows, key)
        )
        tx.replace(
            table,
            replace_by_key(split.rows, changes.rows, key, version_column),
            portion=split,
        )


def add_absent(
    tx: Transaction, table: str, source_df: DataFrame, audit: Sequence[str] = ()
) -> WriteResult:
    """Insert rows whose primary key is not yet in ``table``, such as subtype and bridge table rows.

    ``source_df`` must be unique by primary key.
    """
    return tx.append(
        table,
        get_unmatched_rows(source_df, tx[table], tx.schema[table].primary_key),
        audit,
    )
