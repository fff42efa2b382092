"""Update and upsert rows by key.

An upsert matches on keys and ids alone. Full existing rows are then shuffled once, range-partitioned
by key. This co-locates them with their changes and clusters the output: rows that share a key prefix
end up in few files, so the next change to them rewrites only those files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, isnotnull, isnull, lit, struct, when

from tallyhouse.operators.dedupe import keep_last
from tallyhouse.operators.frames import all_present, pick, union_all
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.numbering import assign_row_numbers
from tallyhouse.runtime.scratch import materialize

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def update_by_key(
    existing_df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Overwrite existing rows with the matching row of ``changes_df`` and flag them as ``updated``.

    ``changes_df`` must have one row per key. Its nulls also overwrite, and columns that are not in
    ``existing_df`` are ignored. Null keys never match, and no rows are inserted.
    """
    update_cols = [
        name
        for name in changes_df.columns
        if name in existing_df.columns and name not in key
    ]
    new_values_df = pick(
        changes_df,
        *key,
        updated=lit(True),
        **{f"_new_{name}": name for name in update_cols},
    )
    joined_df = join_lookup(existing_df, new_values_df, key, "left").fillna(
        {"updated": False}
    )
    merged_cols = {
        name: when(col("updated"), col(f"_new_{name}")).otherwise(col(name))
        for name in update_cols
    }
    return joined_df.withColumns(merged_cols).select(*existing_df.columns, "updated")


def upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    update_cols: Sequence[str],
    *,
    ids_after: int | None = None,
    lowest_id_only: bool = False,
) -> DataFrame:
    """Upsert ``incoming_df`` into ``existing_df`` and label each row with its ``action``.

    Incoming rows are deduplicated to the latest per key. Matching existing rows have ``update_cols``
    overwritten; with ``lowest_id_only``, only the match with the lowest id is updated. New keys are
    inserted and, if ``ids_after`` is given, get sequential ids after it in order of first appearance.
    Rows with a null in their key never match, not even each other.
    """
    sort_key = struct(*order_by)
    keyed_df = incoming_df.withColumn("_unkeyed", when(~all_present(key), sort_key))
    latest_df = materialize(
        keep_last(keyed_df, [*key, "_unkeyed"], order_by, _first_seen=F.min(sort_key))
    )

    row_key = (
        [*key, "id"] if "id" in existing_df.columns and "id" not in key else list(key)
    )
    matched_df = join_lookup(
        existing_df.select(*row_key), latest_df.select(*key).dropna(), key, "left_semi"
    )
    if lowest_id_only:
        matched_df = matched_df.groupBy(*key).agg(F.min("id").alias("id"))
    matched_df = materialize(matched_df if "id" in row_key else matched_df.distinct())

    inserts_df = latest_df.join(
        matched_df.select(*key).distinct(), list(key), "left_anti"
    )
    if ids_after is not None:
        inserts_df = assign_row_numbers(
            inserts_df, ["_first_seen"], "id", after=ids_after
        ).rows
    value_cols = [
        name for name in update_cols if name in existing_df.columns and name not in key
    ]
    changes_df = pick(
        latest_df, *key, _change=struct(lit(UPDATED).alias("action"), *value_cols)
    )
    dfs = [
        existing_df.withColumn("action", lit(KEPT)),
        pick(
            inserts_df,
            *[name for name in existing_df.columns if name in inserts_df.columns],
            action=lit(INSERTED),
        ),
        join_lookup(matched_df, changes_df, key),
    ]
    change_expr = first("_change", ignorenulls=True).over(Window.partitionBy(*row_key))
    combined_df = (
        union_all(dfs)
        .repartitionByRange(*row_key)
        .withColumn("_change", change_expr)
        .filter(isnotnull("action"))
    )
    merged_cols = {
        name: when(isnull("_change"), col(name)).otherwise(col("_change")[name])
        for name in ("action", *value_cols)
    }
    return combined_df.withColumns(merged_cols).select(*existing_df.columns, "action")


def replace_by_key(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    version_col: str | None = None,
) -> DataFrame:
    """Merge two tables that each have unique keys, returning rows in key order. Key matching is null-safe.

    On conflict, keep the incoming row, or the row with the higher ``version_col`` if one is given.
    """
    combined_df = union_all(
        df.withColumn("_is_new", lit(df is incoming_df))
        for df in (existing_df, incoming_df)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(desc(version_col or "_is_new"))
    )
    return (
        combined_df.repartitionByRange(*key)
        .withColumn("_place", row_number)
        .filter("_place = 1")
        .select(*existing_df.columns)
    )
