"""Resolve natural keys to surrogate ids in bulk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull

from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.joins import join_lookup, join_null_safe
from tallyhouse.operators.numbering import NumberedRows, assign_row_numbers


def build_key_index(
    existing_df: DataFrame, key: Sequence[str], value_col: str = "id"
) -> DataFrame:
    """Return one row per key, with its row count (``matches``) and minimum ``value_col`` (``found``).

    Joining to this index instead of the table avoids fan-out from duplicate keys.
    """
    return existing_df.groupBy(*key).agg(
        count("*").alias("matches"), F.min(value_col).alias("found")
    )


def resolve_ids(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    highest_id: int,
) -> NumberedRows:
    """Assign an ``id`` to each distinct key in ``incoming_df``, flagging new ids as ``created``.

    Existing keys reuse their lowest id. New keys get sequential ids after ``highest_id`` in order of
    first appearance. Other columns come from the key's first incoming row. Key matching is null-safe.
    """
    deduped_df = keep_first(incoming_df, key, order_by)
    joined_df = join_null_safe(
        deduped_df, build_key_index(existing_df, key).drop("matches"), key, "left"
    )
    numbered = assign_row_numbers(
        joined_df, order_by, "id", after=highest_id, where=isnull("found")
    )
    resolved_df = numbered.rows.withColumns(
        {"id": coalesce("found", "id"), "created": isnull("found")}
    )
    return NumberedRows(resolved_df.drop("found"), numbered.count)


def get_unmatched_rows(
    incoming_df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key has no match in ``existing_df``."""
    return incoming_df.join(existing_df.select(*key), list(key), "left_anti")


def filter_by_keys(
    existing_df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the existing rows whose key appears in ``keys_df``. Key matching is null-safe."""
    return join_lookup(
        existing_df, keys_df.select(*key).distinct(), key, "left_semi", nulls_match=True
    )
