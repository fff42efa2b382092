"""Deduplicate rows by key.

Uses aggregates rather than window functions: partial aggregation removes each task's duplicates
before the shuffle, so even a key with a billion rows causes no skew. Null keys are treated as equal.
The ``order_by`` columns must not be null.

When Spark needs a sort-based aggregate, large inputs are computed eagerly with partitions sized to fit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

from tallyhouse.runtime.sizing import compute_with_sized_partitions

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "timestamp_ntz"}


def keep_first(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], **also: Column
) -> DataFrame:
    """Return the first row per key, plus the aggregates in ``also`` computed over all rows of that key."""
    return _deduplicate_by_key(min_by, rows, key, order_by, also)


def keep_last(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], **also: Column
) -> DataFrame:
    """Return the last row per key, plus the aggregates in ``also`` computed over all rows of that key."""
    return _deduplicate_by_key(max_by, rows, key, order_by, also)


def _deduplicate_by_key(
    agg_func: Callable[..., Column],
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    also: dict[str, Column],
) -> DataFrame:
    value_cols = {name: dtype for name, dtype in rows.dtypes if name not in key}
    extra_aggs = [aggregate.alias(name) for name, aggregate in also.items()]
    if (
        value_cols
        and len(order_by) == 1
        and set(value_cols.values()) <= _FIXED_WIDTH_TYPES
    ):
        # Aggregating each column separately allows a hash aggregate. A struct forces a sort aggregate.
        value_aggs = [agg_func(name, order_by[0]).alias(name) for name in value_cols]
        return (
            rows.groupBy(*key)
            .agg(*value_aggs, *extra_aggs)
            .select(*rows.columns, *also)
        )
    deduped_df = rows.groupBy(*key).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_kept"), *extra_aggs
    )
    return compute_with_sized_partitions(
        deduped_df.select(*key, "_kept.*", *also).select(*rows.columns, *also)
    )
