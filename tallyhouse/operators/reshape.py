"""Reshape between wide and long formats in a single scan, regardless of the number of metrics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when


def melt(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    entries: Iterable[Mapping[str, Column]],
) -> DataFrame:
    """Unpivot ``df`` into one row per input row and item in ``entries``.

    Every entry maps the same output column names to expressions, such as a metric's id and its value.
    """
    structs = [
        struct(*[value.alias(name) for name, value in entry.items()])
        for entry in entries
    ]
    return df.select(*id_cols, inline(array(*structs)))


def pivot_max(
    df: DataFrame,
    group_by: Sequence[str],
    pivot_col: str,
    value: Column,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per group using ``max(value)``. ``columns`` maps output names to ``pivot_col`` values."""
    is_selected = col(pivot_col).isin(list(columns.values()))
    values = df.select(*group_by, pivot_col, when(is_selected, value).alias("_value"))
    aggs = [
        F.max(when(col(pivot_col) == key, col("_value"))).alias(name)
        for name, key in columns.items()
    ]
    return values.groupBy(*group_by).agg(*aggs)
