"""Wide-format reports: the result files rebuilt from stored measures. Only numeric values are pivoted."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, try_divide, when

from tallyhouse.functions.numbers import to_number
from tallyhouse.operators.frames import pick
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.reshape import pivot_max
from tallyhouse.reports.measures import get_dataset_slices, get_metric_names
from tallyhouse.schema.results import LEVEL_TOTALS, MetricColumn
from tallyhouse.warehouse import Tables


def _join_metric_names(tables: Tables) -> DataFrame:
    return tables["measure"].join(get_metric_names(tables, "metric"), "metric_id")


def pivot_slices(
    tables: Tables, name_pattern: str, slice_prefix: str, columns: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per observation in :func:`get_dataset_slices` that has measures, with its ``language``.

    ``columns`` maps each output column to a metric. Cells hold the metric's maximum value, so
    duplicate imports of a file do not change the result.
    """
    slices = get_dataset_slices(tables, name_pattern, slice_prefix)
    wide = pivot_max(
        _join_metric_names(tables),
        ["observation_id"],
        "metric",
        to_number("value"),
        columns,
    )
    return wide.join(slices, "observation_id").select(
        "observation_id", "language", *columns
    )


def pivot_languages(
    tables: Tables, name_pattern: str, slice_prefix: str, columns: Mapping[str, str]
) -> DataFrame:
    """Aggregate :func:`pivot_slices` to one row per language, taking the maximum across its observations."""
    slices = pivot_slices(tables, name_pattern, slice_prefix, columns)
    return slices.groupBy("language").agg(
        *[F.max(name).alias(name) for name in columns]
    )


def pivot_exam_totals(tables: Tables) -> DataFrame:
    """Build the summary leaderboard: one row per exam observation with its tool and its six level totals."""
    totals = _join_metric_names(tables).filter(col("metric").isin(*LEVEL_TOTALS))
    columns = {name: name for name in LEVEL_TOTALS}
    tools = pick(tables["tool"], "licensing", tool_id="id", tool_name="name")
    observations = join_lookup(
        pick(tables["observation"], "tool_id", observation_id="id"),
        tools,
        "tool_id",
        "left",
    )
    wide = pivot_max(totals, ["observation_id"], "metric", to_number("value"), columns)
    return wide.join(observations, "observation_id").select(
        "observation_id", "tool_name", "licensing", *LEVEL_TOTALS
    )


def pivot_measurands(
    tables: Tables, language_expr: Column, columns: Sequence[MetricColumn]
) -> DataFrame:
    """Pivot to one row per ``language``, which ``language_expr`` derives from the measurand's element.

    Each entry in ``columns`` applies its own aggregate function to the measures of one metric and unit.
    Measures are partially aggregated per measurand before the join to the element table.
    """
    column_index = coalesce(
        *[
            when((col("metric") == spec.metric) & (col("unit") == spec.unit), i)
            for i, spec in enumerate(columns)
        ]
    )
    indexed = pick(
        _join_metric_names(tables),
        "observation_id",
        "measurand_id",
        "value",
        slot=column_index,
    )
    parsed = indexed.withColumn("value", when(isnotnull("slot"), to_number("value")))
    partial_aggs = (
        join_lookup(
            parsed, pick(tables["observation"], observation_id="id"), "observation_id"
        )
        .groupBy("measurand_id", "slot")
        .agg(
            F.max("value").alias("max"),
            F.sum("value").alias("sum"),
            F.count("value").alias("count"),
        )
        .join(
            pick(tables["element"], measurand_id="id", language=language_expr),
            "measurand_id",
        )
    )

    def merge_partial_aggs(index: int, aggregate: str) -> Column:
        maximum, total, count = (
            when(col("slot") == index, col(stat)) for stat in ("max", "sum", "count")
        )
        if aggregate == "max":
            return F.max(maximum)
        return (
            F.sum(total)
            if aggregate == "sum"
            else try_divide(F.sum(total), F.sum(count))
        )

    return partial_aggs.groupBy("language").agg(
        *[
            merge_partial_aggs(i, spec.aggregate).alias(spec.column)
            for i, spec in enumerate(columns)
        ]
    )
