"""Unpivot wide result tables whose column names match catalog metrics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, get, inline, lit

from tallyhouse.functions.casts import safe_cast
from tallyhouse.functions.placeholders import or_placeholder
from tallyhouse.functions.text import column
from tallyhouse.runtime.literals import collect_metadata, typed_literal
from tallyhouse.schema.evaluation import NOT_APPLICABLE, UNKNOWN_NUMBER

_METRIC_ENTRY_TYPE = "struct<metric_no: int, metric_id: bigint, metric_name: string, unit: string, _column: int>"


@dataclass(frozen=True)
class MetricColumns:
    """Catalog metrics with a matching column (``metrics``, sorted by id) and without one (``absent``)."""

    metrics: list[Row]
    absent: DataFrame

    @classmethod
    def match(cls, catalog: DataFrame, columns: Sequence[str]) -> MetricColumns:
        """Match metrics to columns by exact name. Catalog entries that share a name are separate metrics."""
        is_column = col("name").isin(list(columns)).eqNullSafe(True)
        metrics = collect_metadata(
            catalog.filter(is_column), "metrics for the columns of one table"
        )
        return cls(
            sorted(metrics, key=lambda metric: metric.id),
            catalog.filter(~is_column).select("id", "name"),
        )

    @property
    def columns(self) -> list[str]:
        return list(dict.fromkeys(metric.name for metric in self.metrics))

    def melt(
        self,
        df: DataFrame,
        id_columns: Sequence[str],
        value_fn: Callable[[str], Column],
    ) -> DataFrame:
        """Unpivot to one row per input row and metric, in a single scan and without a join.

        Adds ``metric_no`` (zero-based), ``metric_id``, ``metric_name``, the metric's description as
        ``unit``, and ``value``, which ``value_fn`` computes from the name of the metric's column.
        """
        column_indices = {name: index for index, name in enumerate(self.columns)}
        entries = [
            {
                "metric_no": metric_no,
                "metric_id": metric.id,
                "metric_name": metric.name,
                "unit": metric.asDict().get("description"),
                "_column": column_indices[metric.name],
            }
            for metric_no, metric in enumerate(self.metrics)
        ]
        return (
            df.select(
                *id_columns, array(*map(value_fn, column_indices)).alias("_values")
            )
            .select("*", inline(typed_literal(entries, f"array<{_METRIC_ENTRY_TYPE}>")))
            .withColumn("value", get("_values", "_column"))
            .drop("_values", "_column")
        )

    def as_text_measures(self, df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Unpivot with :meth:`melt`, casting values to strings and filling unknown fields with placeholders."""
        dtypes = dict(df.dtypes)
        long_df = self.melt(
            df, id_columns, lambda name: safe_cast(column(name), dtypes[name], "string")
        )
        return long_df.withColumns(
            {
                "value": or_placeholder("value"),
                "unit": or_placeholder("unit"),
                "error": lit(NOT_APPLICABLE),
                "uncertainty": lit(float(UNKNOWN_NUMBER)),
            }
        )

    def measure_id(self, row_number: Column, offset: int = 0) -> Column:
        """Return consecutive ids in (row, metric) order. Only the wide rows need sorting, not the unpivoted ones."""
        return (row_number - 1) * len(self.metrics) + col("metric_no") + (offset + 1)
