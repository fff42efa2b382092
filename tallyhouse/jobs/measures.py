"""Unpivot wide results into measures for the metrics in the warehouse catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct

from tallyhouse.errors import LoadError, SpecError
from tallyhouse.functions.numbers import to_number
from tallyhouse.functions.placeholders import or_placeholder
from tallyhouse.functions.text import column, strip
from tallyhouse.jobs.guards import require_rows
from tallyhouse.jobs.metric_columns import MetricColumns
from tallyhouse.operators.frames import pick, union_all
from tallyhouse.operators.joins import broadcast_if_small, join_lookup
from tallyhouse.operators.numbering import assign_row_numbers, repartition_by_block
from tallyhouse.operators.pairing import find_name_column, match_tools_to_results
from tallyhouse.plans import LoadResult, MappingSpec, Rows
from tallyhouse.plans.loader import stage_mapped_rows
from tallyhouse.plans.mapping import Mapper
from tallyhouse.reports.measures import select_metrics
from tallyhouse.runtime.literals import create_literal_df
from tallyhouse.runtime.scratch import materialize, write_report, write_table
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.schema.evaluation import UNKNOWN_NUMBER
from tallyhouse.sources.csv_text import FieldSpec, find_malformed_records, read_cells
from tallyhouse.warehouse import Tables, Transaction, Warehouse

PAIRING_STRATEGIES = ("by_name", "by_order")


@dataclass(frozen=True)
class Pairing:
    """Matches between tools and result rows (see :func:`tallyhouse.operators.pairing.match_tools_to_results`)."""

    tools: DataFrame
    tools_not_found_by_name: DataFrame
    observations_without_row: DataFrame

    @classmethod
    def of(
        cls, tables: Tables, results: DataFrame, order_by: str, name_column: str | None
    ) -> Pairing:
        pairs = materialize(
            match_tools_to_results(
                tables["tool"], tables["observation"], results, order_by, name_column
            )
        )
        matched_by_name = pick(pairs.filter(isnotnull("name_row")), id="tool_id")
        matched = pairs.filter(isnotnull("row"))
        return cls(
            pairs,
            tables["tool"]
            .join(matched_by_name, "id", "left_anti")
            .select("id", "name"),
            join_lookup(tables["observation"], matched, "tool_id", "left_anti").select(
                "id", "name", "tool_id"
            ),
        )

    def leftovers(self) -> DataFrame:
        """Union the unmatched tools and observations, with each row's source table in ``kind``."""
        unmatched = {
            "tool": self.tools_not_found_by_name,
            "observation": self.observations_without_row,
        }
        return union_all(
            pick(df, kind=lit(kind), id="id", name="name")
            for kind, df in unmatched.items()
        )


def append_observation_measures(
    warehouse: Warehouse,
    results: DataFrame,
    order_by: str,
    pairing: str = "by_name",
    *,
    columns: Sequence[str] | None = None,
    measurand_id: int = UNKNOWN_NUMBER,
) -> DataFrame:
    """Join each existing observation to its tool's row in ``results`` and append one measure per metric.

    ``by_name`` detects the tool name column and falls back to ``by_order`` for unmatched tools.
    Metrics are matched by name against ``columns`` (all columns by default). Tools not matched by
    name, skipped observations and metrics with no matching column are reported separately.
    """
    if pairing not in PAIRING_STRATEGIES:
        raise SpecError(
            f"unknown pairing {pairing!r}; choose from {', '.join(PAIRING_STRATEGIES)}"
        )
    with warehouse.transaction() as tx:
        _, name_column, catalog, max_id = run_concurrently(
            tx.spark,
            lambda: require_rows(tx, "observation", "tool", "metric"),
            lambda: (
                find_name_column(results, tx["tool"]) if pairing == "by_name" else None
            ),
            lambda: MetricColumns.match(tx["metric"], columns or results.columns),
            lambda: tx.highest_id("measure"),
        )
        pairs = Pairing.of(tx, results, order_by, name_column)

        def append_measures() -> DataFrame:
            tool_row_lookup = pick(
                pairs.tools.filter(isnotnull("row")), "tool_id", _row="row"
            )
            matched = join_lookup(
                pick(tx["observation"], "tool_id", observation_id="id"),
                tool_row_lookup,
                "tool_id",
            )
            numbered = assign_row_numbers(
                matched.drop("tool_id"), ["observation_id"], "_position"
            ).rows
            scores = results.select(
                column(order_by).alias("_row"), *map(column, catalog.columns)
            )
            observation_scores = repartition_by_block(
                join_lookup(numbered, scores, "_row"), "_position"
            )
            measures = catalog.as_text_measures(
                observation_scores, ["observation_id", "_position"]
            ).withColumns(
                {
                    "id": catalog.measure_id(col("_position"), max_id),
                    "measurand_id": lit(measurand_id),
                }
            )
            return tx.append("measure", measures).rows

        measures, *_ = run_concurrently(
            tx.spark,
            append_measures,
            lambda: pairing == "by_name"
            and tx.set_aside("tools_not_found", pairs.tools_not_found_by_name),
            lambda: tx.set_aside(
                "skipped_observations", pairs.observations_without_row
            ),
            lambda: tx.set_aside("skipped_metrics", catalog.absent),
        )
    return measures


@dataclass(frozen=True)
class BatchLoadResult:
    """Result of a multi-metric load. ``rejected_cells`` counts source rows that produced no measure, per metric."""

    load: LoadResult
    skipped_metrics: DataFrame
    rejected_cells: dict[int, int]


def load_metric_columns(
    warehouse: Warehouse,
    source: Rows,
    base_spec: Mapping[str, Any],
    *,
    metrics_sql: str | None = None,
    skip_missing: bool = False,
) -> BatchLoadResult:
    """Apply a measure spec to every metric and source row in a single query plan.

    For each metric, ``metric_id`` is set and ``value`` is read from the column of the same name, as a
    float unless the spec overrides the type. Ids are assigned in metric order. ``metrics_sql`` optionally
    selects the metrics as (id, name). A metric with no matching column fails the job unless ``skip_missing``.
    """
    spec = _build_batch_spec(warehouse, base_spec)
    with warehouse.transaction() as tx:
        selected_metrics = (
            select_metrics(tx, metrics_sql) if metrics_sql else tx["metric"]
        )
        catalog = MetricColumns.match(
            selected_metrics,
            [c for c in source.frame.columns if c not in source.order_by],
        )
        if not skip_missing and (missing := catalog.absent.first()):
            raise LoadError(
                f"metric {missing.id} ({missing.name!r}) is no column of the source"
            )

        result, source_count, _ = run_concurrently(
            tx.spark,
            lambda: stage_mapped_rows(tx, _map_cells(tx, source, spec, catalog), spec),
            source.frame.count,
            lambda: tx.set_aside("skipped_metrics", catalog.absent),
        )
        # Safe to collect: there is only one count per source column.
        loaded_counts = dict(result.accepted.groupBy("metric_id").count().collect())
        rejected_counts = {
            metric.id: source_count - loaded_counts.get(metric.id, 0)
            for metric in catalog.metrics
        }
        report_rows = [
            {"metric_id": metric_id, "cells": count}
            for metric_id, count in rejected_counts.items()
            if count
        ]
        tx.set_aside(
            "rejected_cells",
            create_literal_df(tx.spark, report_rows, "metric_id bigint, cells bigint"),
        )
    return BatchLoadResult(result, catalog.absent, rejected_counts)


def _build_batch_spec(
    warehouse: Warehouse, base_spec: Mapping[str, Any]
) -> MappingSpec:
    """Extend the base spec with placeholder rules for the per-metric ``value`` and ``metric_id`` columns."""
    columns = base_spec.get("columns")
    if not isinstance(columns, Mapping):
        raise SpecError("the base spec maps no columns")
    value_rule = {"as_type": "float", **columns.get("value", {}), "from": "value"}
    return MappingSpec.of(
        {
            **base_spec,
            "columns": {**columns, "value": value_rule, "metric_id": {"const": 0}},
        },
        warehouse.schema,
    )


def _map_cells(
    tx: Transaction, source: Rows, spec: MappingSpec, catalog: MetricColumns
) -> DataFrame:
    """Map the shared columns once per source row, then unpivot to one row per metric."""
    shared_rules = {
        name: rule
        for name, rule in spec.columns.items()
        if name not in ("value", "metric_id")
    }
    aliases = {name: f"_cell_{i}" for i, name in enumerate(catalog.columns)}
    value_rules = {
        alias: replace(spec.columns["value"], field=FieldSpec((name,)))
        for name, alias in aliases.items()
    }
    wide_spec = replace(spec, columns=shared_rules | value_rules)
    mapped_df = Mapper(tx, source, wide_spec.fields()).apply(wide_spec.columns)

    packed_df = mapped_df.withColumn("_shared", struct("ambiguous", *shared_rules))
    long_df = catalog.melt(
        packed_df, ["origin", "_shared"], lambda name: col(aliases[name])
    )
    # Null values are counted but not stored as rejects: they make up most cells when the source has text columns.
    non_null_df = long_df.filter(isnotnull("value"))
    return pick(
        non_null_df,
        "_shared.*",
        "value",
        "metric_id",
        origin=struct("metric_id", "origin.*"),
    )


def melt_board_files(
    files: DataFrame, catalog: DataFrame, output_dir: str
) -> DataFrame:
    """Unpivot leaderboard files to one row per record and catalog metric found in the header.

    Rows are written to ``<output_dir>/scores`` and malformed records to ``<output_dir>/unreadable``.
    """
    cells = read_cells(
        files,
        {"model_name": FieldSpec(["LLM"], required=False)},
        skip_repeated_headers=True,
    )
    metrics = pick(catalog, metric_id="id", column_name="name", unit="description")
    scores = pick(
        cells.rows.join(broadcast_if_small(metrics), "column_name"),
        "path",
        "record_no",
        "metric_id",
        metric_name="column_name",
        model_name=strip("model_name"),
        value=or_placeholder("value"),
        value_num=to_number("value"),
        unit=or_placeholder("unit"),
    )
    write_result, _ = run_concurrently(
        files.sparkSession,
        lambda: write_table(scores, f"{output_dir}/scores"),
        lambda: write_report(find_malformed_records(files), f"{output_dir}/unreadable"),
    )
    return write_result.rows
