"""Compute derived metrics from the measures of their base metrics.

Catalog links define a metric's dependencies. Its expression is free text, with three supported
formats: ``mean of a and b``, ``worst(a; b)`` and ``0.5*a + 0.5*b``. Any other text, such as a
reference to a document, yields no formula and the metric is skipped. A metric is also skipped if
its operand names do not match the linked metrics or are ambiguous.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    create_map,
    flatten,
    inline,
    isnotnull,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    map_from_entries,
    max_by,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tallyhouse.functions.numbers import DECIMAL_PATTERN, to_number
from tallyhouse.operators.frames import pick, union_all, with_column_evaluated_once
from tallyhouse.reports.measures import get_metric_names, names, get_numeric_measures
from tallyhouse.runtime.literals import (
    collect_metadata,
    typed_literal,
    create_literal_df,
)
from tallyhouse.warehouse import Tables

MEAN = "mean"
WORST = "worst"
WEIGHTED_SUM = "weighted_sum"

_FORMULA_TYPE = "struct<metric_id: bigint, method: string, stage: bigint, bases: array<bigint>, weights: array<double>>"


@dataclass(frozen=True)
class Formula:
    """Definition of a derived metric: ``method`` applied to ``bases``, with one weight per base metric."""

    metric_id: int
    method: str
    bases: list[int]
    weights: list[float]


@dataclass(frozen=True)
class FormulaPlan:
    """Formulas in topologically sorted ``stages``, plus the skipped metrics and their reasons."""

    stages: list[list[Formula]]
    skipped: dict[int, str]


def build_formula_plan(tables: Tables) -> FormulaPlan:
    """Determine from the catalog which derived metrics can be computed, and in which order."""
    links_df = (
        pick(
            tables["derived"].join(tables["metric"], "id", "left_semi"),
            "expression",
            metric_id="id",
        )
        .join(
            pick(tables["derived_metric"], metric_id="right_id", base_id="left_id"),
            "metric_id",
            "left",
        )
        .join(names(tables, "metric", "base_id", "base_name"), "base_id", "left")
    )
    bases_by_metric: dict[tuple[int, str], dict[int, str]] = defaultdict(dict)
    for link in collect_metadata(links_df, "derivation links"):
        bases_by_metric[link.metric_id, link.expression or ""][
            link.base_id
        ] = link.base_name

    pending, skipped = {}, {}
    for (metric_id, expression), bases in bases_by_metric.items():
        method, operands = _parse_expression(expression.strip())
        if None in bases.values():
            skipped[metric_id] = "unknown_base"
        elif not operands:
            skipped[metric_id] = "no_formula"
        elif {name for name, _ in operands} != set(bases.values()):
            skipped[metric_id] = "links_differ"
        elif terms := _resolve_operands(operands, bases):
            pending[metric_id] = Formula(metric_id, method, *map(list, zip(*terms)))
        else:
            skipped[metric_id] = "ambiguous_name"

    stages = []
    while ready := [
        formula
        for formula in pending.values()
        if pending.keys().isdisjoint(formula.bases)
    ]:
        stages.append([pending.pop(formula.metric_id) for formula in ready])
    return FormulaPlan(stages, skipped | dict.fromkeys(pending, "circular"))


def _parse_expression(expression: str) -> tuple[str, list[tuple[str, float]]]:
    """Return the method and each operand's name and weight. Unrecognized text yields no operands."""
    for method, pattern, separator in (
        (MEAN, r"mean of (.+)", " and "),
        (WORST, r"worst\((.+)\)", "; "),
    ):
        if match := re.fullmatch(pattern, expression):
            return method, [(name, 1.0) for name in match[1].split(separator)]
    terms = [
        re.fullmatch(rf"({DECIMAL_PATTERN}) ?\* ?(.+)", term)
        for term in expression.split(" + ")
    ]
    return WEIGHTED_SUM, (
        [(term[2], float(term[1])) for term in terms] if all(terms) else []
    )


def _resolve_operands(
    operands: list[tuple[str, float]], bases: dict[int, str]
) -> list[tuple[int, float]]:
    """Return each operand's base metric id and weight, or an empty list if the mapping is ambiguous.

    Linked metrics that share a name require the same number of operands with that name, all equally weighted.
    """
    terms = []
    for name in set(bases.values()):
        base_ids = [base_id for base_id in bases if bases[base_id] == name]
        weights = [weight for operand, weight in operands if operand == name]
        if len(base_ids) > 1 and (
            len(base_ids) != len(weights) or len(set(weights)) > 1
        ):
            return []
        terms += zip(cycle(base_ids), weights)
    return sorted(terms)


def skipped_metrics(tables: Tables, plan: FormulaPlan) -> DataFrame:
    """Return the derived metrics that cannot be computed, each with a ``reason``."""
    rows = [
        {"metric_id": metric_id, "reason": reason}
        for metric_id, reason in plan.skipped.items()
    ]
    return create_literal_df(tables.spark, rows, "metric_id bigint, reason string")


def compute_derived_metrics(
    tables: Tables, plan: FormulaPlan, audits_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per derived metric, observation and measurand with at least one available input.

    Each input is the value computed in an earlier stage, falling back to the latest stored numeric value.
    ``audits_df`` holds measure-like rows ordered by ``row_no``; its numeric values override stored ones.
    ``value_num`` is null unless all ``inputs_needed`` were found. The measures are shuffled into one
    row per observation and measurand, with at most one value per base metric; all stages run on that row.
    """
    stage_rows = [
        [{**vars(formula), "stage": i} for formula in stage]
        for i, stage in enumerate(plan.stages, 1)
    ]
    stages = typed_literal(stage_rows, f"array<array<{_FORMULA_TYPE}>>")
    base_ids = sorted(
        {
            base_id
            for stage in plan.stages
            for formula in stage
            for base_id in formula.bases
        }
    )

    group_key = ["observation_id", "measurand_id"]
    measure_key = [*group_key, "metric_id"]
    measures_df = pick(
        get_numeric_measures(tables),
        *measure_key,
        "value_num",
        "measure_id",
        row_no=lit(None).cast("bigint"),
    )
    if audits_df is not None:
        audit_values_df = pick(
            audits_df, *measure_key, "row_no", value_num=to_number("value")
        ).filter(isnotnull("value_num"))
        measures_df = union_all([measures_df, audit_values_df])
    inputs_df = (
        measures_df.filter(
            isnotnull("observation_id") & col("metric_id").isin(base_ids)
        )
        .groupBy(*group_key, "metric_id")
        .agg(
            coalesce(
                max_by("value_num", "row_no"), max_by("value_num", "measure_id")
            ).alias("value_num")
        )
        .groupBy(*group_key)
        .agg(
            map_from_entries(collect_list(struct("metric_id", "value_num"))).alias(
                "stored"
            )
        )
    )
    empty_map = create_map().cast("map<bigint, double>")
    evaluated_df = with_column_evaluated_once(
        inputs_df, "computed", aggregate(stages, empty_map, _evaluate_stage)
    )

    def count_inputs(bases: Column) -> Column:
        return size(
            F.filter(
                bases,
                lambda base_id: _get_input_value(col("computed"), base_id).isNotNull(),
            )
        )

    derived_df = evaluated_df.select(
        "*",
        inline(
            F.filter(
                flatten(stages), lambda formula: count_inputs(formula["bases"]) > 0
            )
        ),
    )
    return pick(
        derived_df.join(get_metric_names(tables, "metric_name"), "metric_id"),
        *group_key,
        "metric_id",
        "metric_name",
        "method",
        "stage",
        inputs_needed=size("bases").cast("bigint"),
        inputs_found=count_inputs(col("bases")).cast("bigint"),
        value_num=try_element_at("computed", "metric_id"),
    )


def _get_input_value(computed: Column, base_id: Column) -> Column:
    return coalesce(
        try_element_at(computed, base_id), try_element_at("stored", base_id)
    )


def _evaluate_stage(computed: Column, stage: Column) -> Column:
    def evaluate_formula(formula: Column) -> Column:
        terms = zip_with(
            formula["bases"],
            formula["weights"],
            lambda base_id, weight: weight * _get_input_value(computed, base_id),
        )
        total = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        return (
            when(formula["method"] == MEAN, total / size(formula["bases"]))
            .when(formula["method"] == WORST, when(total.isNotNull(), array_min(terms)))
            .otherwise(total)
        )

    results = map_from_arrays(stage["metric_id"], transform(stage, evaluate_formula))
    return map_concat(computed, map_filter(results, lambda _, value: value.isNotNull()))
