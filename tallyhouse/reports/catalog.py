"""Reports on the metric catalog and its usage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, percentile_approx

from tallyhouse.functions.numbers import to_number
from tallyhouse.operators.frames import pick
from tallyhouse.operators.graph import find_shortest_paths
from tallyhouse.reports.measures import names, get_numeric_measures
from tallyhouse.warehouse import Tables


def summarize_metric_usage(tables: Tables) -> DataFrame:
    """Return every metric with its subtype, expression, and measure and observation counts."""
    per_observation = (
        tables["measure"]
        .groupBy("metric_id", "observation_id")
        .agg(count("*").alias("measures"), count(to_number("value")).alias("numbers"))
    )
    usage = per_observation.groupBy(col("metric_id").alias("id")).agg(
        F.sum("measures").alias("measure_count"),
        F.sum("numbers").alias("numeric_count"),
        count("observation_id").alias("observation_count"),
    )
    return (
        tables["metric"]
        .join(pick(tables["direct"], "id", is_direct=lit(True)), "id", "left")
        .join(
            pick(
                tables["derived"], "id", is_derived=lit(True), expression="expression"
            ),
            "id",
            "left",
        )
        .join(usage, "id", "left")
        .fillna(
            {
                "is_direct": False,
                "is_derived": False,
                **dict.fromkeys(usage.columns[1:], 0),
            }
        )
    )


def summarize_categories(tables: Tables) -> DataFrame:
    """Return counts and value ranges per category, metric and unit. A metric counts fully in each category."""
    summary = (
        pick(tables["measure"], "metric_id", "unit", number=to_number("value"))
        .groupBy("metric_id", "unit")
        .agg(
            count("*").alias("measure_count"),
            count("number").alias("numeric_count"),
            F.min("number").alias("min_value"),
            avg("number").alias("mean_value"),
            F.max("number").alias("max_value"),
        )
    )
    return (
        pick(
            tables["metriccategory_metric"], metric_id="left_id", category_id="right_id"
        )
        .distinct()
        .join(
            names(tables, "metriccategory", "category_id", "category_name"),
            "category_id",
        )
        .join(names(tables, "metric", "metric_id", "metric_name"), "metric_id")
        .join(summary, "metric_id")
        .select(
            "category_id",
            "metric_id",
            "unit",
            "category_name",
            "metric_name",
            *summary.columns[2:],
        )
    )


def get_derivation_edges(tables: Tables) -> DataFrame:
    """Return the (``derived_id``, ``base_id``) edges whose endpoints both exist in the catalog."""
    edges = pick(tables["derived_metric"], derived_id="right_id", base_id="left_id")
    for join_key in edges.columns:
        edges = edges.join(
            pick(tables["metric"], **{join_key: "id"}), join_key, "left_semi"
        )
    return edges


def build_metric_lineage(tables: Tables) -> DataFrame:
    """Return the direct and transitive dependencies of each derived metric, with their measure counts."""
    paths = find_shortest_paths(
        pick(get_derivation_edges(tables), source="derived_id", target="base_id")
    )
    non_root_metrics = pick(paths, base_id="source", is_root=lit(False)).distinct()
    counts = (
        tables["measure"]
        .groupBy(col("metric_id").alias("base_id"))
        .agg(count("*").alias("base_measures"))
    )
    return (
        pick(paths, "depth", derived_id="source", base_id="target")
        .join(non_root_metrics, "base_id", "left")
        .join(counts, "base_id", "left")
        .select("derived_id", "base_id", "depth", "is_root", "base_measures")
        .fillna({"is_root": True, "base_measures": 0})
    )


def estimate_value_quantiles(
    tables: Tables, quantiles: Mapping[str, float], rank_error: float = 0.0002
) -> DataFrame:
    """Return the exact count and range, and the approximate ``quantiles``, of each metric's numeric values.

    Each estimate is an actual value whose rank is within ``rank_error * n`` of the target rank.
    Tasks merge bounded-size sketches, so a metric's values are never collected or fully sorted.
    """
    estimates = percentile_approx(
        "value_num", list(quantiles.values()), round(1 / rank_error)
    )
    summary = (
        get_numeric_measures(tables)
        .filter(isnotnull("metric_id"))
        .groupBy("metric_id")
        .agg(
            count("*").alias("n"),
            F.min("value_num").alias("min_value"),
            estimates.alias("estimates"),
            F.max("value_num").alias("max_value"),
        )
    )
    quantile_cols = {name: col("estimates")[i] for i, name in enumerate(quantiles)}
    return pick(
        summary, "metric_id", "n", "min_value", **quantile_cols, max_value="max_value"
    )
