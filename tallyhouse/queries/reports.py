"""Reporting queries over the warehouse snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.text import remove
from tallyhouse.importers.bias import SLICE_PREFIX, SUMMARY_OBSERVATION_PATTERN
from tallyhouse.importers.rag import (
    AGGREGATE_CATEGORY,
    LANGUAGE_PREFIX,
    OBSERVATION_PREFIX,
)
from tallyhouse.reports import catalog, entities, measures, wide
from tallyhouse.schema.results import RAG_AGGREGATES
from tallyhouse.sources.run_tree import SUMMARY_FIGURES, header_to_column_name
from tallyhouse.warehouse import Snapshot

AGGREGATE_METRICS_SQL = f"""
    SELECT metric.id, metric.name
    FROM metric
    JOIN metriccategory_metric AS link ON link.left_id = metric.id
    JOIN metriccategory AS category ON category.id = link.right_id
    WHERE category.name = '{AGGREGATE_CATEGORY}'
"""

_SUMMARY_COLUMNS = {header_to_column_name(metric): metric for metric in SUMMARY_FIGURES}


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and maximum id of every table, for comparison before and after a load."""
    return Snapshot(spark, data_dir).row_counts()


def report_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 measures with their metric and observation names."""
    return measures.spot_check_measures(Snapshot(spark, data_dir), 50)


def report_language_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 measures of the German, English and French RAG observations."""
    observation_names = [
        OBSERVATION_PREFIX + language for language in ("de", "en", "fr")
    ]
    return measures.preview_report(Snapshot(spark, data_dir), observation_names, 30)


def report_all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every measure with its observation, measurand and metric names, numbered in report order."""
    return measures.build_full_report(Snapshot(spark, data_dir))


def report_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imported bias summary measures with the language of their observation's dataset."""
    return measures.get_measures_by_dataset(
        Snapshot(spark, data_dir), SUMMARY_OBSERVATION_PATTERN, SLICE_PREFIX
    )


def measures_above_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures above 90, with their metric."""
    return measures.get_measures_above_threshold(Snapshot(spark, data_dir), 90)


def select_metrics_by_sql(
    spark: SparkSession, data_dir: str, query: str = AGGREGATE_METRICS_SQL
) -> DataFrame:
    """Return the measures for the metrics that ``query`` selects as (id, name), by default the RAG aggregates."""
    tables = Snapshot(spark, data_dir)
    return measures.get_measures_for_metrics(
        tables, measures.select_metrics(tables, query)
    )


def measure_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every measure to its observation, tool, evaluation, configuration and project."""
    return measures.trace_provenance(Snapshot(spark, data_dir))


def pivot_bias_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the bias summary measures to one row per imported slice and one column per metric."""
    return wide.pivot_slices(
        Snapshot(spark, data_dir),
        SUMMARY_OBSERVATION_PATTERN,
        SLICE_PREFIX,
        _SUMMARY_COLUMNS,
    )


def pivot_bias_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum of each bias summary metric per language across all imports."""
    return wide.pivot_languages(
        Snapshot(spark, data_dir),
        SUMMARY_OBSERVATION_PATTERN,
        SLICE_PREFIX,
        _SUMMARY_COLUMNS,
    )


def pivot_rag_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the RAG measures back into the per-language table."""
    return wide.pivot_measurands(
        Snapshot(spark, data_dir), remove("name", LANGUAGE_PREFIX), RAG_AGGREGATES
    )


def pivot_level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the level total measures into the summary leaderboard, with one row per exam observation."""
    return wide.pivot_exam_totals(Snapshot(spark, data_dir))


def list_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric catalog with each metric's subtype, expression and usage."""
    return catalog.summarize_metric_usage(Snapshot(spark, data_dir))


def category_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute measure counts and value ranges per metric category, metric and unit."""
    return catalog.summarize_categories(Snapshot(spark, data_dir))


def metric_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all upstream metrics of each derived metric, with their measure counts."""
    return catalog.build_metric_lineage(Snapshot(spark, data_dir))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's value range and approximate 5th, 50th and 95th percentiles."""
    return catalog.estimate_value_quantiles(
        Snapshot(spark, data_dir), {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    )


def element_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each element to its dataset, model or feature subtype row."""
    return entities.with_subtypes(Snapshot(spark, data_dir), "element").select(
        *("id", "name", "project_id", "kind", "has_subtype_row"),
        *("source", "licensing", "version", "dataset_type", "pid", "dataset_id"),
        *("feature_type", "min_value", "max_value"),
    )


def assessment_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all entities that have a name and a description."""
    return entities.union_named_entities(Snapshot(spark, data_dir))


def configuration_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configuration with its ordered parameters and the number of evaluations that use it."""
    return entities.summarize_configurations(Snapshot(spark, data_dir))


def evaluation_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elements that each evaluation references or evaluates."""
    return entities.get_evaluation_elements(Snapshot(spark, data_dir))


def legal_requirement_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test evidence counts for each legal requirement of a project."""
    return entities.count_requirement_evidence(Snapshot(spark, data_dir))


def approx_project_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of the elements and element-metric pairs measured per project."""
    return entities.estimate_project_coverage(Snapshot(spark, data_dir))
