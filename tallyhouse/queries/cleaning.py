"""Data cleaning, backfill and warehouse maintenance queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from tallyhouse.functions.numbers import leading_number, to_integer, to_number
from tallyhouse.functions.placeholders import or_placeholder
from tallyhouse.functions.text import apply_transforms
from tallyhouse.functions.times import format_timestamp
from tallyhouse.jobs import maintenance
from tallyhouse.jobs.duplicates import merge_duplicates
from tallyhouse.jobs.observations import REFRESHED_COLUMNS, refresh_from_staging
from tallyhouse.operators.dedupe import keep_last
from tallyhouse.operators.frames import pick
from tallyhouse.operators.merge import UPDATED
from tallyhouse.operators.numbering import assign_row_numbers
from tallyhouse.queries.outputs import open_snapshot_warehouse
from tallyhouse.schema.results import RESULT_KEY
from tallyhouse.sources.data_folder import DataFolder
from tallyhouse.warehouse import Snapshot


def transform_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the mapping spec text transforms to model names, both individually and chained."""
    chains = {
        "stripped": "strip",
        "lowered": "lower",
        "uppered": "upper",
        "titled": "title",
        "chained": " Strip | upper|LOWER",
    }
    transformed = {
        name: apply_transforms(col("model_name"), chain)
        for name, chain in chains.items()
    }
    return pick(DataFolder(spark, data_dir).long_results(), "row_no", **transformed)


def cast_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each measure value as an integer, a float and a numeric prefix, and fill missing values."""
    return pick(
        Snapshot(spark, data_dir)["measure"],
        "id",
        as_int=to_integer("value"),
        as_float=to_number("value"),
        as_real=leading_number(col("value")),
        filled=or_placeholder("value"),
    )


def dedupe_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate logged results, keeping each key's first and last value, and number them in arrival order."""
    logged_df = DataFolder(spark, data_dir).long_results()
    deduplicated_df = keep_last(
        logged_df,
        RESULT_KEY,
        ["row_no"],
        copies=count("*"),
        first_row_no=F.min("row_no"),
        first_metric_value=min_by("metric_value", "row_no"),
    )
    return assign_row_numbers(deduplicated_df, ["row_no"], "row_position").rows.select(
        col("row_no").alias("last_row_no"),
        *RESULT_KEY,
        "copies",
        "first_row_no",
        "first_metric_value",
        col("metric_value").alias("last_metric_value"),
        "row_position",
    )


def refresh_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert observations by name from the staged files, and return all observations."""
    files = DataFolder(spark, data_dir).result_files("staged/*.csv")
    merged_df = refresh_from_staging(
        open_snapshot_warehouse(spark, data_dir, out_dir), files
    ).rows
    return (
        merged_df.select("id", "name", "description", *REFRESHED_COLUMNS, "action")
        .withColumn("when_observed", format_timestamp(col("when_observed")))
        .replace(UPDATED, "refreshed", "action")
    )


def update_tool_licensing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the licensing of existing tools from the leaderboard (no inserts), and return all tools."""
    warehouse = open_snapshot_warehouse(spark, data_dir, out_dir)
    return maintenance.update_licensing(
        warehouse, DataFolder(spark, data_dir).leaderboard()
    )


def get_or_create_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each model in the logged results to an element id, creating any missing models."""
    warehouse = open_snapshot_warehouse(spark, data_dir, out_dir)
    return maintenance.register_logged_models(
        warehouse, DataFolder(spark, data_dir).long_results()
    )


def ensure_datashapes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register each distinct answer rule of the bias tests as a datashape."""
    warehouse = open_snapshot_warehouse(spark, data_dir, out_dir)
    return maintenance.register_answer_rules(
        warehouse, DataFolder(spark, data_dir).bias_verdicts()
    )


def backfill_subtypes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing subtype rows for elements and metrics, and list the added rows."""
    return maintenance.add_missing_subtype_rows(
        open_snapshot_warehouse(spark, data_dir, out_dir)
    )


def link_evaluated_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link each evaluation to the models it measured, and return all such links."""
    return maintenance.link_measured_models(
        open_snapshot_warehouse(spark, data_dir, out_dir)
    )


def remove_rerun_measures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicate measures created by rerunning an import, and return the remaining measures."""
    deduplicated_df = maintenance.deduplicate_measures(
        open_snapshot_warehouse(spark, data_dir, out_dir)
    )
    return deduplicated_df.select(
        "id", "observation_id", "metric_id", "measurand_id", "value", "unit", "copies"
    )


def merge_duplicate_entities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge catalog and context rows that share a natural key, and list the removed rows."""
    return merge_duplicates(open_snapshot_warehouse(spark, data_dir, out_dir))
