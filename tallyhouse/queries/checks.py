"""Data quality checks for warehouse tables and incoming results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.specs import LOGGED_LOOKUP_KEYS
from tallyhouse.quality.files import find_required_column_violations
from tallyhouse.quality.keys import (
    find_cascading_orphans,
    find_duplicate_keys,
    find_orphan_keys,
)
from tallyhouse.quality.lookups import find_lookup_failures
from tallyhouse.quality.reconcile import reconcile_scores
from tallyhouse.quality.values import find_domain_violations, count_nulls
from tallyhouse.schema import EVALUATION
from tallyhouse.sources.data_folder import DataFolder
from tallyhouse.warehouse import Snapshot


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report required fields that are missing or empty in staged observation files."""
    files = DataFolder(spark, data_dir).result_files("staged/*.csv")
    return find_required_column_violations(files, EVALUATION["observation"])


def check_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup keys in the logged results that match no rows or multiple rows."""
    logged_df = DataFolder(spark, data_dir).long_results()
    return (
        find_lookup_failures(
            Snapshot(spark, data_dir), logged_df, LOGGED_LOOKUP_KEYS, "row_no"
        )
        .withColumnsRenamed({"first_row": "first_row_no", "type_spec": "family"})
        .select(
            "lookup_table",
            "first_row_no",
            "name",
            "family",
            "problem",
            "matches",
            "source_rows",
        )
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of every entity table."""
    return count_nulls(Snapshot(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys."""
    return find_duplicate_keys(Snapshot(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all 28 foreign keys for values with no parent row."""
    return find_orphan_keys(Snapshot(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate an enum or maximum length constraint."""
    return find_domain_violations(Snapshot(spark, data_dir))


def cascade_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows and all rows that depend on them."""
    return find_cascading_orphans(Snapshot(spark, data_dir))


def reconcile_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each leaderboard score with the warehouse value for the same model and metric."""
    return reconcile_scores(
        Snapshot(spark, data_dir), DataFolder(spark, data_dir).leaderboard()
    )
