"""Queries that read, profile and write result files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis.exams import get_level_totals
from tallyhouse.importers.boards import BOARD_FILES
from tallyhouse.jobs.configs import store_configs, write_wide_configs
from tallyhouse.jobs.flat_files import conform_files
from tallyhouse.jobs.measures import melt_board_files
from tallyhouse.jobs.summaries import write_summaries
from tallyhouse.quality.files import (
    compare_with_catalog,
    compare_with_schema,
    profile_columns,
)
from tallyhouse.queries.outputs import create_warehouse, resolve_output_folder
from tallyhouse.runtime.scratch import write_report
from tallyhouse.schema import EVALUATION
from tallyhouse.sources.configs import RunConfigs
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.csv_text import (
    find_malformed_records,
    name_empty_headers,
    read_cells,
)
from tallyhouse.sources.data_folder import DataFolder
from tallyhouse.sources.run_tree import count_files_and_records, extract_run_tree
from tallyhouse.sources.staging import read_staging, write_staging
from tallyhouse.warehouse import Snapshot

ALL_CSV_FILES = "**.csv"


def scan_csv_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every CSV file into cells, regardless of header and delimiter, and quarantine malformed records."""
    files = DataFolder(spark, data_dir).result_files(ALL_CSV_FILES)
    write_report(
        find_malformed_records(files),
        f"{resolve_output_folder(spark, out_dir)}/unreadable",
    )
    return name_empty_headers(read_cells(files).rows)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of each CSV file: normalized name, type, and whether it counts as a metric."""
    return profile_columns(DataFolder(spark, data_dir).result_files(ALL_CSV_FILES))


def scan_run_tree(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract one table per bias file type, and count files and records per run, language and model."""
    files = DataFolder(spark, data_dir).result_files()
    return count_files_and_records(
        extract_run_tree(files, resolve_output_folder(spark, out_dir)),
        RunConfigs(files),
    )


def summarize_run_tree(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write summary files for the verdict files of the bias runs, and return the summaries."""
    return write_summaries(
        DataFolder(spark, data_dir).result_files(),
        resolve_output_folder(spark, out_dir),
    )


def conform_dataset_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Conform dataset files in legacy and current layouts to the dataset schema, and report unusable files."""
    records = conform_files(
        DataFolder(spark, data_dir).result_files("datasets/*.csv"),
        EVALUATION["dataset"],
    )
    write_report(
        records.unreadable, f"{resolve_output_folder(spark, out_dir)}/unreadable"
    )
    return records.rows


def load_board_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot the leaderboard files to one row per record and catalog metric, then write and return the rows."""
    files = DataFolder(spark, data_dir).result_files(BOARD_FILES)
    catalog = Snapshot(spark, data_dir)["metric"]
    return melt_board_files(files, catalog, resolve_output_folder(spark, out_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the present and missing catalog metrics and the unknown headers in each leaderboard file."""
    files = DataFolder(spark, data_dir).result_files(BOARD_FILES)
    catalog = Snapshot(spark, data_dir)["metric"]
    return compare_with_catalog(files, catalog)


def compare_headers_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each header in the source CSV files maps to a metric or a warehouse column."""
    return compare_with_schema(
        DataFolder(spark, data_dir).result_files(ALL_CSV_FILES),
        Snapshot(spark, data_dir),
    )


def flatten_configs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the run configs as a wide table with one row per run, and describe its columns."""
    configs = RunConfigs(DataFolder(spark, data_dir).result_files())
    return write_wide_configs(configs, resolve_output_folder(spark, out_dir))


def config_to_params(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each run config as a configuration with one parameter per leaf value, and return the parameters."""
    return store_configs(
        create_warehouse(spark, out_dir),
        RunConfigs(DataFolder(spark, data_dir).result_files()),
    )


def export_measures_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all measures as staging files, and read them back."""
    return _export_staging_table(spark, data_dir, out_dir, "measure")


def export_observations_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all observations as staging files for another warehouse, and read them back."""
    return _export_staging_table(spark, data_dir, out_dir, "observation")


def _export_staging_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, table: str
) -> DataFrame:
    folder = resolve_output_folder(spark, out_dir)
    write_staging(Snapshot(spark, data_dir)[table], EVALUATION[table], folder)
    return read_staging(spark, EVALUATION[table], folder)


def export_level_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the summary leaderboard (the six level totals only) as CSV, and return it."""
    totals = get_level_totals(DataFolder(spark, data_dir).leaderboard())
    write_csv(totals, resolve_output_folder(spark, out_dir))
    return totals
