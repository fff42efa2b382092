"""Output folder and warehouse helpers for queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyhouse.runtime.scratch import new_scratch_path
from tallyhouse.schema import EVALUATION, Schema
from tallyhouse.warehouse import Warehouse


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_scratch_path(spark, "output")


def open_snapshot_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Warehouse:
    """Open a warehouse that starts from the data folder's snapshot and writes changes to ``out_dir``."""
    return Warehouse(spark, resolve_output_folder(spark, out_dir), snapshot=data_dir)


def create_warehouse(
    spark: SparkSession, out_dir: str | None, schema: Schema = EVALUATION
) -> Warehouse:
    return Warehouse(spark, resolve_output_folder(spark, out_dir), schema)
