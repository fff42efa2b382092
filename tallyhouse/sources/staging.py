"""Staging files: CSV exports of a warehouse table with ``<CSV_column>`` or ``CSV_column`` headers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.errors import SpecError
from tallyhouse.functions.times import format_timestamp
from tallyhouse.schema import Attribute, Table
from tallyhouse.sources.csv_files import read_written_csv, write_csv

HEADER_STYLES = {"bracketed": "<CSV_{}>", "plain": "CSV_{}"}

# The columns of each kind of staging file, in order.
LAYOUTS = {
    "measure": (
        "value",
        "error",
        "uncertainty",
        "unit",
        "metric_id",
        "observation_id",
        "measurand_id",
    ),
    "observation": (
        "observer",
        "when_observed",
        "tool_id",
        "eval_id",
        "dataset_2_id",
        "name",
        "description",
    ),
}

_STAGED_NAMES = {"when_observed": "whenObserved"}


def get_staged_name(attribute: Attribute) -> str:
    """Return the name used for a column in staging files."""
    return _STAGED_NAMES.get(attribute.name, attribute.name)


def get_staged_headers(attribute: Attribute) -> tuple[str, ...]:
    """Return the accepted headers for a column, one per header style."""
    return tuple(
        style.format(get_staged_name(attribute)) for style in HEADER_STYLES.values()
    )


def build_staging_spec(table: Table) -> dict[str, Any]:
    """Build the mapping spec that appends staging files of either header style to ``table``."""
    columns = {
        attr.name: {"from": get_staged_headers(attr)}
        for attr in table.required_attributes
    }
    return {"table": table.name, "columns": columns}


def _get_attributes_by_header(table: Table, header_style: str) -> dict[str, Attribute]:
    if header_style not in HEADER_STYLES:
        raise SpecError(
            f"unknown header style {header_style!r}; choose from {', '.join(HEADER_STYLES)}"
        )
    column_names: Sequence[str] = LAYOUTS.get(table.name) or [
        attr.name for attr in table.required_attributes
    ]
    return {
        HEADER_STYLES[header_style].format(get_staged_name(attr)): attr
        for attr in map(table.attribute, column_names)
    }


def write_staging(
    df: DataFrame, table: Table, folder: str, header_style: str = "bracketed"
) -> None:
    """Export rows of ``table``, without their ids, to a new folder."""
    columns = [
        (
            format_timestamp(col(attr.name))
            if attr.data_type == "timestamp_ntz"
            else col(attr.name)
        ).alias(header)
        for header, attr in _get_attributes_by_header(table, header_style).items()
    ]
    write_csv(df.select(*columns), folder)


def read_staging(
    spark: SparkSession, table: Table, folder: str, header_style: str = "bracketed"
) -> DataFrame:
    """Read a staging export and restore the table's column names. Empty strings are read as null."""
    attributes_by_header = _get_attributes_by_header(table, header_style)
    schema = ", ".join(
        f"`{header}` {attr.data_type}" for header, attr in attributes_by_header.items()
    )
    return read_written_csv(spark, folder, schema).toDF(
        *[attr.name for attr in attributes_by_header.values()]
    )
