"""Helpers for passing small amounts of metadata between the Python driver and a query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from tallyhouse.errors import TallyhouseError

MAX_METADATA_ROWS = 100_000


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given Spark SQL type."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literals inlined in the plan, so the optimizer knows it is small."""
    rows = list(rows)
    seed_df = spark.range(1, numPartitions=1).filter(lit(bool(rows)))
    return seed_df.select(inline(typed_literal(rows, f"array<struct<{schema_ddl}>>")))


def collect_metadata(df: DataFrame, description: str) -> list[Row]:
    """Collect the rows needed to build a plan, such as catalog entries or column names, to the driver.

    Raise ``TallyhouseError`` instead of truncating if there are more than ``MAX_METADATA_ROWS`` rows.
    """
    rows = df.limit(MAX_METADATA_ROWS + 1).collect()
    if len(rows) > MAX_METADATA_ROWS:
        raise TallyhouseError(f"more than {MAX_METADATA_ROWS:,} {description}")
    return rows
