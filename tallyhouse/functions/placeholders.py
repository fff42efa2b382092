"""Placeholders for missing strings, needed because every warehouse column is non-nullable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nullif

from tallyhouse.schema.evaluation import NOT_AVAILABLE


def or_placeholder(name: str) -> Column:
    """Cast the column to string and replace nulls with the placeholder."""
    return coalesce(col(name).cast("string"), lit(NOT_AVAILABLE))


def parse_stored_score(name: str) -> Column:
    """Cast a stored score to double, mapping the placeholder to null. Inverse of :func:`or_placeholder`."""
    return nullif(name, lit(NOT_AVAILABLE)).try_cast("double")
