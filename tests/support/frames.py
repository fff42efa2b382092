"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import Warehouse
from tallyhouse.schema.results import RESULT_FILES_DDL


def frame(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_files_df(spark: SparkSession, contents: Mapping[str, str]) -> DataFrame:
    return frame(
        spark,
        RESULT_FILES_DDL,
        [(path, datetime(2025, 1, 1), text) for path, text in contents.items()],
    )


def populate_warehouse(warehouse: Warehouse, **tables: Iterable[Mapping]) -> Warehouse:
    """Commit the given rows to the warehouse."""
    with warehouse.transaction() as tx:
        for name, rows in tables.items():
            tx.append(name, frame(tx.spark, tx.schema[name].ddl, rows).coalesce(1))
    return warehouse


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column_values(df: DataFrame, column) -> list:
    """Collect the values of one column or expression, preserving row order."""
    return [row[0] for row in df.select(column).collect()]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match as multisets, with a tolerance for floating-point summation order."""
    table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    actual_rows = sorted(
        zip(*[column.to_pylist() for column in table.columns]), key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert mismatches[:2] == []
    assert len(actual_rows) == len(expected_rows)
