"""Conform DataFrames to a declared table schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.errors import SpecError
from tallyhouse.functions.casts import safe_cast
from tallyhouse.schema import Table


def conform_to_schema(
    df: DataFrame, table: Table, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``table``, followed by the ``keep`` columns.

    Columns are matched by exact name or alias. Missing columns are null and unknown ones are dropped.
    """
    source_types = dict(df.dtypes)
    source_cols = [
        next((name for name in attr.spellings if name in source_types), None)
        for attr in table.attributes
    ]
    if not any(source_cols):
        raise SpecError(
            f"none of the columns {df.columns} belongs to table {table.name!r}"
        )

    columns = []
    for attribute, source_col in zip(table.attributes, source_cols):
        if source_col is None:
            columns.append(lit(None).cast(attribute.data_type).alias(attribute.name))
        elif (source_col, source_types[source_col]) == (
            attribute.name,
            attribute.data_type,
        ):
            columns.append(source_col)
        else:
            columns.append(
                safe_cast(
                    col(source_col), source_types[source_col], attribute.data_type
                ).alias(attribute.name)
            )
    return df.select(*columns, *keep)
