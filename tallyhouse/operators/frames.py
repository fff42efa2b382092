"""Small building blocks for combining DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, lit


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def all_present(columns: Iterable[str]) -> Column:
    return all_of(isnotnull(name) for name in columns)


def pick(rows: DataFrame, *kept: str, **named: Column | str) -> DataFrame:
    """Select the ``kept`` columns, then each expression or column in ``named`` aliased to its keyword."""
    aliased_cols = [
        (col(value) if isinstance(value, str) else value).alias(alias)
        for alias, value in named.items()
    ]
    return rows.select(*kept, *aliased_cols)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    # A balanced tree keeps the plan shallow; chained unions would be reanalysed for every DataFrame added.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters use it.

    Predicate pushdown inlines a projected expression into each filter. Wrapping it in a generator
    prevents this, because Spark does not push a filter past the generator that produces its column.
    """
    return rows.withColumn(name, explode(array(expr)))
