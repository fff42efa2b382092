"""Null checks and domain constraint checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.operators.frames import any_of, pick, union_all
from tallyhouse.operators.reshape import melt
from tallyhouse.runtime.literals import create_literal_df
from tallyhouse.schema import Attribute, Table
from tallyhouse.warehouse import Tables


def count_nulls(tables: Tables) -> DataFrame:
    """Count nulls in each column of each entity table, treating NaN in double columns as null."""
    entities = tables.schema.entities

    def flag_nulls(table: Table) -> DataFrame:
        null_flags = {
            f"null_{index}": isnull(
                nan_to_null(attr.name) if attr.data_type == "double" else attr.name
            )
            for index, attr in enumerate(table.attributes)
        }
        return pick(tables[table.name], table_name=lit(table.name), **null_flags)

    # Align columns by position so that all tables share one aggregation.
    flags_df = union_all(map(flag_nulls, entities))
    counts = flags_df.groupBy("table_name").agg(
        count("*").alias("rows"),
        array(*map(count_if, flags_df.columns[1:])).alias("nulls"),
    )
    schema_df = create_literal_df(
        tables.spark,
        [
            {"table_name": table.name, "column_name": name, "at": index}
            for table in entities
            for index, name in enumerate(table.columns)
        ],
        "table_name string, column_name string, at int",
    )
    null_count = zeroifnull(get("nulls", "at"))
    return pick(
        schema_df.join(counts, "table_name", "left"),
        "table_name",
        "column_name",
        row_count=zeroifnull("rows"),
        null_count=null_count,
        passed=null_count == 0,
    )


def find_domain_violations(tables: Tables) -> DataFrame:
    """Return one row per cell that violates its allowed values (``enum``) or maximum length (``length``)."""

    def check_table(table: Table, constrained_attrs: list[Attribute]) -> DataFrame:
        invalid_df = tables[table.name].filter(
            any_of(map(_violates_domain, constrained_attrs))
        )
        cells = [
            {
                "column_name": lit(attr.name),
                "problem": when(
                    _violates_domain(attr), "enum" if attr.allowed else "length"
                ),
                "value": col(attr.name),
            }
            for attr in constrained_attrs
        ]
        return melt(invalid_df, [lit(table.name).alias("table_name"), "id"], cells)

    results_df = union_all(
        check_table(table, constrained_attrs)
        for table in tables.schema.entities
        if (
            constrained_attrs := [
                attr for attr in table.attributes if attr.allowed or attr.max_length
            ]
        )
    )
    return results_df.filter(isnotnull("problem")).withColumn(
        "value_length", length("value").cast("bigint")
    )


def _violates_domain(attribute: Attribute) -> Column:
    if attribute.allowed:
        return ~col(attribute.name).isin(*attribute.allowed)
    return length(attribute.name) > attribute.max_length
