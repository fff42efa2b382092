"""Profile and validate result files before loading."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_remove,
    array_repeat,
    array_union,
    bit_or,
    col,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from tallyhouse.functions.numbers import to_integer, to_number
from tallyhouse.functions.text import normalize_header
from tallyhouse.operators.frames import pick, with_column_evaluated_once
from tallyhouse.operators.reshape import melt
from tallyhouse.runtime.literals import collect_metadata, typed_literal
from tallyhouse.schema import Table
from tallyhouse.sources.csv_text import (
    find_header_position,
    name_empty_headers,
    null_if_missing,
    split_fields,
    with_blocks,
    with_header,
    explode_records,
)
from tallyhouse.sources.staging import get_staged_headers, get_staged_name
from tallyhouse.warehouse import Tables

# Columns with these names are dimensions rather than metrics, even when numeric.
NON_METRIC_COLUMNS = ("language", "split", "subset", "run_id")

# Bit flags for the value types that a column may contain.
_INTEGER, _FRACTION, _BOOLEAN, _TEXT = 1, 2, 4, 8


def profile_columns(files: DataFrame) -> DataFrame:
    """Return the normalized name, inferred type and metric flag for each column of each CSV file.

    The type is the first of empty, integer, number, boolean and text that fits all values. Each
    block of records is aggregated into a profile map-side, so only profiles are shuffled.
    """

    def add_field(acc: Column, field: Column) -> Column:
        is_present = null_if_missing(field).isNotNull()
        updated = _profile_state(
            acc["filled"] + 1,
            acc["kinds"].bitwiseOR(_infer_value_type(field, acc["kinds"])),
        )
        return when(is_present, updated).otherwise(acc)

    def add_record(profile: Column, fields: Column) -> Column:
        return when(
            size(fields) <= size(profile), zip_with(profile, fields, add_field)
        ).otherwise(profile)

    records = transform("lines", lambda line: split_fields(line, col("delimiter")))
    initial_profile = array_repeat(
        _profile_state(lit(0).cast("bigint"), lit(0)), size("header")
    )
    profile = aggregate(records, initial_profile, add_record)
    column_stats = (
        with_blocks(with_header(files))
        .select("path", "header", posexplode(profile))
        .transform(
            pick,
            "path",
            "col.*",
            column_no=col("pos").cast("bigint") + 1,
            column_name=get("header", "pos"),
        )
        .groupBy("path", "column_no", "column_name")
        .agg(F.sum("filled").alias("filled"), bit_or("kinds").alias("kinds"))
    )

    type_mask = col("kinds")
    data_type = (
        when(type_mask == 0, "empty")
        .when(type_mask == _INTEGER, "integer")
        .when(type_mask.isin(_FRACTION, _INTEGER | _FRACTION), "number")
        .when(type_mask == _BOOLEAN, "boolean")
        .otherwise("text")
    )
    normalized_name = normalize_header(col("column_name"))
    return pick(
        name_empty_headers(column_stats),
        "path",
        "column_no",
        "column_name",
        normal_name=normalized_name,
        filled="filled",
        data_type=data_type,
        is_metric=data_type.isin("integer", "number")
        & ~normalized_name.isin(*NON_METRIC_COLUMNS),
    )


def _profile_state(non_null_count: Column, type_mask: Column) -> Column:
    return struct(non_null_count.alias("filled"), type_mask.alias("kinds"))


def _infer_value_type(value: Column, type_mask: Column) -> Column:
    """Return the value's type flag, skipping parsing once the column is known to contain text."""
    return (
        when(type_mask >= _TEXT, _TEXT)
        .when(to_integer(value).isNotNull(), _INTEGER)
        .when(to_number(value).isNotNull(), _FRACTION)
        .when(value.rlike(r"(?i)\A(?:true|false)\z"), _BOOLEAN)
        .otherwise(_TEXT)
    )


def find_required_column_violations(files: DataFrame, table: Table) -> DataFrame:
    """Return the required columns of ``table`` that are absent (``no_column``) or have nulls in a staged file."""
    required = table.required_attributes
    positions = array(
        *[
            find_header_position(col("header"), get_staged_headers(attr))
            for attr in required
        ]
    )
    records = explode_records(
        with_column_evaluated_once(with_header(files), "positions", positions)
    )

    def count_nulls(index: int) -> Column:
        return count_if(
            col("well_formed")
            & isnull(try_element_at("cells", col("positions")[index]))
        )

    null_counts = records.groupBy("path", "positions").agg(
        array(*map(count_nulls, range(len(required)))).alias("unfilled")
    )
    violations = [
        {
            "field": lit(get_staged_name(attr)),
            "problem": when(col("positions")[index].isNull(), "no_column").when(
                col("unfilled")[index] > 0, "missing_values"
            ),
            "records": col("unfilled")[index],
        }
        for index, attr in enumerate(required)
    ]
    return melt(null_counts, ["path"], violations).filter(isnotnull("problem"))


def compare_with_catalog(files: DataFrame, metrics: DataFrame) -> DataFrame:
    """Classify each metric or header name per file as ``covered``, ``missing`` from the file, or ``uncatalogued``.

    Only headers are parsed, and the catalog names are embedded in the plan as literals to avoid a shuffle.
    """
    name_counts = collect_metadata(
        metrics.filter(isnotnull("name")).groupBy("name").count(), "metric names"
    )
    names = typed_literal([name for name, _ in name_counts], "array<string>")
    counts = typed_literal([count for _, count in name_counts], "array<bigint>")

    # array_union keeps the catalog names first, so a name's position is its index into counts.
    exploded = with_header(files).select(
        "path",
        "header",
        posexplode(array_union(names, array_remove("header", ""))).alias("at", "name"),
    )
    status = (
        when(col("at") >= len(name_counts), "uncatalogued")
        .when(array_contains("header", col("name")) & (col("name") != ""), "covered")
        .otherwise("missing")
    )
    return pick(
        exploded,
        "path",
        "name",
        status=status,
        catalog_rows=zeroifnull(get(counts, "at")),
    )


def compare_with_schema(files: DataFrame, tables: Tables) -> DataFrame:
    """Return the file count and candidate warehouse target for each top-level folder and header.

    This is the first step in writing a mapping spec for a new tool. ``target`` is ``metric`` if the
    catalog has that exact name, ``column`` if the listed ``tables`` have a matching column (ignoring
    case and spacing), and ``none`` otherwise.
    """
    tables_by_header = defaultdict(set)
    for table in tables.schema.entities:
        for attribute in table.attributes:
            for alias in (*attribute.spellings, *get_staged_headers(attribute)):
                tables_by_header[alias.lower()].add(table.name)
    table_lookup = typed_literal(
        {k: ", ".join(sorted(v)) for k, v in tables_by_header.items()},
        "map<string, string>",
    )

    headers = with_header(files).select(
        substring_index("path", "/", 1).alias("folder"),
        explode(array_distinct("header")).alias("header"),
    )
    metrics = (
        tables["metric"]
        .groupBy(col("name").alias("header"))
        .agg(F.min("id").alias("metric_id"))
    )
    target = (
        when(isnotnull("metric_id"), "metric")
        .when(isnotnull("tables"), "column")
        .otherwise("none")
    )
    return (
        headers.groupBy("folder", "header")
        .agg(F.count("*").alias("files"))
        .join(metrics, "header", "left")
        .withColumn(
            "tables", try_element_at(table_lookup, normalize_header(col("header")))
        )
        .select(
            "folder", "header", "files", target.alias("target"), "metric_id", "tables"
        )
    )
