"""Match rows of two tables with no shared join key, by position or by name with a positional fallback."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.text import column, strip
from tallyhouse.operators.frames import any_of, pick
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.numbering import assign_row_numbers
from tallyhouse.operators.reshape import melt
from tallyhouse.runtime.threads import run_concurrently

# Lowercase headers of columns that may contain the name of the tested tool.
TOOL_NAME_HEADERS = (
    "tool",
    "tool_name",
    "model",
    "model_name",
    "name",
    "llm",
    "llm_name",
)


def score_name_columns(
    results: DataFrame, tools: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the rows matching a tool name in each of the string ``columns``, and flag the name column.

    The ``chosen`` column is the first that has a header in ``TOOL_NAME_HEADERS`` and at least half as
    many matching rows as there are distinct tool names.
    """
    cells = melt(
        results,
        [],
        [{"at": lit(i), "name": strip(column(c))} for i, c in enumerate(columns)],
    )
    count_cols = [f"rows_{i}" for i in range(len(columns))]
    counts_by_name = cells.groupBy("name").agg(
        *[
            count_if(col("at") == i).alias(count_col)
            for i, count_col in enumerate(count_cols)
        ]
    )
    tool_names = tools.select("name").dropna().distinct()
    totals = tool_names.join(counts_by_name, "name", "left").agg(
        greatest(lit(1), floor(count("*") / 2)).alias("needed_rows"),
        *[zeroifnull(F.sum(count_col)).alias(count_col) for count_col in count_cols],
    )

    scores, prior_conditions = [], []
    for name, count_col in zip(columns, count_cols):
        is_candidate = lit(name.lower() in TOOL_NAME_HEADERS)
        qualifies = is_candidate & (col(count_col) >= col("needed_rows"))
        scores.append(
            {
                "column_name": lit(name),
                "is_candidate": is_candidate,
                "matching_rows": col(count_col),
                "needed_rows": col("needed_rows"),
                "chosen": qualifies & ~any_of(prior_conditions),
            }
        )
        prior_conditions.append(qualifies)
    return melt(totals, [], scores)


def find_name_column(results: DataFrame, tools: DataFrame) -> str | None:
    """Return the column of ``results`` that contains tool names, or ``None``."""
    candidates = [
        name
        for name, dtype in results.dtypes
        if dtype == "string" and name.lower() in TOOL_NAME_HEADERS
    ]
    chosen = (
        candidates
        and score_name_columns(results, tools, candidates).filter("chosen").first()
    )
    return chosen.column_name if chosen else None


def match_tools_to_results(
    tools: DataFrame,
    observations: DataFrame,
    results: DataFrame,
    order_by: str,
    name_col: str | None,
) -> DataFrame:
    """Find the result row for each tool that is stored or referenced by an observation.

    Rows are identified by their unique ``order_by`` value. ``name_row`` is the first row whose
    stripped ``name_col`` equals the tool's name. ``order_row`` is the n-th row, where n is the
    position of the tool's first observation. ``row`` is ``name_row``, falling back to ``order_row``.
    """
    row_positions, observation_positions = run_concurrently(
        results.sparkSession,
        lambda: assign_row_numbers(
            pick(results, order_row=column(order_by)), ["order_row"]
        ).rows,
        lambda: assign_row_numbers(observations.select("id", "tool_id"), ["id"]).rows,
    )
    by_order = (
        observation_positions.filter(isnotnull("tool_id"))
        .groupBy("tool_id")
        .agg(F.min("position").alias("position"), count("*").alias("observations"))
        .join(row_positions, "position", "left")
    )

    tool_name = strip(column(name_col)) if name_col else lit(None).cast("string")
    first_rows = results.groupBy(tool_name.alias("name")).agg(
        F.min(column(order_by)).alias("name_row")
    )
    by_name = join_lookup(pick(tools, "name", tool_id="id"), first_rows, "name", "left")

    method = (
        when(isnotnull("name_row"), "name")
        .when(isnotnull("order_row"), "order")
        .otherwise("none")
    )
    return pick(
        by_name.join(by_order, "tool_id", "full"),
        "tool_id",
        "name_row",
        "order_row",
        row=coalesce("name_row", "order_row"),
        paired_by=method,
        observations=zeroifnull("observations"),
    )
