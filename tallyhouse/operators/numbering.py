"""Scalable row numbering, id assignment and ranking.

``row_number`` sorts the whole table in one task over an unpartitioned window, and does the same
to a skewed group over a partitioned one. This module uses a distributed sort instead, numbers
rows within each partition, and collects only the partition row counts to compute offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
)

from tallyhouse.operators.joins import join_lookup
from tallyhouse.runtime.literals import typed_literal
from tallyhouse.runtime.scratch import write_scratch
from tallyhouse.runtime.session import task_count
from tallyhouse.runtime.sizing import (
    compute_with_sized_partitions,
    input_sized_partitioning,
)
from tallyhouse.runtime.storage import is_small

# monotonically_increasing_id stores the row index in this many low bits and the partition id above them.
_ROW_BITS = 33
_BLOCK_BITS = 10


@dataclass(frozen=True)
class NumberedRows:
    """A DataFrame with row numbers, and the count of rows that were assigned one."""

    rows: DataFrame
    count: int


def assign_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    *,
    after: int = 0,
    where: Column | None = None,
) -> NumberedRows:
    """Assign consecutive row numbers starting at ``after + 1``, ordered by ``order_by``.

    ``order_by`` should be unique, which also avoids partition skew. Rows that fail ``where``
    are kept with a null number. The sorted rows are written to shared storage, so the numbers
    are stable across repeated reads and executor loss.
    """
    is_selected = lit(True) if where is None else where.eqNullSafe(True)
    sort_keys = order_by if where is None else [~is_selected, *order_by]
    indexed = df.orderBy(*sort_keys).withColumn(
        "_slot", when(is_selected, monotonically_increasing_id())
    )
    partition_id = shiftright("_slot", _ROW_BITS).cast("int")
    written = write_scratch(
        indexed, chosen=F.count("_slot"), last_partition=F.max(partition_id)
    )

    sizes = _partition_sizes(
        written.rows, partition_id, written.figures["last_partition"] or 0
    )
    offsets = typed_literal(list(accumulate(sizes, initial=after + 1)), "array<bigint>")
    row_number = get(offsets, partition_id) + col("_slot") % (1 << _ROW_BITS)
    return NumberedRows(
        written.rows.withColumn(output_col, row_number).drop("_slot"),
        written.figures["chosen"],
    )


def _partition_sizes(
    df: DataFrame, partition_id: Column, num_partitions: int
) -> list[int]:
    sizes = dict(df.groupBy(partition_id).count().collect()) if num_partitions else {}
    return [sizes.get(index, 0) for index in range(num_partitions)]


def repartition_by_block(df: DataFrame, position_col: str) -> DataFrame:
    """Repartition across all tasks in blocks of consecutive positions, ahead of a fan-out.

    Spark sizes tasks by input bytes, which underestimates the work when every row explodes into many.
    """
    return df.repartition(
        task_count(df.sparkSession), shiftright(position_col, _BLOCK_BITS)
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[str], n: int, output_col: str = "line_no"
) -> DataFrame:
    """Return the first ``n`` rows in ascending order, numbered from 1. No task holds more than ``n`` rows."""
    top = df.orderBy(*order_by).limit(n)
    entry = struct(struct(*order_by).alias("order"), struct("*").alias("row"))
    exploded = top.agg(sort_array(collect_list(entry)).alias("entries")).select(
        posexplode("entries")
    )
    return exploded.select(
        (col("pos") + 1).cast("bigint").alias(output_col), "col.row.*"
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    For ``n`` up to 1000, Spark applies the limit in every task before the shuffle, so the
    window receives a few rows per task rather than the whole group.
    """
    ranked = df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
    )
    return ranked.filter(col(output_col) <= n).withColumn(
        output_col, col(output_col).cast("bigint")
    )


def with_rank(
    df: DataFrame,
    group_by: Sequence[str],
    score_col: str,
    unique_col: str,
    output_col: str,
) -> DataFrame:
    """Add each row's rank within its group, by descending ``score_col``. Ties share a rank.

    The rank is derived from the offset between the group's first position and the score's first position
    in a global sort, so a group may span any number of tasks. ``unique_col`` spreads ties across partitions.
    Group keys and scores must not be null.
    """
    with input_sized_partitioning(df):
        ordered = assign_row_numbers(
            df, [*group_by, desc(score_col), unique_col], "_position"
        ).rows
    tie_starts = ordered.groupBy(*group_by, score_col).agg(
        F.min("_position").alias("_tie_start")
    )
    group_starts = ordered.groupBy(*group_by).agg(
        F.min("_position").alias("_group_start")
    )
    rank = col("_tie_start") - col("_group_start") + 1
    with input_sized_partitioning(ordered):
        starts = join_lookup(
            tie_starts,
            compute_with_sized_partitions(group_starts),
            group_by,
            keys_like=ordered,
        )
        ranks = compute_with_sized_partitions(
            starts.select(*group_by, score_col, rank.alias(output_col))
        )
        ranked = join_lookup(ordered, ranks, [*group_by, score_col]).select(
            *df.columns, output_col
        )
    # A small rank table is broadcast, so the join needs no sort.
    return ranked if is_small(ranks) else compute_with_sized_partitions(ranked)


def with_lag_columns(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], **lag_cols: str
) -> DataFrame:
    """Add values from the group's previous row, like ``lag``, without moving the group to a single task.

    Each keyword argument maps a new column to its source column. Group keys must not be null.
    """
    ordered = assign_row_numbers(df, [*group_by, *order_by], "_position").rows
    shifted = ordered.select(
        *group_by,
        (col("_position") + 1).alias("_position"),
        *[col(source).alias(name) for name, source in lag_cols.items()],
    )
    return ordered.join(shifted, ["_position", *group_by], "left").select(
        *df.columns, *lag_cols
    )
