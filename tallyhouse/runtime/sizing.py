"""Scale the partition count with input size, so per-task sort memory does not grow with the tables.

Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count.
A narrow row takes roughly 20 times as much space in a sort as it does in Parquet.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.session import settings_of, task_count
from tallyhouse.runtime.storage import input_bytes

_TASK_BYTES = 4 << 20
# Shuffle blocks grow quadratically with the task count, so higher counts must be configured on the session.
_MOST_TASKS = 4096
# The size Spark reports for a source without statistics, such as a stream.
_UNKNOWN_BYTES = (1 << 63) - 1


def input_sized_partitioning(df: DataFrame) -> AbstractContextManager[None]:
    """Scale scan and shuffle partition counts to the input size of ``df`` within a ``with`` block."""
    return settings_of(df.sparkSession, _get_partition_settings(df))


def compute_with_sized_partitions(df: DataFrame) -> DataFrame:
    """Compute ``df`` with a partition count scaled to its input size.

    Spark reads its settings at execution time, so a DataFrame with large inputs is eagerly materialized
    to shared storage. If one task per core is enough, ``df`` is returned unchanged.
    """
    settings = _get_partition_settings(df)
    with settings_of(df.sparkSession, settings):
        return materialize(df) if settings else df


def _get_partition_settings(df: DataFrame) -> dict[str, str]:
    spark = df.sparkSession
    size_bytes = input_bytes(df)
    num_partitions = min(-(-size_bytes // _TASK_BYTES), _MOST_TASKS)
    if (
        size_bytes >= _UNKNOWN_BYTES
        or num_partitions <= spark.sparkContext.defaultParallelism
    ):
        return {}
    return {
        "spark.sql.files.minPartitionNum": str(num_partitions),
        "spark.sql.shuffle.partitions": str(max(num_partitions, task_count(spark))),
        # Prevent adaptive query execution from coalescing the partitions again.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_TASK_BYTES),
    }
