"""Intermediate tables in the cluster's shared checkpoint folder.

Lineage is truncated by writing Parquet rather than by caching. A materialized table survives executor
loss, supports column pruning, and has accurate size statistics, so Spark broadcasts it only when it
is actually small.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import TallyhouseError
from tallyhouse.runtime.storage import ManagedFolder

log = logging.getLogger(__name__)

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class WriteResult:
    """A table read back after a write, with the row count and metrics observed during the write."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise TallyhouseError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_folder = ManagedFolder(spark, tempfile.gettempdir(), "tallyhouse")
    temp_folder.remove_at_exit()
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = ManagedFolder(spark, get_shared_folder(spark), "tallyhouse")
        folder.remove_at_exit()
        _application_folders[app_id] = folder.path
    return _application_folders[app_id]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder.

    Data written there is deleted when the current :func:`scratch_scope` exits, or at application exit if there is none.
    """
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders allocated within the ``with`` block when it exits.

    To keep a result beyond the block, write it to a path allocated before entering the block.
    """
    folder = ManagedFolder(spark, _get_application_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def write_table(df: DataFrame, path: str, **aggregates: Column) -> WriteResult:
    """Write ``df`` to a new Parquet folder, computing ``aggregates`` as observed metrics in the same pass."""
    observation = Observation()
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    df.observe(observation, F.count("*").alias("_rows"), *agg_exprs).write.parquet(path)
    metrics = observation.get
    return WriteResult(
        df.sparkSession.read.schema(df.schema).parquet(path),
        metrics.pop("_rows"),
        metrics,
    )


def write_report(df: DataFrame, path: str) -> WriteResult:
    """Write rows that need manual review, and log a warning with their path if there are any."""
    result = write_table(df, path)
    if result.count:
        log.warning("%d rows to look at in %s", result.count, path)
    return result


def write_scratch(df: DataFrame, **aggregates: Column) -> WriteResult:
    """Write ``df`` to a new scratch folder using :func:`write_table`."""
    return write_table(df, new_scratch_path(df.sparkSession, "step"), **aggregates)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so downstream steps do not recompute it."""
    return write_scratch(df).rows
