"""Spark session creation and configuration, tuned for these jobs."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Performance tuning only; results never depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One observation or model can account for a third of all measures, so handling skew is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Merge the sketches for a whole metric catalog in memory instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # An import runs dozens of small plans, more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Even with the UI disabled, Spark retains the last 1,000 SQL executions, jobs and stages on the heap.
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.retainedJobs": "100",
    "spark.ui.retainedStages": "100",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Omit ``master`` when running under spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the target task count: the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


_settings_lock = threading.Lock()
# Maps (session id, config key) to the original value followed by the active overrides.
_setting_overrides: dict[tuple[int, str], list[str | None]] = {}


@contextmanager
def settings_of(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block. Blocks in different threads may overlap."""
    with _settings_lock:
        for key, value in settings.items():
            _setting_overrides.setdefault(
                (id(spark), key), [spark.conf.get(key, None)]
            ).append(value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key, value in settings.items():
                original, *active_overrides = _setting_overrides.pop((id(spark), key))
                active_overrides.remove(value)
                if active_overrides:
                    _setting_overrides[id(spark), key] = [original, *active_overrides]
                if (effective_value := [original, *active_overrides][-1]) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, effective_value)
