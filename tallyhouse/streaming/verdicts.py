"""Running counts of bias verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.analysis.verdicts import count_verdicts
from tallyhouse.schema import Attribute, Schema, Table
from tallyhouse.schema.model import number, optional
from tallyhouse.streaming.runner import process_available_batches
from tallyhouse.warehouse import Warehouse
from tallyhouse.warehouse.changes import overwrite_by_primary_key

SUMMARY_KEY = ("run_id", "model", "concern", "language")

_COUNT_ATTRIBUTES = [
    Attribute(name, "bigint")
    for name in ("passed_nr", "failed_nr", "error_nr", "other_nr", "total")
]

SUMMARY_SCHEMA = Schema(
    Table(
        "verdict_summary",
        (*map(optional, SUMMARY_KEY), *_COUNT_ATTRIBUTES, number("passed_pct")),
        SUMMARY_KEY,
    )
)


def keep_counts_current(verdicts: DataFrame, warehouse: Warehouse) -> None:
    """Aggregate the ``verdicts`` stream into a ``SUMMARY_SCHEMA`` warehouse.

    Spark's state store holds the running counts. Each batch upserts totals for the updated groups
    rather than increments, so replays are idempotent. There is no watermark: late verdicts are
    always counted, and the state holds one row per group.
    """
    counts = count_verdicts(verdicts, SUMMARY_KEY)
    process_available_batches(
        counts,
        warehouse,
        "verdict_summary",
        lambda tx, batch: overwrite_by_primary_key(tx, "verdict_summary", batch),
    )
