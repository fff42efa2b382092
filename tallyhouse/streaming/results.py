"""Streaming upserts that maintain the latest value of each logged result as corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.numbers import to_number
from tallyhouse.operators.dedupe import keep_last
from tallyhouse.operators.frames import all_present
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.schema import Attribute, Schema, Table
from tallyhouse.schema.model import optional
from tallyhouse.schema.results import RESULT_KEY
from tallyhouse.streaming.runner import process_available_batches
from tallyhouse.warehouse import Transaction, Warehouse
from tallyhouse.warehouse.changes import add_absent, overwrite_by_primary_key

_VALUE_ATTRIBUTES = (Attribute("row_no", "bigint"), optional("metric_value"))

RESULT_SCHEMA = Schema(
    Table(
        "current_result",
        (
            *map(Attribute, RESULT_KEY),
            *_VALUE_ATTRIBUTES,
            optional("value_num", "double"),
        ),
        RESULT_KEY,
    ),
    Table(
        "rejected_result", (*map(optional, RESULT_KEY), *_VALUE_ATTRIBUTES), ("row_no",)
    ),
)


def keep_results_current(results: DataFrame, warehouse: Warehouse) -> None:
    """Merge the ``results`` stream into a ``RESULT_SCHEMA`` warehouse.

    The highest ``row_no`` per key is kept regardless of arrival order, so stale rows and replayed
    batches have no effect. Rows with a null key column are quarantined once in ``rejected_result``.
    """
    process_available_batches(results, warehouse, "current_result", merge_batch)


def merge_batch(tx: Transaction, batch: DataFrame) -> None:
    """Upsert one micro-batch of logged results and quarantine rows with a null key column."""
    has_valid_key = all_present(RESULT_KEY)

    def upsert_latest() -> None:
        latest = keep_last(batch.filter(has_valid_key), RESULT_KEY, ["row_no"])
        overwrite_by_primary_key(
            tx,
            "current_result",
            latest.withColumn("value_num", to_number("metric_value")),
            "row_no",
        )

    run_concurrently(
        tx.spark,
        upsert_latest,
        lambda: add_absent(tx, "rejected_result", batch.filter(~has_valid_key)),
    )
