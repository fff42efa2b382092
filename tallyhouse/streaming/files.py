"""Incremental ingestion of result files."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.frames import pick
from tallyhouse.plans import CsvFiles, MappingSpec
from tallyhouse.plans.loader import stage_load
from tallyhouse.runtime.scratch import write_scratch
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.schema import Attribute, Schema, Table
from tallyhouse.schema.model import optional
from tallyhouse.sources.run_tree import (
    HEADERS_BY_KIND,
    RESPONSES,
    header_to_column_name,
    filter_files_by_kind,
)
from tallyhouse.streaming.runner import process_available_batches
from tallyhouse.warehouse import Transaction, Warehouse

# Tracks ingested files. Add this table to the schema of any warehouse that ingests files.
SEEN_FILES = Table(
    "seen_file",
    (Attribute("path"), Attribute("arrived_at", "timestamp_ntz")),
    ("path",),
)

RESPONSE_SCHEMA = Schema(
    SEEN_FILES,
    Table(
        "response",
        (
            Attribute("path"),
            Attribute("record_no", "bigint"),
            Attribute("run_id"),
            Attribute("language"),
            *(
                optional(header_to_column_name(header))
                for header in HEADERS_BY_KIND[RESPONSES]
            ),
        ),
        primary_key=(),
    ),
)

RESPONSE_SPEC = {
    "table": "response",
    "columns": {
        "path": {"expr": "path"},
        "record_no": {"expr": "record_no"},
        "run_id": {"expr": "run_id"},
        "language": {"expr": "folder_language"},
        **{
            header_to_column_name(header): {"from": header}
            for header in HEADERS_BY_KIND[RESPONSES]
        },
    },
}


def ingest_files(
    files: DataFrame, warehouse: Warehouse, spec: Mapping[str, Any]
) -> None:
    """Ingest each CSV file in the ``files`` stream exactly once, using the mapping ``spec``.

    A file's rows and its ``SEEN_FILES`` entry are committed atomically, so replayed batches and
    redelivered paths do not create duplicates.
    """
    validated_spec = MappingSpec.of(spec, warehouse.schema)

    def load_batch(tx: Transaction, batch: DataFrame) -> None:
        new_files = _deduplicate_new_files(batch, tx[SEEN_FILES.name])
        run_concurrently(
            tx.spark,
            lambda: stage_load(tx, CsvFiles(new_files), validated_spec),
            lambda: tx.append(SEEN_FILES.name, new_files),
        )

    process_available_batches(
        files, warehouse, f"ingest_{validated_spec.table.name}", load_batch
    )


def _deduplicate_new_files(batch: DataFrame, seen_files: DataFrame) -> DataFrame:
    """Return the earliest file for each new path. Duplicates are rare and are detected by path only."""
    path_counts = (
        batch.groupBy("path")
        .count()
        .join(pick(seen_files, "path", seen=lit(True)), "path", "left")
    )
    duplicates = write_scratch(path_counts.filter("seen OR count > 1"))
    if not duplicates.count:
        return batch
    batch_duplicates = batch.join(
        duplicates.rows.filter("seen IS NULL"), "path", "left_semi"
    )
    return batch.join(duplicates.rows, "path", "left_anti").unionByName(
        keep_first(batch_duplicates, ["path"], ["arrived_at"])
    )


def ingest_responses(files: DataFrame, warehouse: Warehouse) -> None:
    """Ingest response files from bias runs into a ``RESPONSE_SCHEMA`` warehouse, ignoring other files."""
    ingest_files(filter_files_by_kind(files, RESPONSES), warehouse, RESPONSE_SPEC)
