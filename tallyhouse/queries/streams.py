"""Streaming jobs, backfilled by replaying the stored tables in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries.outputs import create_warehouse
from tallyhouse.runtime.storage import StoragePath
from tallyhouse.schema.results import (
    BIAS_VERDICTS_DDL,
    LONG_RESULTS_DDL,
    RESULT_FILES_DDL,
)
from tallyhouse.streaming.files import RESPONSE_SCHEMA, ingest_responses
from tallyhouse.streaming.results import RESULT_SCHEMA, keep_results_current
from tallyhouse.streaming.runner import replay_table, create_stateful_session
from tallyhouse.streaming.verdicts import SUMMARY_SCHEMA, keep_counts_current
from tallyhouse.warehouse import Warehouse

MIN_REPLAY_BATCHES = 3

_VERDICT_BYTES_PER_STATE_PARTITION = 4 << 30


def _replay_as_stream(
    spark: SparkSession, table: str, columns: str, warehouse: Warehouse
) -> DataFrame:
    return replay_table(
        spark,
        f"{table}.parquet",
        columns,
        MIN_REPLAY_BATCHES,
        f"{warehouse.folder}/inbox",
    )


def stream_ingest_new_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each bias response file exactly once as it arrives, and return all ingested responses."""
    warehouse = create_warehouse(spark, out_dir, RESPONSE_SCHEMA)
    ingest_responses(
        _replay_as_stream(
            spark, f"{data_dir}/result_files", RESULT_FILES_DDL, warehouse
        ),
        warehouse,
    )
    return warehouse["response"]


def stream_upsert_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest value of each logged result, and return the final table."""
    warehouse = create_warehouse(spark, out_dir, RESULT_SCHEMA)
    keep_results_current(
        _replay_as_stream(
            spark, f"{data_dir}/long_results", LONG_RESULTS_DDL, warehouse
        ),
        warehouse,
    )
    return warehouse["current_result"]


def stream_verdict_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each run's bias verdict counts, and return the final counts."""
    warehouse = create_warehouse(spark, out_dir, SUMMARY_SCHEMA)
    num_partitions = (
        StoragePath(spark, f"{data_dir}/bias_verdicts.parquet").size()
        // _VERDICT_BYTES_PER_STATE_PARTITION
    )
    session = create_stateful_session(
        spark, max(num_partitions, spark.sparkContext.defaultParallelism)
    )
    verdicts = _replay_as_stream(
        session, f"{data_dir}/bias_verdicts", BIAS_VERDICTS_DDL, warehouse
    )
    keep_counts_current(verdicts, warehouse)
    return warehouse["verdict_summary"]
