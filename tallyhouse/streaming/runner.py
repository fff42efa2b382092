"""Helpers for starting streaming queries and processing all available data."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime.scratch import scratch_scope
from tallyhouse.runtime.storage import StoragePath, input_bytes
from tallyhouse.warehouse import Transaction, Warehouse

BATCH_BYTES = 8 << 30

# Store state on executor disks instead of the heap, and checkpoint only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.boundedMemoryUsage": "true",
}


def create_stateful_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Create a session for stateful streaming with the RocksDB state store.

    ``num_partitions`` is fixed by a job's first run, so size it for the expected state growth.
    Every batch commits every state partition, so a count tuned for large joins is far too high.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    for key, value in _ROCKSDB_STATE_SETTINGS.items():
        session.conf.set(f"spark.sql.streaming.stateStore.{key}", value)
    return session


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` in batches of up to ``batch_bytes``, but at least one file."""
    return (
        spark.readStream.schema(schema_ddl)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source_dir)
    )


def replay_table(
    spark: SparkSession, path: str, schema_ddl: str, num_batches: int, staging_dir: str
) -> DataFrame:
    """Replay a table as a stream for a backfill, in ``num_batches`` batches or more if they would be too large.

    Batches consist of whole files, so a table with too few files is first split into smaller ones
    in ``staging_dir``. A restarted backfill reuses that copy and resumes.
    """
    df = spark.read.schema(schema_ddl).parquet(path)
    if len(df.inputFiles()) < max(num_batches, 2):
        if not StoragePath(spark, f"{staging_dir}/_SUCCESS").exists():
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_batches)
            ).parquet(staging_dir)
        path = staging_dir
        df = spark.read.schema(schema_ddl).parquet(staging_dir)
    return read_parquet_stream(
        spark, path, schema_ddl, min(input_bytes(df) // num_batches + 1, BATCH_BYTES)
    )


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
) -> None:
    """Process each available micro-batch of ``stream`` in its own transaction, then return.

    The checkpoint is stored in the warehouse directory so that it always stays with the data.
    Scratch tables are cleaned up after each batch commits.
    """

    def commit_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(warehouse.spark), warehouse.transaction() as tx:
            apply_batch(tx, batch)

    (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{warehouse.folder}/streams/{job_name}")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
