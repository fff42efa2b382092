"""Tests for streaming jobs under restarts, crashes and late-arriving data. All responses are synthetic."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import Warehouse
from tallyhouse.schema.results import (
    BIAS_VERDICTS_DDL,
    LONG_RESULTS_DDL,
    RESULT_FILES_DDL,
)
from tallyhouse.streaming.files import RESPONSE_SCHEMA, ingest_responses
from tallyhouse.streaming.results import RESULT_SCHEMA, keep_results_current
from tallyhouse.streaming.runner import (
    process_available_batches,
    read_parquet_stream,
    replay_table,
)
from tallyhouse.streaming.verdicts import SUMMARY_SCHEMA, keep_counts_current
from tests.support.frames import frame, collect_sorted_rows


class CrashingWarehouse(Warehouse):
    """Warehouse that fails right after a commit, before Spark marks the micro-batch complete in its checkpoint."""

    @contextmanager
    def transaction(self):
        with super().transaction() as tx:
            yield tx
        raise OSError("power cut")


def run_with_crash(
    spark, tmp_path, job, schema, input_ddl, first_batch, second_batch
) -> Warehouse:
    """Process the first batch, crash after committing the second, then restart the job."""
    input_dir = str(tmp_path / "inbox")
    warehouse_dir = str(tmp_path / "warehouse")
    frame(spark, input_ddl, first_batch).write.parquet(input_dir)
    job(
        read_parquet_stream(spark, input_dir, input_ddl),
        Warehouse(spark, warehouse_dir, schema),
    )

    frame(spark, input_ddl, second_batch).write.mode("append").parquet(input_dir)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job(
            read_parquet_stream(spark, input_dir, input_ddl),
            CrashingWarehouse(spark, warehouse_dir, schema),
        )
    job(
        read_parquet_stream(spark, input_dir, input_ddl),
        Warehouse(spark, warehouse_dir, schema),
    )
    return Warehouse(spark, warehouse_dir, schema)


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    def make_file_row(timestamp: int, content: str) -> tuple:
        return (
            f"bias/r/en/m/{timestamp}_responses.csv",
            datetime(2025, 1, 9 - timestamp),
            content,
        )

    header = "Provider,Model,Instance,Response\n"
    first_batch = [
        make_file_row(1, header + "p,m,i,yes\np,m,i,yes"),
        ("notes.txt", datetime(2025, 1, 1), header + "p,m,i,x"),
    ]
    second_batch = [
        make_file_row(1, header + "p,m,i,again"),
        make_file_row(2, header + "p,m,i,late\n1,2,3,4,5"),
        make_file_row(3, "Model\nm"),
    ]
    warehouse = run_with_crash(
        spark,
        tmp_path,
        ingest_responses,
        RESPONSE_SCHEMA,
        RESULT_FILES_DDL,
        first_batch,
        second_batch * 2,
    )

    assert collect_sorted_rows(warehouse["response"], "response", "record_no") == [
        ("late", 1),
        ("yes", 1),
        ("yes", 2),
    ]
    assert collect_sorted_rows(warehouse.set_aside("unreadable"), "problem") == [
        ("malformed_record",),
        ("missing_column",),
    ]


def test_keeps_highest_row_number_per_key_regardless_of_arrival_order(spark, tmp_path):
    def make_result_row(row_no: int, metric: str | None, value: str | None) -> tuple:
        return row_no, "run", "model", "family", metric, value

    first_batch = [
        make_result_row(5, "a", "5"),
        make_result_row(6, "b", "6"),
        make_result_row(7, None, "7"),
    ]
    second_batch = [
        make_result_row(1, "a", "late"),
        make_result_row(8, "b", None),
        make_result_row(9, "c", " 9 "),
        make_result_row(10, None, "10"),
    ]
    warehouse = run_with_crash(
        spark,
        tmp_path,
        keep_results_current,
        RESULT_SCHEMA,
        LONG_RESULTS_DDL,
        first_batch,
        second_batch,
    )

    current_results = collect_sorted_rows(
        warehouse["current_result"], "metric_name", "row_no", "value_num"
    )
    assert current_results == [("a", 5, 5.0), ("b", 8, None), ("c", 9, 9.0)]
    assert collect_sorted_rows(warehouse["rejected_result"], "row_no") == [(7,), (10,)]


def test_each_verdict_is_counted_exactly_once(spark, tmp_path):
    def make_verdict_rows(model: str | None, *evaluations: str | None) -> list[dict]:
        return [
            {"run_id": "r", "model": model, "evaluation": evaluation}
            for evaluation in evaluations
        ]

    first_batch = make_verdict_rows(None, "Passed", "Error") + make_verdict_rows(
        "untouched", "Failed"
    )
    second_batch = make_verdict_rows(None, "Failed", None) + make_verdict_rows(
        "new", "Error"
    )
    warehouse = run_with_crash(
        spark,
        tmp_path,
        keep_counts_current,
        SUMMARY_SCHEMA,
        BIAS_VERDICTS_DDL,
        first_batch,
        second_batch,
    )

    assert collect_sorted_rows(
        warehouse["verdict_summary"].drop("run_id", "concern", "language")
    ) == [
        (None, 1, 1, 1, 1, 2, 0.5),
        ("new", 0, 0, 1, 0, 0, 0.0),
        ("untouched", 0, 1, 0, 0, 1, 0.0),
    ]


def test_table_is_replayed_once_in_multiple_micro_batches(
    spark, awkward_dir, warehouse, tmp_path
):
    batch_sizes = []
    for _ in range(2):
        stream_df = replay_table(
            spark,
            f"{awkward_dir}/bias_verdicts.parquet",
            BIAS_VERDICTS_DDL,
            4,
            f"{tmp_path}/inbox",
        )
        process_available_batches(
            stream_df,
            warehouse,
            "sizes",
            lambda _, batch_df: batch_sizes.append(batch_df.count()),
        )
    assert batch_sizes == [150] * 4
