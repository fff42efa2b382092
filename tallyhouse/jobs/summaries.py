"""Write and read summary files for bias runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, shiftrightunsigned, xxhash64

from tallyhouse.analysis.verdicts import evaluate_against_tolerance
from tallyhouse.operators.frames import pick
from tallyhouse.runtime.scratch import materialize, write_report
from tallyhouse.runtime.session import task_count
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.sources.configs import RunConfigs
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.files import read_folder
from tallyhouse.sources.run_tree import (
    GROUP_HEADERS,
    HEADERS_BY_KIND,
    SUMMARIES,
    VERDICTS,
    header_to_column_name,
    read_records_by_kind,
)


def write_summaries(files: DataFrame, folder: str) -> DataFrame:
    """Summarize the verdict files of a run tree, evaluating each test group against its run's tolerance.

    Writes CSV files with the standard summary headers to ``<folder>/summaries/run=../lang=../llm=..``,
    and error reports to ``unreadable``, ``invalid_configs`` and ``config_misfits``.
    Returns the summaries.
    """
    spark = files.sparkSession
    configs = RunConfigs(files)
    records = read_records_by_kind(files, VERDICTS).materialized()
    columns = {
        header: header_to_column_name(header) for header in HEADERS_BY_KIND[SUMMARIES]
    }
    summaries, *_ = run_concurrently(
        spark,
        lambda: materialize(
            evaluate_against_tolerance(records.rows, configs).select(
                "run_id", *columns.values()
            )
        ),
        lambda: write_report(records.unreadable, f"{folder}/unreadable"),
        lambda: write_report(configs.invalid(), f"{folder}/invalid_configs"),
        lambda: write_report(configs.misfits(), f"{folder}/config_misfits"),
    )

    # The number of partition directories dominates the write cost, so range-partition them across tasks.
    # A large output partition spans several tasks.
    partition_cols = {"run": "run_id", "lang": "language", "llm": "model"}
    output_df = pick(summaries, **columns, **partition_cols).repartitionByRange(
        task_count(spark), *partition_cols, *GROUP_HEADERS
    )
    write_csv(output_df, f"{folder}/summaries", list(partition_cols))
    return summaries


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files written by :func:`write_summaries` and assign them run-tree paths for the summary import."""
    files = read_folder(
        spark, folder, "summaries/run={run}/lang={lang}/llm={llm}/*.csv"
    )
    file_hash = shiftrightunsigned(xxhash64("run", "lang", "llm", "content"), 1)
    path = format_string(
        f"bias/%s/%s/%s/%d_{SUMMARIES}.csv", "run", "lang", "llm", file_hash
    )
    return pick(files, path=path, arrived_at="arrived_at", content="content")
