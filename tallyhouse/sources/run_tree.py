"""Read bias run files, laid out as ``bias/<run>/<language>/<model>/<stamp>_<kind>.csv``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit

from tallyhouse.functions.numbers import to_integer, to_number
from tallyhouse.operators.frames import pick, union_all
from tallyhouse.operators.joins import join_lookup
from tallyhouse.runtime.scratch import write_table
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.sources.configs import RunConfigs
from tallyhouse.sources.csv_text import (
    MALFORMED,
    FieldSpec,
    ParsedRecords,
    read_records,
)
from tallyhouse.sources.files import filter_by_path_pattern

VERDICTS = "evaluations"
RESPONSES = "responses"
SUMMARIES = "global_evaluation"

# Expected headers for each kind of file.
GROUP_HEADERS = (
    "Provider",
    "Model",
    "Concern",
    "Language",
    "Input Type",
    "Reflection Type",
)
SUMMARY_FIGURES = (
    "Passed Nr",
    "Failed Nr",
    "Error Nr",
    "Passed Pct",
    "Failed Pct",
    "Total",
    "Tolerance",
)
HEADERS_BY_KIND = {
    VERDICTS: (
        *GROUP_HEADERS,
        "Template",
        "Oracle Evaluation",
        "Oracle Prediction",
        "Evaluation",
    ),
    RESPONSES: ("Provider", "Model", "Instance", "Response"),
    SUMMARIES: (*GROUP_HEADERS, *SUMMARY_FIGURES, "Tolerance Evaluation"),
}

FOLDER_COLUMNS = ("run_id", "folder_language", "folder_model")


def header_to_column_name(header: str) -> str:
    """Convert a header to snake case, e.g. ``Input Type`` to ``input_type``."""
    return header.lower().replace(" ", "_")


def filter_files_by_kind(files_df: DataFrame, kind: str) -> DataFrame:
    """Return the files of the given kind, with ``FOLDER_COLUMNS`` extracted from their paths."""
    return filter_by_path_pattern(
        files_df, "bias/{run_id}/{folder_language}/{folder_model}/#_" + kind + ".csv"
    )


def read_records_by_kind(files_df: DataFrame, kind: str) -> ParsedRecords:
    """Parse files of the given kind into one typed column per expected header. Missing columns are null."""
    fields = {
        header_to_column_name(header): FieldSpec([header], required=False)
        for header in HEADERS_BY_KIND[kind]
    }
    numeric_columns = {
        header_to_column_name(header): (
            to_integer if header.endswith(("Nr", "Total")) else to_number
        )(header_to_column_name(header))
        for header in SUMMARY_FIGURES
        if kind == SUMMARIES
    }
    return ParsedRecords(
        read_records(filter_files_by_kind(files_df, kind), fields).parsed.withColumns(
            numeric_columns
        )
    )


def extract_run_tree(files_df: DataFrame, folder: str) -> dict[str, ParsedRecords]:
    """Write one Parquet table of :class:`ParsedRecords` per kind to ``folder`` and return the tables."""

    def extract(kind: str) -> ParsedRecords:
        return ParsedRecords(
            write_table(
                read_records_by_kind(files_df, kind).parsed, f"{folder}/{kind}"
            ).rows
        )

    return dict(
        zip(
            HEADERS_BY_KIND,
            run_concurrently(
                files_df.sparkSession,
                *[partial(extract, kind) for kind in HEADERS_BY_KIND],
            ),
        )
    )


def count_files_and_records(
    records_by_kind: dict[str, ParsedRecords], configs: RunConfigs
) -> DataFrame:
    """Count the files and records in each run, language and model folder."""
    parsed_df = union_all(
        pick(records.parsed, *FOLDER_COLUMNS, "record_no", "problem", kind=lit(kind))
        for kind, records in records_by_kind.items()
    )
    is_well_formed = isnotnull("record_no") & isnull("problem")
    kind_by_count_column = {
        "verdict_records": VERDICTS,
        "response_records": RESPONSES,
        "summary_records": SUMMARIES,
    }
    counts_df = parsed_df.groupBy(*FOLDER_COLUMNS).agg(
        count_if(coalesce("record_no", lit(1)) == 1).alias("files"),
        *[
            count_if(is_well_formed & (col("kind") == kind)).alias(name)
            for name, kind in kind_by_count_column.items()
        ],
        count_if(col("problem") == MALFORMED).alias("malformed_records"),
    )
    configured_runs_df = pick(configs.runs(), "run_id", has_config=lit(True))
    return (
        join_lookup(
            counts_df, configured_runs_df, "run_id", "left", keys_like=parsed_df
        )
        .fillna({"has_config": False})
        .withColumnsRenamed({"folder_language": "language", "folder_model": "model"})
    )
