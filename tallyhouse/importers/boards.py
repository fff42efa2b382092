"""Import incoming leaderboard files into an existing warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, nullif

from tallyhouse.functions.placeholders import or_placeholder
from tallyhouse.functions.text import add_prefix, strip
from tallyhouse.importers.context import ImportContext, ImportProfile
from tallyhouse.operators.frames import pick
from tallyhouse.operators.joins import HotKeys, broadcast_if_small, join_lookup
from tallyhouse.operators.numbering import assign_row_numbers
from tallyhouse.quality.keys import require_parents
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.schema.evaluation import NOT_AVAILABLE, UNKNOWN_NUMBER
from tallyhouse.sources.csv_text import FieldSpec, read_cells, with_header
from tallyhouse.warehouse import Warehouse
from tallyhouse.warehouse.changes import literal_columns, get_or_create

BOARD_FILES = "board/*.csv"

BOARD_PROFILE = ImportProfile(
    project="Language exams",
    configuration="Leaderboard import",
    description="Leaderboard file import",
    tool="Leaderboard",
    source="Leaderboard files",
    observer="board_import",
)

_RECORD_KEY = ["path", "record_no"]


def import_boards(
    warehouse: Warehouse,
    files: DataFrame,
    profile: ImportProfile = BOARD_PROFILE,
    when: datetime | str | None = None,
) -> DataFrame:
    """Append and return a measure for each record and each column that matches a catalog metric.

    Each record is an exam attempt with its own evaluation and observation. The model in its ``LLM``
    column is both the tool and the measurand, and is registered if new. Unparseable files and records
    are quarantined as ``unreadable``, records without a model name as ``unnamed_models``, and metrics
    that appear in no file as ``skipped_metrics``.
    """
    with warehouse.transaction() as tx:
        read_result = read_cells(
            files,
            {"name": FieldSpec(["LLM"], required=False)},
            skip_repeated_headers=True,
        )
        parsed, context, max_measure_id = run_concurrently(
            tx.spark,
            read_result.materialized,
            lambda: ImportContext(tx, profile, when, without=("tool", "evaluation")),
            lambda: tx.highest_id("measure"),
        )
        records = pick(
            parsed.rows.filter("column_no = 1"),
            *_RECORD_KEY,
            name=nullif(strip("name"), lit("")),
        )
        headers = with_header(files).select(explode("header").alias("name")).distinct()
        unmatched_metrics = tx["metric"].join(headers, "name", "left_anti")
        attempts, *_ = run_concurrently(
            tx.spark,
            lambda: _register_exam_attempts(context, records.filter(isnotnull("name"))),
            lambda: tx.set_aside("unreadable", parsed.unreadable),
            lambda: tx.set_aside(
                "unnamed_models", records.filter(isnull("name")).drop("name")
            ),
            lambda: tx.set_aside(
                "skipped_metrics", unmatched_metrics.select("id", "name")
            ),
        )

        metrics = pick(
            tx["metric"],
            metric_id="id",
            column_name="name",
            unit=or_placeholder("description"),
        )
        scores = (
            pick(
                parsed.rows, *_RECORD_KEY, "column_name", value=or_placeholder("value")
            )
            .join(broadcast_if_small(metrics), "column_name")
            .join(attempts, _RECORD_KEY)
        )
        scores_with_ids = assign_row_numbers(
            scores, [*_RECORD_KEY, "metric_id"], "id", after=max_measure_id
        ).rows
        measures = scores_with_ids.withColumns(
            literal_columns(error=NOT_AVAILABLE, uncertainty=UNKNOWN_NUMBER)
        )
        write_result = tx.append(
            "measure", measures, [*_RECORD_KEY, "model_name", "eval_id", "tool_id"]
        )
        require_parents(tx)
    return write_result.rows


def _register_exam_attempts(context: ImportContext, records: DataFrame) -> DataFrame:
    """Register the tool, model, evaluation and observation for each record, and return their ids."""
    tx = context.tx
    tool_cols = literal_columns(
        source=context.profile.source, version=NOT_AVAILABLE, licensing=NOT_AVAILABLE
    )
    numbered_records, tools, (models, dataset_id), max_eval_id, max_observation_id = (
        run_concurrently(
            tx.spark,
            lambda: assign_row_numbers(records, _RECORD_KEY).rows,
            lambda: get_or_create(
                tx, "tool", records.withColumns(tool_cols), ["name"], _RECORD_KEY
            ),
            lambda: context.models_of_any_project(
                records, _RECORD_KEY, "Language exam"
            ),
            lambda: tx.highest_id("evaluation"),
            lambda: tx.highest_id("observation"),
        )
    )
    eval_id = col("position") + max_eval_id
    hot_keys = HotKeys(numbered_records, "name")
    status = context.profile.evaluation_status
    evaluation_cols = literal_columns(
        status=status, config_id=context.config_id, project_id=context.project_id
    )
    observations = (
        join_lookup(
            numbered_records,
            pick(tools, "name", tool_id="id"),
            "name",
            keys_like=hot_keys,
        )
        .transform(join_lookup, models, "name", keys_like=hot_keys)
        .withColumns({"id": col("position") + max_observation_id, "eval_id": eval_id})
        .withColumns(
            {
                "description": add_prefix("Imported from ", "path"),
                "dataset_2_id": lit(dataset_id),
            }
        )
    )
    write_result, _ = run_concurrently(
        tx.spark,
        lambda: tx.append(
            "observation",
            context.observed(observations),
            [*_RECORD_KEY, "measurand_id"],
        ),
        lambda: tx.append(
            "evaluation", pick(numbered_records, id=eval_id, **evaluation_cols)
        ),
    )
    return pick(
        write_result.rows,
        *_RECORD_KEY,
        "eval_id",
        "tool_id",
        "measurand_id",
        observation_id="id",
        model_name="name",
    )
