"""Import the language exam leaderboard into a dedicated warehouse."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from tallyhouse.errors import LoadError
from tallyhouse.functions.placeholders import or_placeholder, parse_stored_score
from tallyhouse.functions.text import strip
from tallyhouse.functions.times import timestamp_or_now
from tallyhouse.jobs.metric_columns import MetricColumns
from tallyhouse.operators.frames import pick
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.numbering import assign_row_numbers, repartition_by_block
from tallyhouse.reports.measures import measures, get_metric_names
from tallyhouse.runtime.literals import create_literal_df
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.schema.evaluation import NOT_AVAILABLE
from tallyhouse.schema.results import EXAM_SCORES
from tallyhouse.warehouse import Tables, Warehouse
from tallyhouse.warehouse.changes import literal_columns

log = logging.getLogger(__name__)

# The warehouse starts empty, so all ids are known in advance. Model ids start after the exam element's id.
_PROJECT = _CONFIGURATION = _DATASHAPE = _DATASET = 1
_EXAM_ID = 2


@dataclass(frozen=True)
class LeaderboardImportResult:
    """The number of rows appended to each table and the number of rejected leaderboard rows."""

    row_counts: dict[str, int]
    rejected: int


def import_exam_results(
    warehouse: Warehouse,
    leaderboard: DataFrame,
    catalog: DataFrame,
    exam: str = "Language exam",
    when: datetime | str | None = None,
) -> LeaderboardImportResult:
    """Load a leaderboard and a metric catalog into an empty warehouse, renumbering metric ids from 1.

    The i-th row with a model name produces a model, plus a tool, evaluation and observation with id i.
    Each observation uses the scores of the first row whose stripped model name matches its tool name,
    falling back to its own row.
    """
    with warehouse.transaction() as tx:
        if any(tx.has_table(name) and not tx[name].isEmpty() for name in tx.schema):
            raise LoadError(f"{warehouse.folder} is not empty")
        attempts, metrics, rejected_count = run_concurrently(
            tx.spark,
            lambda: assign_row_numbers(
                leaderboard.filter(isnotnull("llm")), ["row_no"], "id"
            ).rows,
            lambda: assign_row_numbers(catalog, ["id"], "id").rows,
            lambda: tx.set_aside("unnamed_models", leaderboard.filter(isnull("llm"))),
        )
        table_dfs = [
            ("metric", metrics),
            *_build_exam_rows(tx, exam).items(),
            *_build_attempt_rows(attempts, exam, when).items(),
        ]
        metric_cols, *_ = run_concurrently(
            tx.spark,
            lambda: MetricColumns.match(metrics, EXAM_SCORES),
            *[partial(tx.append, name, df) for name, df in table_dfs],
        )
        tx.append("measure", _build_score_measures(attempts, metric_cols))
    row_counts = {name: tx.appended_count(name) for name in tx.schema}
    log.info("rows per table: %s", row_counts)
    return LeaderboardImportResult(row_counts, rejected_count)


def _build_exam_rows(tables: Tables, exam: str) -> dict[str, DataFrame]:
    """Build the exam's metadata rows, keyed by table name."""
    labels = {"name": exam, "description": exam}
    dataset_values = {
        "source": exam,
        "version": NOT_AVAILABLE,
        "licensing": "Proprietary",
        "dataset_type": "Test",
    }
    rows_by_table = {
        "project": [{"id": _PROJECT, "name": exam, "status": "Ready"}],
        "configuration": [{"id": _CONFIGURATION, **labels}],
        "datashape": [{"id": _DATASHAPE, "accepted_target_values": NOT_AVAILABLE}],
        "dataset": [{"id": _DATASET, "datashape_id": _DATASHAPE, **dataset_values}],
        "element": [
            {"id": _DATASET, "type_spec": "dataset", "project_id": _PROJECT, **labels},
            {"id": _EXAM_ID, "type_spec": "exam", "project_id": _PROJECT, **labels},
        ],
    }
    return {
        name: create_literal_df(tables.spark, rows, tables.schema[name].ddl)
        for name, rows in rows_by_table.items()
    }


def _build_attempt_rows(
    attempts: DataFrame, exam: str, when: datetime | str | None
) -> dict[str, DataFrame]:
    """Build the rows for each exam attempt, keyed by table name."""
    model_id = col("id") + _EXAM_ID
    size = or_placeholder("size")
    element_cols = literal_columns(type_spec="model", project_id=_PROJECT)
    provenance_cols = {"source": "llm", "licensing": "closed_open"}
    observation_cols = literal_columns(
        description=exam,
        observer="system",
        dataset_2_id=_DATASET,
        when_observed=timestamp_or_now(when),
    )
    return {
        "element": pick(
            attempts,
            id=model_id,
            name="llm",
            description=or_placeholder("family"),
            **element_cols,
        ),
        "model": pick(
            attempts,
            id=model_id,
            pid="llm",
            data=size,
            dataset_id=lit(_DATASET),
            **provenance_cols,
        ),
        "tool": pick(
            attempts, "id", name="llm", version=lit(NOT_AVAILABLE), **provenance_cols
        ),
        "evaluation": pick(
            attempts,
            "id",
            **literal_columns(
                status="Done", config_id=_CONFIGURATION, project_id=_PROJECT
            ),
        ),
        "observation": pick(
            attempts, "id", name="llm", eval_id="id", tool_id="id", **observation_cols
        ),
    }


def _build_score_measures(attempts: DataFrame, metric_cols: MetricColumns) -> DataFrame:
    first_id_by_name = attempts.groupBy(strip("llm").alias("llm")).agg(
        F.min("id").alias("named_row")
    )
    id_mapping = join_lookup(
        attempts.select("id", "llm"), first_id_by_name, "llm", "left"
    )
    scores = join_lookup(
        pick(id_mapping, observation_id="id", id=coalesce("named_row", "id")),
        attempts,
        "id",
    )
    return metric_cols.as_text_measures(
        repartition_by_block(scores, "observation_id"), ["observation_id"]
    ).withColumns(
        {
            "id": metric_cols.measure_id(col("observation_id")),
            "measurand_id": lit(_EXAM_ID),
        }
    )


def read_stored_scores(tables: Tables) -> DataFrame:
    """Return the scores of an imported leaderboard, joined with their tool and metric."""
    tools = pick(tables["tool"], "licensing", tool_id="id", tool_name="name")
    observations = pick(tables["observation"], "tool_id", observation_id="id").join(
        tools, "tool_id"
    )
    metrics = get_metric_names(tables, "metric_name")
    scores = (
        measures(tables).join(metrics, "metric_id").join(observations, "observation_id")
    )
    output_cols = (
        "observation_id",
        "metric_id",
        "measure_id",
        "tool_name",
        "licensing",
        "metric_name",
        "unit",
    )
    return pick(scores, *output_cols, value_num=parse_stored_score("value"))
