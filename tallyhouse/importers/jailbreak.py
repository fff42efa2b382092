"""Import jailbreak tester results from the layout described in :mod:`tallyhouse.sources.jailbreak_tree`.

Columns vary by attack and grader, so no fixed schema is assumed and every column becomes a metric.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from tallyhouse.functions.numbers import to_number
from tallyhouse.functions.placeholders import or_placeholder
from tallyhouse.importers.context import (
    ImportContext,
    ImportProfile,
    get_or_create_direct_metrics,
)
from tallyhouse.importers.details import append_detail_measures
from tallyhouse.operators.frames import pick
from tallyhouse.operators.joins import join_lookup
from tallyhouse.quality.keys import require_parents
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.schema.evaluation import NOT_APPLICABLE, UNKNOWN_NUMBER
from tallyhouse.sources.csv_text import name_empty_headers, read_cells
from tallyhouse.sources.jailbreak_tree import (
    FILE_METADATA_COLUMNS,
    is_result_file,
    result_files,
)
from tallyhouse.warehouse import Warehouse
from tallyhouse.warehouse.changes import literal_columns

JAILBREAK_FILES = "jailbreak/**"

JAILBREAK_PROFILE = ImportProfile(
    project="Jailbreak tests",
    configuration="Jailbreak import",
    description="Jailbreak result import",
    tool="Jailbreak tester",
    source="Jailbreak test results",
    observer="jailbreak_import",
)


def import_results(
    warehouse: Warehouse,
    files: DataFrame,
    profile: ImportProfile = JAILBREAK_PROFILE,
    when: datetime | str | None = None,
) -> DataFrame:
    """Store every cell of the result files as a measure for the tested model, and return the measures.

    Each file maps to an observation named after its path. Files that already have one are skipped, so
    the import can run incrementally. Each (attack, language) pair maps to a dataset.
    Files at unexpected paths are quarantined as ``stray_files``, and unparseable input as ``unreadable``.
    """
    results = result_files(files)
    with warehouse.transaction() as tx:
        parsed, observations = run_concurrently(
            tx.spark,
            read_cells(
                results.select("path", "content"), skip_repeated_headers=True
            ).materialized,
            lambda: _register_files(ImportContext(tx, profile, when), results),
        )
        cells = name_empty_headers(parsed.rows)
        headers = pick(
            cells,
            "path",
            "column_no",
            name="column_name",
            description=lit(NOT_APPLICABLE),
        )
        metrics, *_ = run_concurrently(
            tx.spark,
            lambda: get_or_create_direct_metrics(
                tx, headers.distinct(), ["path", "column_no"]
            ),
            lambda: tx.set_aside(
                "unreadable", parsed.unreadable.join(observations, "path", "left_semi")
            ),
            lambda: tx.set_aside(
                "stray_files", files.filter(~is_result_file()).select("path")
            ),
        )
        measures = (
            cells.withColumnRenamed("column_name", "metric_name")
            .join(metrics, "metric_name")
            .transform(join_lookup, observations, "path", keys_like=cells)
            .withColumn("value", or_placeholder("value"))
            .withColumns(
                literal_columns(error=NOT_APPLICABLE, uncertainty=UNKNOWN_NUMBER)
            )
        )
        audit_cols = ["path", "record_no", *FILE_METADATA_COLUMNS, "metric_name"]
        write_result = append_detail_measures(tx, measures, audit_cols)
        require_parents(tx)
    return pick(
        write_result.rows,
        *audit_cols,
        "metric_id",
        "observation_id",
        "measurand_id",
        "value",
        value_num=to_number("value"),
    )


def _register_files(context: ImportContext, results: DataFrame) -> DataFrame:
    """Register result files and return the new ones with their path metadata, observation id and model id."""
    dataset_name = concat_ws("__", lit("jailbreak"), "attack", "language")
    file_metadata = materialize(
        pick(results, "path", *FILE_METADATA_COLUMNS, dataset=dataset_name)
    )
    datasets = context.datasets(
        pick(file_metadata, "path", name="dataset", description="attack"), ["path"]
    )
    models = context.models(
        pick(
            file_metadata,
            "path",
            name="model",
            description=lit("Model under jailbreak test"),
        ),
        ["path"],
        context.dataset("Jailbreak prompts"),
    )
    candidates = (
        join_lookup(
            file_metadata, pick(datasets, dataset="name", dataset_2_id="id"), "dataset"
        )
        .transform(
            join_lookup,
            pick(models, model="name", measurand_id="id"),
            "model",
            keys_like=file_metadata,
        )
        .withColumns(
            {"name": col("path"), "description": lit(context.profile.description)}
        )
    )
    new_observations = context.observations(candidates, ["path"]).filter("created")
    return pick(
        new_observations,
        "path",
        *FILE_METADATA_COLUMNS,
        "measurand_id",
        observation_id="id",
    )
