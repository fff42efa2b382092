"""Import a directory tree of bias runs into an existing warehouse, one measure per cell."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    arrays_zip,
    col,
    concat_ws,
    lit,
    posexplode,
    size,
    transform,
    try_element_at,
)

from tallyhouse.functions.placeholders import or_placeholder
from tallyhouse.importers.bias import DETAIL_PROFILE
from tallyhouse.importers.context import (
    ImportContext,
    ImportProfile,
    get_or_create_direct_metrics,
)
from tallyhouse.jobs.configs import stage_configs
from tallyhouse.operators.frames import pick
from tallyhouse.operators.joins import HotKeys, join_lookup
from tallyhouse.operators.numbering import assign_row_numbers
from tallyhouse.quality.keys import require_parents
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.schema.evaluation import NOT_APPLICABLE, UNKNOWN_NUMBER
from tallyhouse.sources.configs import CONFIG_PATH_PATTERN, RunConfigs
from tallyhouse.sources.csv_text import (
    find_malformed_records,
    with_header,
    explode_records,
)
from tallyhouse.sources.files import filter_by_path_pattern
from tallyhouse.sources.run_tree import HEADERS_BY_KIND, filter_files_by_kind
from tallyhouse.warehouse import Warehouse
from tallyhouse.warehouse.changes import literal_columns, get_or_create

RUN_TREE_FILES = "bias/**"

# These columns identify what was tested, so they are not imported as measures.
_DIMENSION_COLUMNS = ["Provider", "Model", "Concern", "Language"]
_RECORD_KEY = ["path", "record_no"]


def import_run_tree(
    warehouse: Warehouse,
    files: DataFrame,
    profile: ImportProfile = DETAIL_PROFILE,
    when: datetime | str | None = None,
) -> DataFrame:
    """Append and return a measure for each metric cell in the verdict, response and summary files.

    Each record becomes an observation of the model in its folder name. Each run becomes an evaluation
    whose configuration holds the run's parameters. New metrics (headers) and models are registered.
    Bad input is quarantined in ``unreadable`` (files and records) and ``invalid_configs``.

    Ids are assigned in file, record and column order. They are computed on a narrow projection, so
    large text values are shuffled only once, when joined to their ids.
    """
    result_files = filter_files_by_kind(files, "{kind}").filter(
        col("kind").isin(*HEADERS_BY_KIND)
    )
    metric_names = array_except("header", lit(["", *_DIMENSION_COLUMNS]))
    values = transform(
        metric_names,
        lambda name: try_element_at(
            "cells", array_position("header", name).cast("int")
        ),
    )
    parsed = explode_records(with_header(result_files)).filter(
        col("well_formed") & (size(metric_names) > 0)
    )

    with warehouse.transaction() as tx:
        records, context, _ = run_concurrently(
            tx.spark,
            lambda: materialize(
                pick(
                    parsed,
                    *_RECORD_KEY,
                    "run_id",
                    name="folder_model",
                    headers=metric_names,
                    cells=values,
                )
            ),
            lambda: ImportContext(
                tx, profile, when, without=("configuration", "evaluation")
            ),
            lambda: tx.set_aside("unreadable", find_malformed_records(result_files)),
        )
        cell_positions = records.select(
            *_RECORD_KEY, posexplode("headers").alias("place", "name")
        )
        order_by = [*_RECORD_KEY, "place"]
        headers = pick(
            cell_positions.drop("record_no").distinct(),
            "*",
            description=lit(NOT_APPLICABLE),
        )
        observations, metrics, numbered = run_concurrently(
            tx.spark,
            lambda: _register_records(context, records.drop("headers", "cells"), files),
            lambda: get_or_create_direct_metrics(tx, headers, ["path", "place"]),
            lambda: assign_row_numbers(
                cell_positions.drop("name"),
                order_by,
                "first_id",
                after=tx.highest_id("measure"),
            ).rows,
        )
        measures = (
            records.join(
                numbered.filter("place = 0")
                .drop("place")
                .join(observations, _RECORD_KEY),
                _RECORD_KEY,
            )
            .select(
                "*", posexplode(arrays_zip("headers", "cells")).alias("place", "cell")
            )
            .withColumns(
                {
                    "metric_name": col("cell.headers"),
                    "value": or_placeholder("cell.cells"),
                }
            )
            .withColumn("id", col("first_id") + col("place"))
            .withColumns(
                literal_columns(
                    unit=NOT_APPLICABLE,
                    error=NOT_APPLICABLE,
                    uncertainty=UNKNOWN_NUMBER,
                )
            )
            .join(metrics, "metric_name")
        )
        write_result = tx.append(
            "measure", measures, [*_RECORD_KEY, "metric_name", "eval_id"]
        )
        require_parents(tx)
    return write_result.rows


def _register_records(
    context: ImportContext, records: DataFrame, files: DataFrame
) -> DataFrame:
    """Append an observation for each record and return the observation, evaluation and model ids."""
    tx = context.tx
    numbered, (models, dataset_id), evaluations = run_concurrently(
        tx.spark,
        lambda: assign_row_numbers(
            records, _RECORD_KEY, "id", after=tx.highest_id("observation")
        ).rows,
        lambda: context.models_of_any_project(
            records.select("path", "name"), ["path"], "Bias prompt templates"
        ),
        lambda: _register_runs(
            context, records.groupBy("run_id").agg(F.min("path").alias("path")), files
        ),
    )
    hot_keys = HotKeys(numbered, "name", "run_id")
    observations = (
        join_lookup(numbered, models, "name", keys_like=hot_keys)
        .transform(join_lookup, evaluations, "run_id", keys_like=hot_keys)
        .withColumn("name", concat_ws("#", *_RECORD_KEY))
        .withColumns(
            literal_columns(
                description=context.profile.description, dataset_2_id=dataset_id
            )
        )
    )
    write_result = tx.append(
        "observation", context.observed(observations), [*_RECORD_KEY, "measurand_id"]
    )
    return pick(
        write_result.rows, *_RECORD_KEY, "eval_id", "measurand_id", observation_id="id"
    )


def _register_runs(
    context: ImportContext, runs: DataFrame, files: DataFrame
) -> DataFrame:
    """Append an evaluation for each run. Runs without a config file get a configuration with no parameters."""
    tx = context.tx
    runs = assign_row_numbers(
        runs, ["path"], "id", after=tx.highest_id("evaluation")
    ).rows
    config_files = filter_by_path_pattern(files, CONFIG_PATH_PATTERN).join(
        runs.select("run_id"), "run_id", "left_semi"
    )
    stage_configs(tx, RunConfigs(materialize(config_files)))

    candidates = pick(
        runs, name="run_id", description=lit(context.profile.configuration)
    )
    configurations = pick(
        get_or_create(tx, "configuration", candidates, ["name"], ["name"]),
        run_id="name",
        config_id="id",
    )
    constant_columns = literal_columns(
        project_id=context.project_id, status=context.profile.evaluation_status
    )
    tx.append(
        "evaluation", runs.join(configurations, "run_id").withColumns(constant_columns)
    )
    return pick(runs, "run_id", eval_id="id")
