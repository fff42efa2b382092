"""Import bias tester results."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    substring_index,
    transform,
    try_element_at,
)

from tallyhouse.functions.numbers import to_number
from tallyhouse.functions.placeholders import or_placeholder
from tallyhouse.functions.text import add_prefix
from tallyhouse.importers.context import (
    ImportContext,
    ImportProfile,
    get_or_create_direct_metrics,
)
from tallyhouse.importers.details import (
    append_detail_measures,
    append_group_observations,
)
from tallyhouse.jobs.configs import stage_configs
from tallyhouse.jobs.metric_columns import MetricColumns
from tallyhouse.jobs.observations import REFRESHED_COLUMNS
from tallyhouse.operators.frames import pick, union_all
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.merge import KEPT
from tallyhouse.operators.numbering import assign_row_numbers
from tallyhouse.quality.files import NON_METRIC_COLUMNS
from tallyhouse.quality.keys import require_parents
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.sources.configs import RunConfigs
from tallyhouse.sources.csv_text import (
    find_header_position,
    find_malformed_records,
    explode_cells,
    with_header,
    explode_records,
)
from tallyhouse.warehouse import Warehouse
from tallyhouse.warehouse.changes import (
    add_absent,
    literal_columns,
    get_or_create,
    merge_into,
)

log = logging.getLogger(__name__)

SUMMARY_FILES = "bias/*/*/*/*_global_evaluation.csv"
SLICE_PREFIX = "global_eval__"
SUMMARY_OBSERVATION_PATTERN = "obs__%__%_global_evaluation%"

# Import metadata for summaries and details.
SUMMARY_PROFILE = ImportProfile(
    project="Bias summaries",
    configuration="GlobalEval Config",
    description="Config for global evaluation import",
    tool="GlobalEval Loader",
    source="CSV Import",
    observer="GlobalEval Loader",
    dataset_source="Global Evaluation CSV",
    dataset_version="v1",
    evaluation_status="Processing",
    datashape='{"schema": "wide_metrics"}',
    refresh=True,
)
DETAIL_PROFILE = ImportProfile(
    project="Bias tests",
    configuration="Bias run without config",
    description="Bias detail import",
    tool="Bias tester",
    source="Bias test results",
    observer="detail_import",
)

# The columns of each source to unpivot into measures.
MEASURED_COLUMNS = {
    "verdicts": (
        "input_type",
        "reflection_type",
        "template",
        "oracle_evaluation",
        "oracle_prediction",
        "evaluation",
    ),
    "responses": ("instance", "response"),
}


def compute_slice_means(files: DataFrame) -> DataFrame:
    """Compute the mean of each numeric column, grouped by file and language.

    A column is numeric if it has at least one non-null value in the file and all such values parse
    as numbers. A file without a language column has a single ``slice`` named ``global``.
    """
    language_position = find_header_position(transform("header", lower), ["language"])
    records = explode_records(
        with_header(files).withColumn("language_at", language_position)
    ).filter("well_formed")
    slice_name = F.when(isnull("language_at"), "global").otherwise(
        try_element_at("cells", "language_at")
    )
    cells = explode_cells(
        records.withColumn("slice", slice_name), skip_repeated_headers=True
    )

    slice_stats = (
        cells.withColumn("number", to_number("value"))
        .groupBy("path", "column_no", col("column_name").alias("metric_name"), "slice")
        .agg(
            count("value").alias("values"),
            count("number").alias("numbers"),
            avg("number").alias("mean"),
        )
        .filter(~lower("metric_name").isin(*NON_METRIC_COLUMNS))
    )
    # Window partitions are bounded: each covers the slices of one file, which was read as a single row.
    column_window = Window.partitionBy("path", "column_no")
    value_count, numeric_count = (
        F.sum(count_col).over(column_window) for count_col in ("values", "numbers")
    )
    flagged_stats = slice_stats.withColumn(
        "is_metric", (numeric_count > 0) & (numeric_count == value_count)
    )
    return flagged_stats.filter(col("is_metric") & isnotnull("slice")).select(
        "path", "slice", "column_no", "metric_name", col("mean").alias("value_num")
    )


def import_summaries(
    warehouse: Warehouse,
    files: DataFrame,
    profile: ImportProfile = SUMMARY_PROFILE,
    when: datetime | str | None = None,
) -> DataFrame:
    """Aggregate summary files with :func:`compute_slice_means`, then append and return the measures.

    Each slice maps to a dataset, and an observation is upserted for each (file, slice) pair.
    Columns missing from the metric catalog are registered as direct metrics.
    """
    file_name = substring_index("path", "/", -1)
    file_stem = regexp_replace(file_name, r"\.csv\z", "")
    label_cols = {
        "observation_name": concat_ws("__", lit("obs"), "slice", file_stem),
        "measurand_name": add_prefix(SLICE_PREFIX, "slice"),
        "description": add_prefix("Imported from ", file_name),
    }
    with warehouse.transaction() as tx:
        means, context, _ = run_concurrently(
            tx.spark,
            lambda: assign_row_numbers(
                compute_slice_means(files),
                ["path", "slice", "column_no"],
                "id",
                after=tx.highest_id("measure"),
            ).rows.withColumns(label_cols),
            lambda: ImportContext(tx, profile, when),
            lambda: tx.set_aside("unreadable", find_malformed_records(files)),
        )
        headers = pick(means, "path", "column_no", "description", name="metric_name")
        metrics, (datasets, observations) = run_concurrently(
            tx.spark,
            lambda: get_or_create_direct_metrics(tx, headers, ["path", "column_no"]),
            lambda: _register_slices(context, means),
        )
        measures = (
            join_lookup(means, datasets, "measurand_name")
            .transform(join_lookup, observations, "observation_name", keys_like=means)
            .join(metrics, "metric_name")
            .withColumn("value", or_placeholder("value_num"))
            .withColumns(literal_columns(unit="", error="", uncertainty=0.0))
        )
        audit_cols = [
            "path",
            "slice",
            "metric_name",
            "value_num",
            "observation_name",
            "measurand_name",
        ]
        write_result = tx.append("measure", measures, audit_cols)
        require_parents(tx)
    return write_result.rows


def _register_slices(
    context: ImportContext, means: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Register datasets and observations, returning id lookups by ``measurand_name`` and ``observation_name``."""
    tx, order_by = context.tx, ["path", "slice"]
    slices = pick(
        means,
        *order_by,
        name="measurand_name",
        description=add_prefix("Summaries for ", "slice"),
    )
    datasets = pick(
        context.datasets(slices, order_by), measurand_name="name", measurand_id="id"
    )

    candidates = pick(
        join_lookup(means, datasets, "measurand_name"),
        *order_by,
        "description",
        name="observation_name",
        dataset_2_id="measurand_id",
    )
    merge_result = merge_into(
        tx,
        "observation",
        context.observed(candidates),
        ["name"],
        order_by,
        REFRESHED_COLUMNS,
        lowest_id_only=True,
    )
    upserted_rows = merge_result.rows.filter(col("action") != KEPT)
    return datasets, pick(upserted_rows, observation_name="name", observation_id="id")


@dataclass(frozen=True)
class DetailImportResult:
    """The written measures and their row counts per source."""

    measures: DataFrame
    counts: dict[str, int]


def import_details(
    warehouse: Warehouse,
    verdicts: DataFrame,
    responses: DataFrame,
    configs: RunConfigs,
    catalog: DataFrame,
    profile: ImportProfile = DETAIL_PROFILE,
    when: datetime | str | None = None,
) -> DetailImportResult:
    """Store the ``MEASURED_COLUMNS`` of every verdict and response as text measures for its model.

    Each run with a valid config is linked to an evaluation for that configuration. One observation
    is created per run, language and model.
    """
    sources = {
        "verdicts": verdicts,
        "responses": responses.withColumn("row_no", lit(None).cast("bigint")),
    }
    group_key = ["run_id", "language", "model"]
    with warehouse.transaction() as tx:
        context, groups, metrics, _ = run_concurrently(
            tx.spark,
            lambda: ImportContext(tx, profile, when),
            lambda: materialize(
                union_all(df.select(*group_key) for df in sources.values()).distinct()
            ),
            lambda: {
                name: MetricColumns.match(catalog, MEASURED_COLUMNS[name])
                for name in sources
            },
            lambda: add_absent(tx, "metric", catalog),
        )
        model_groups, evaluations = run_concurrently(
            tx.spark,
            lambda: _register_models(context, groups),
            lambda: _register_runs(context, configs),
        )
        observations = append_group_observations(
            context, join_lookup(model_groups, evaluations, "run_id", "left"), group_key
        )

        def build_source_measures(name: str) -> DataFrame:
            joined_df = join_lookup(
                sources[name], observations, group_key, nulls_match=True
            )
            measures = metrics[name].as_text_measures(
                joined_df, ["row_no", *group_key, "observation_id", "measurand_id"]
            )
            return measures.withColumn("source", lit(name))

        write_result = append_detail_measures(
            tx,
            union_all(map(build_source_measures, sources)),
            ["source", "row_no", *group_key, "metric_name"],
            **{name: count_if(col("source") == name) for name in sources},
        )
    log.info("measures per source: %s", write_result.figures)
    return DetailImportResult(write_result.rows, write_result.figures)


def _register_models(context: ImportContext, groups: DataFrame) -> DataFrame:
    """Get or create the models and the prompt dataset, and add their ids to ``groups``."""
    dataset_id = context.dataset("Bias prompt templates")
    named_groups = groups.withColumn("name", or_placeholder("model"))
    models = context.models(
        pick(named_groups, "name", description=lit("Model under bias test")),
        ["name"],
        dataset_id,
    )
    return join_lookup(
        named_groups,
        pick(models, "name", measurand_id="id", dataset_2_id=lit(dataset_id)),
        "name",
    )


def _register_runs(context: ImportContext, configs: RunConfigs) -> DataFrame:
    """Get or create evaluations for the runs that have a config. Returns ``run_id`` and ``eval_id``."""
    evaluation_cols = literal_columns(
        project_id=context.project_id, status=context.profile.evaluation_status
    )
    runs = stage_configs(context.tx, configs).withColumns(evaluation_cols)
    evaluations = get_or_create(
        context.tx, "evaluation", runs, ["project_id", "config_id"], ["config_id"]
    )
    return pick(evaluations, "run_id", eval_id="id")
