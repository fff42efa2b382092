"""Long-format reports: one row per measure, with foreign keys resolved to names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from tallyhouse.errors import SpecError
from tallyhouse.functions.numbers import to_number
from tallyhouse.functions.text import like_ignoring_ascii_case, remove
from tallyhouse.operators.frames import pick, with_column_evaluated_once
from tallyhouse.operators.joins import HotKeys, broadcast_if_small, join_lookup
from tallyhouse.operators.numbering import top_n_rows, assign_row_numbers
from tallyhouse.runtime.scratch import materialize
from tallyhouse.warehouse import Tables

REPORT_ORDER = ("observation", "metric", "measure_id")

_KEY_COLUMNS = ("measure_id", "observation_id", "measurand_id", "metric_id")
_NAME_COLUMNS = ("observation", "measurand", "metric")
_TEXT_COLUMNS = ("value", "unit")


def measures(tables: Tables) -> DataFrame:
    """Return the measure table with ``id`` renamed to ``measure_id``."""
    return tables["measure"].withColumnRenamed("id", "measure_id")


def get_numeric_measures(tables: Tables) -> DataFrame:
    """Return the measures that have a numeric value, parsed into ``value_num``."""
    return with_column_evaluated_once(
        measures(tables), "value_num", to_number("value")
    ).filter(isnotnull("value_num"))


def names(tables: Tables, table: str, id_alias: str, name_alias: str) -> DataFrame:
    """Select a table's ``id`` and ``name``, aliased for a join."""
    return pick(tables[table], **{id_alias: "id", name_alias: "name"})


def get_metric_names(tables: Tables, name_alias: str) -> DataFrame:
    """Return the ``metric_id``-to-name lookup, broadcast if small to avoid shuffling the measures."""
    return broadcast_if_small(names(tables, "metric", "metric_id", name_alias))


def get_named_measures(
    tables: Tables, observation_names: Sequence[str] | None = None
) -> DataFrame:
    """Return measures with their observation, measurand and metric names, dropping orphaned rows.

    If ``observation_names`` is given, only measures of those observations are included.
    """
    enriched = _join_names(
        tables,
        measures(tables).select(*_KEY_COLUMNS, *_TEXT_COLUMNS),
        observation_names,
    )
    return enriched.select("measure_id", *_NAME_COLUMNS, *_TEXT_COLUMNS)


def _join_names(
    tables: Tables,
    measures_df: DataFrame,
    observation_names: Sequence[str] | None = None,
) -> DataFrame:
    observations = names(tables, "observation", "observation_id", "observation")
    if observation_names is None:
        hot_key_source = HotKeys(measures_df, "observation_id", "measurand_id")
        with_observations = join_lookup(
            measures_df, observations, "observation_id", keys_like=hot_key_source
        )
    else:
        # Materialize for accurate size statistics, so a small lookup is broadcast without shuffling the measures.
        observations = materialize(
            observations.filter(col("observation").isin(*observation_names))
        )
        with_observations = hot_key_source = materialize(
            join_lookup(measures_df, observations, "observation_id")
        )
    measurands = names(tables, "element", "measurand_id", "measurand")
    with_measurands = join_lookup(
        with_observations, measurands, "measurand_id", keys_like=hot_key_source
    )
    return with_measurands.join(get_metric_names(tables, "metric"), "metric_id")


def build_full_report(tables: Tables) -> DataFrame:
    """Return all rows of :func:`get_named_measures`, with a ``line_no`` assigned in ``REPORT_ORDER``.

    Name lookups and row numbering start from the key columns only. Values can be long text, so they are joined last.
    """
    enriched = _join_names(
        tables, materialize(measures(tables).select(*_KEY_COLUMNS))
    ).select("measure_id", *_NAME_COLUMNS)
    numbered = assign_row_numbers(enriched, REPORT_ORDER, "line_no").rows
    return numbered.join(measures(tables), "measure_id").select(
        "measure_id", "line_no", *_NAME_COLUMNS, *_TEXT_COLUMNS
    )


def preview_report(
    tables: Tables, observation_names: Sequence[str], limit: int = 30
) -> DataFrame:
    """Return the first ``limit`` report rows for the given observations."""
    return top_n_rows(
        get_named_measures(tables, observation_names), REPORT_ORDER, limit
    )


def spot_check_measures(tables: Tables, limit: int = 50) -> DataFrame:
    """Return the first ``limit`` measures by observation id and metric id, to sanity-check a load.

    They span at most ``limit`` observations. Selecting those first avoids shuffling the measures.
    """
    measures_df = measures(tables).join(
        get_metric_names(tables, "metric_name"), "metric_id"
    )
    first_observations = (
        measures_df.select("observation_id")
        .distinct()
        .join(
            names(tables, "observation", "observation_id", "observation_name"),
            "observation_id",
        )
        .orderBy("observation_id")
        .limit(limit)
    )
    sort_cols = ["observation_id", "metric_id", "measure_id"]
    joined = measures_df.join(first_observations, "observation_id").select(
        *sort_cols, "metric_name", "observation_name", "value"
    )
    return top_n_rows(joined, sort_cols, limit).drop("observation_id", "metric_id")


def get_measures_above_threshold(tables: Tables, threshold: float) -> DataFrame:
    """Return the measures whose numeric value exceeds ``threshold``, with their metric details."""
    metrics = pick(
        tables["metric"],
        metric_id="id",
        metric_name="name",
        metric_description="description",
    )
    filtered = get_numeric_measures(tables).filter(col("value_num") > threshold)
    return filtered.join(broadcast_if_small(metrics), "metric_id").select(
        "measure_id", *metrics.columns, "value_num"
    )


def select_metrics(tables: Tables, query: str) -> DataFrame:
    """Run a user-supplied SQL query that returns metrics as (id, name), and deduplicate the result."""
    metrics = tables.sql(query)
    if len(metrics.columns) != 2:
        raise SpecError(
            f"the query must return an id and a name, not {metrics.columns}"
        )
    return metrics.toDF("id", "name").distinct()


def get_measures_for_metrics(tables: Tables, metrics: DataFrame) -> DataFrame:
    """Return the measures for the given metrics (``id``, ``name``)."""
    metric_lookup = broadcast_if_small(
        materialize(pick(metrics, metric_id="id", metric_name="name"))
    )
    return (
        measures(tables)
        .join(metric_lookup, "metric_id")
        .select(
            "measure_id", "metric_id", "metric_name", "observation_id", "value", "unit"
        )
    )


def get_dataset_slices(
    tables: Tables, name_pattern: str, slice_prefix: str
) -> DataFrame:
    """Return the observations whose name is LIKE ``name_pattern``, with the ``language`` of their dataset.

    The language is the dataset's element name with ``slice_prefix`` removed.
    """
    matched = tables["observation"].filter(
        like_ignoring_ascii_case("name", name_pattern)
    )
    observations = pick(
        matched, "dataset_2_id", observation_id="id", observation="name"
    )
    datasets = tables["element"].join(tables["dataset"], "id", "left_semi")
    languages = pick(datasets, dataset_2_id="id", language=remove("name", slice_prefix))
    return join_lookup(observations, languages, "dataset_2_id").drop("dataset_2_id")


def get_measures_by_dataset(
    tables: Tables, name_pattern: str, slice_prefix: str
) -> DataFrame:
    """Return the measures for :func:`get_dataset_slices`, parsed as numbers. Placeholders become null, not 0."""
    sliced = join_lookup(
        measures(tables),
        get_dataset_slices(tables, name_pattern, slice_prefix),
        "observation_id",
    )
    joined = sliced.join(get_metric_names(tables, "metric"), "metric_id")
    return pick(
        joined,
        "measure_id",
        "observation",
        "language",
        "metric",
        value_num=to_number("value"),
    )


def trace_provenance(tables: Tables) -> DataFrame:
    """Trace every measure to its observation, tool, evaluation, configuration and project.

    The hierarchy is resolved per observation first, so the measures need one join instead of five.
    """

    def join_parents(df: DataFrame, **parent_by_key: DataFrame) -> DataFrame:
        """Left-join the parent tables. A row is ``complete`` if all its parents exist and are complete."""
        joined = df.withColumn("complete", lit(True))
        hot_keys = HotKeys(df, *parent_by_key)
        for key, parent in parent_by_key.items():
            parent = parent.withColumnsRenamed({"id": key, "complete": "found"})
            joined = join_lookup(joined, parent, key, "left", keys_like=hot_keys)
            joined = joined.withColumn(
                "complete", expr("complete AND found IS TRUE")
            ).drop(key, "found")
        return joined

    def get_root_lookup(table: str) -> DataFrame:
        return join_parents(names(tables, table, "id", f"{table}_name"))

    evaluations = join_parents(
        pick(
            tables["evaluation"],
            "id",
            "config_id",
            "project_id",
            evaluation_status="status",
        ),
        config_id=get_root_lookup("configuration"),
        project_id=get_root_lookup("project"),
    )
    observations = join_parents(
        pick(
            tables["observation"], "id", "tool_id", "eval_id", observation_name="name"
        ),
        tool_id=get_root_lookup("tool"),
        eval_id=evaluations,
    )
    provenance = join_parents(
        measures(tables).select("measure_id", "observation_id"),
        observation_id=observations,
    )
    return provenance.select(
        *[name for name in provenance.columns if name != "complete"], "complete"
    )
