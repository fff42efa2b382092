"""Import evaluation results for retrieval-augmented generation (RAG) systems."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, substr

from tallyhouse.analysis.rag import aggregate_scores
from tallyhouse.functions.casts import safe_cast
from tallyhouse.functions.placeholders import or_placeholder, parse_stored_score
from tallyhouse.functions.text import add_prefix
from tallyhouse.importers.context import ImportContext, ImportProfile
from tallyhouse.importers.details import (
    append_detail_measures,
    append_group_observations,
)
from tallyhouse.jobs.metric_columns import MetricColumns
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.frames import pick
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.numbering import assign_row_numbers
from tallyhouse.operators.reshape import melt
from tallyhouse.quality.keys import require_parents
from tallyhouse.reports.wide import pivot_measurands
from tallyhouse.runtime.literals import create_literal_df
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.schema.results import RAG_AGGREGATES
from tallyhouse.sources.csv_text import FieldSpec, read_records
from tallyhouse.warehouse import Transaction, Warehouse
from tallyhouse.warehouse.changes import add_absent, get_or_create_row, get_or_create

AGGREGATE_FILES = "rag/*/agg.csv"
LANGUAGE_PREFIX = "Lang="
OBSERVATION_PREFIX = "Obs "

# Aggregates are stored under these names. Existing warehouses depend on them.
AGGREGATE_CATEGORY = "LLM Eval Aggregates"
AGGREGATE_PROFILE = ImportProfile(
    project="LLM Eval Project",
    configuration="LLM Eval Config",
    description="Aggregate import",
    tool="ImporterTool",
    source="LLM Eval Import",
    observer="aggregate_import",
    dataset_version="agg-1.0",
)
DETAIL_PROFILE = replace(
    AGGREGATE_PROFILE,
    configuration="LLM Eval Details",
    description="Detail import",
    observer="detail_import",
)


def import_aggregates(
    warehouse: Warehouse,
    files: DataFrame,
    profile: ImportProfile = AGGREGATE_PROFILE,
    when: datetime | str | None = None,
) -> DataFrame:
    """Append and return twelve measures for each record in the per-language aggregate files.

    Existing rows are reused and never updated. Files with missing columns, malformed records and
    records without a language are quarantined.
    """
    fields = {
        name: FieldSpec([name])
        for name in ("language", *(agg.column for agg in RAG_AGGREGATES))
    }
    with warehouse.transaction() as tx:
        records, context, metric_ids = run_concurrently(
            tx.spark,
            read_records(files, fields).materialized,
            lambda: ImportContext(tx, profile, when),
            lambda: _register_metrics(tx),
        )
        has_language = isnotnull("language")
        measures, *_ = run_concurrently(
            tx.spark,
            lambda: _append_aggregates(
                context,
                metric_ids,
                records.rows.filter(has_language),
                ["path", "record_no"],
            ),
            lambda: tx.set_aside("unreadable", records.unreadable),
            lambda: tx.set_aside(
                "aggregates_without_language", records.rows.filter(~has_language)
            ),
        )
        require_parents(tx)
    return measures


def round_trip_aggregates(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Aggregate raw rows by language, load them into an empty warehouse, and pivot them back to wide format.

    The result equals the original aggregates, which shows that the long format is lossless.
    """
    with warehouse.transaction() as tx:
        aggregates, context, metric_ids = run_concurrently(
            tx.spark,
            lambda: materialize(aggregate_scores(raw_df)),
            lambda: ImportContext(tx, AGGREGATE_PROFILE),
            lambda: _register_metrics(tx),
        )
        _append_aggregates(context, metric_ids, aggregates, ["language"])
    wide_df = pivot_measurands(
        warehouse, substr("name", lit(len(LANGUAGE_PREFIX) + 1)), RAG_AGGREGATES
    )
    count_columns = [agg.column for agg in RAG_AGGREGATES if agg.unit == "count"]
    return wide_df.withColumns(
        {name: col(name).cast("bigint") for name in count_columns}
    )


def _register_metrics(tx: Transaction) -> dict[str, int]:
    """Get or create the twelve metrics with their ``direct`` rows and category links. Return ids by name."""
    metric_rows = [
        {"name": agg.metric, "description": f"{agg.metric} ({agg.unit})"}
        for agg in RAG_AGGREGATES
    ]
    candidates = create_literal_df(
        tx.spark, metric_rows, "name string, description string"
    )
    category = {"name": AGGREGATE_CATEGORY}
    metrics, category_id = run_concurrently(
        tx.spark,
        lambda: get_or_create(
            tx,
            "metric",
            candidates.withColumn("type_spec", lit("direct")),
            ["name"],
            ["name"],
        ),
        lambda: get_or_create_row(
            tx,
            "metriccategory",
            category,
            {"description": "Language-level aggregate metrics"},
        ),
    )
    ids, *_ = run_concurrently(
        tx.spark,
        metrics.select("name", "id").collect,
        lambda: add_absent(tx, "direct", metrics.select("id")),
        lambda: add_absent(
            tx,
            "metriccategory_metric",
            pick(metrics, left_id="id", right_id=lit(category_id)),
        ),
    )
    return dict(ids)


def _register_languages(
    context: ImportContext, aggregates: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Register an observation and a dataset (also the measurand) for each language, and return their ids."""
    languages = keep_first(
        pick(aggregates, "language", arrival=struct(*order_by)),
        ["language"],
        ["arrival"],
    )
    slices = languages.withColumns(
        {
            "name": add_prefix(LANGUAGE_PREFIX, "language"),
            "description": add_prefix("Language slice for ", "language"),
        }
    )
    candidates = pick(
        context.datasets(slices, ["arrival"]),
        "language",
        "arrival",
        name=add_prefix(OBSERVATION_PREFIX, "language"),
        description=add_prefix("Aggregate import for ", "language"),
        dataset_2_id="id",
    )
    observations = context.observations(candidates, ["arrival"])
    return pick(
        observations, "language", observation_id="id", measurand_id="dataset_2_id"
    )


def _append_aggregates(
    context: ImportContext,
    metric_ids: dict[str, int],
    aggregates: DataFrame,
    order_by: Sequence[str],
) -> DataFrame:
    tx, dtypes = context.tx, dict(aggregates.dtypes)
    languages, numbered, max_id = run_concurrently(
        tx.spark,
        lambda: _register_languages(context, aggregates, order_by),
        lambda: assign_row_numbers(aggregates, order_by).rows,
        lambda: tx.highest_id("measure"),
    )
    first_id = (col("position") - 1) * len(RAG_AGGREGATES) + (max_id + 1)
    measure_exprs = [
        {
            "id": first_id + offset,
            "metric_id": lit(metric_ids[agg.metric]).cast("bigint"),
            "metric_name": lit(agg.metric),
            "unit": lit(agg.unit),
            "value": safe_cast(col(agg.column), dtypes[agg.column], "string"),
        }
        for offset, agg in enumerate(RAG_AGGREGATES)
    ]
    lineage_columns = list(dict.fromkeys([*order_by, "language"]))
    measures = melt(
        join_lookup(numbered, languages, "language"),
        [*lineage_columns, "observation_id", "measurand_id"],
        measure_exprs,
    )
    defaults = {
        "value": or_placeholder("value"),
        "error": lit(""),
        "uncertainty": lit(0.0),
    }
    return tx.append(
        "measure", measures.withColumns(defaults), [*lineage_columns, "metric_name"]
    ).rows


def import_details(
    warehouse: Warehouse,
    raw_df: DataFrame,
    catalog: DataFrame,
    profile: ImportProfile = DETAIL_PROFILE,
    when: datetime | str | None = None,
) -> DataFrame:
    """Append and return a measure for each cell whose column matches a ``raw`` metric in ``catalog``.

    There is one observation per run and language. Measures retain ``row_no``, plus ``value_num`` for
    numeric columns. Raw metrics with no matching column are reported in ``skipped_metrics``.
    """
    group_keys = ["run_id", "target_language"]
    result_columns = [
        name for name in raw_df.columns if name not in ("row_no", "run_id")
    ]
    with warehouse.transaction() as tx:
        context, groups, metrics, _ = run_concurrently(
            tx.spark,
            lambda: ImportContext(tx, profile, when),
            lambda: materialize(raw_df.select(*group_keys).distinct()),
            lambda: MetricColumns.match(
                catalog.filter(col("type_spec") == "raw"), result_columns
            ),
            lambda: add_absent(tx, "metric", catalog),
        )
        groups = groups.withColumn(
            "name", add_prefix(LANGUAGE_PREFIX, or_placeholder("target_language"))
        )
        datasets, _ = run_concurrently(
            tx.spark,
            lambda: context.datasets(
                pick(groups, "name", description=lit("Language slice")), ["name"]
            ),
            lambda: tx.set_aside("skipped_metrics", metrics.absent),
        )
        groups_with_datasets = join_lookup(
            groups, pick(datasets, "name", dataset_2_id="id", measurand_id="id"), "name"
        )
        enriched_df = join_lookup(
            raw_df,
            append_group_observations(context, groups_with_datasets, group_keys),
            group_keys,
            nulls_match=True,
        )

        text_measures = metrics.as_text_measures(
            enriched_df, ["row_no", "run_id", "observation_id", "measurand_id"]
        )
        numeric_columns = [
            name for name, dtype in raw_df.dtypes if dtype not in ("string", "boolean")
        ]
        measures = text_measures.withColumn(
            "value_num",
            F.when(
                col("metric_name").isin(numeric_columns), parse_stored_score("value")
            ),
        )
        return append_detail_measures(
            tx, measures, ["row_no", "run_id", "metric_name", "value_num"]
        ).rows
