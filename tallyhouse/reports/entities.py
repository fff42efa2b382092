"""Views that resolve the schema's inheritance, foreign keys and bridge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    collect_list,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.times import format_timestamp
from tallyhouse.operators.frames import all_present, pick, union_all
from tallyhouse.operators.joins import HotKeys, join_lookup
from tallyhouse.reports.measures import names
from tallyhouse.warehouse import Tables


def with_subtypes(tables: Tables, base: str) -> DataFrame:
    """Left-join each row of ``base`` (element or metric) to its subtype row.

    ``kind`` is the subtype that matches the row's ``type_spec`` (case-insensitive), defaulting to ``base``.
    """
    subtypes = [table.name for table in tables.schema.subtypes_of(base)]
    subtype_df = union_all(
        tables[subtype].withColumns(
            {"kind": lit(subtype), "has_subtype_row": lit(True)}
        )
        for subtype in subtypes
    )
    declared_type = lower("type_spec")
    base_df = tables[base].withColumn(
        "kind", when(declared_type.isin(subtypes), declared_type).otherwise(base)
    )
    return base_df.join(subtype_df, ["id", "kind"], "left").fillna(
        {"has_subtype_row": False}
    )


def union_named_entities(tables: Tables) -> DataFrame:
    """Union all entity tables that have a name and a description, with the source table name as ``kind``."""
    return union_all(
        tables[table.name].select(
            lit(table.name).alias("kind"), "id", "name", "description"
        )
        for table in tables.schema.entities
        if {"name", "description"} <= set(table.columns)
    )


def summarize_configurations(tables: Tables) -> DataFrame:
    """Return each configuration with its ``name=value`` parameters in id order and its evaluation count."""
    param_text = concat(coalesce("name", lit("")), lit("="), coalesce("value", lit("")))
    configs = names(tables, "configuration", "config_id", "name")

    # Filter out parameters with a null or placeholder config id first, so they never reach collect_list.
    config_params = (
        pick(tables["confparam"], "id", config_id="conf_id", text=param_text)
        .transform(join_lookup, configs, "config_id", "left_semi")
        .groupBy("config_id")
        .agg(sort_array(collect_list(struct("id", "text")))["text"].alias("params"))
    )
    evaluation_counts = tables["evaluation"].groupBy("config_id").count()
    params = coalesce("params", array())
    return pick(
        configs.join(config_params, "config_id", "left").join(
            evaluation_counts, "config_id", "left"
        ),
        "config_id",
        "name",
        param_count=size(params).cast("bigint"),
        params=params,
        evaluation_count=zeroifnull("count"),
    )


def get_evaluation_elements(tables: Tables) -> DataFrame:
    """Return the elements that each evaluation references, evaluates, or both."""
    links = union_all(
        pick(
            tables[table],
            eval_id="left_id",
            element_id="right_id",
            evaluated=lit(table == "evaluates_eval"),
        )
        for table in ("evaluation_element", "evaluates_eval")
    )
    evaluations = pick(tables["evaluation"], "status", eval_id="id")
    elements = pick(
        tables["element"], "type_spec", element_id="id", element_name="name"
    )
    hot_keys = HotKeys(links, "eval_id", "element_id")
    return (
        links.groupBy("eval_id", "element_id")
        .agg(
            bool_or(~F.col("evaluated")).alias("is_referenced"),
            bool_or("evaluated").alias("is_evaluated"),
        )
        .transform(join_lookup, evaluations, "eval_id", keys_like=hot_keys)
        .transform(join_lookup, elements, "element_id", keys_like=hot_keys)
        .select(
            "eval_id",
            "element_id",
            "status",
            "element_name",
            "type_spec",
            "is_referenced",
            "is_evaluated",
        )
    )


def count_requirement_evidence(tables: Tables) -> DataFrame:
    """Count the evaluations, observations and measures in each legal requirement's project.

    Counts are rolled up one level at a time, so every rollup join is on unique keys.
    """
    per_observation = (
        tables["measure"].groupBy(F.col("observation_id").alias("id")).count()
    )
    per_evaluation = (
        tables["observation"]
        .join(per_observation, "id", "left")
        .groupBy(F.col("eval_id").alias("id"))
        .agg(
            count("*").alias("observations"),
            F.sum("count").alias("measures"),
            F.max("when_observed").alias("last"),
        )
    )
    per_project = (
        tables["evaluation"]
        .join(per_evaluation, "id", "left")
        .groupBy("project_id")
        .agg(
            count("*").alias("evaluation_count"),
            F.sum("observations").alias("observation_count"),
            F.sum("measures").alias("measure_count"),
            format_timestamp(F.max("last")).alias("last_observed"),
        )
    )
    count_cols = ("evaluation_count", "observation_count", "measure_count")
    projects = names(tables, "project", "project_id", "project_name").join(
        per_project, "project_id", "left"
    )
    requirements = pick(
        tables["legalrequirement"],
        "legal_ref",
        "principle",
        requirement_id="id",
        project_id="project_1_id",
    )
    return (
        join_lookup(requirements, projects, "project_id")
        .select(
            "requirement_id",
            "legal_ref",
            "principle",
            "project_name",
            *count_cols,
            "last_observed",
        )
        .fillna(0, count_cols)
    )


def estimate_project_coverage(tables: Tables, hll_precision: int = 14) -> DataFrame:
    """Return each project's measure count and approximate distinct counts of measurands and measurand-metric pairs.

    Measures are pre-aggregated into HyperLogLog sketches per observation before any join, then merged per project.
    Each sketch has ``2 ** hll_precision`` registers; a precision of 14 gives a standard error of 0.8%.
    """
    pair_hash = when(
        all_present(["measurand_id", "metric_id"]),
        xxhash64("measurand_id", "metric_id"),
    )
    sketch_inputs = {"measurands": F.col("measurand_id"), "measured_pairs": pair_hash}
    sketches = [
        hll_sketch_agg(col, hll_precision).alias(name)
        for name, col in sketch_inputs.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_inputs
    ]

    evaluations = pick(tables["evaluation"], "project_id", eval_id="id")
    observations = join_lookup(
        pick(tables["observation"], "eval_id", observation_id="id"),
        evaluations,
        "eval_id",
    )
    return (
        tables["measure"]
        .groupBy("observation_id")
        .agg(count("*").alias("measures"), *sketches)
        .join(observations, "observation_id")
        .groupBy("project_id")
        .agg(F.sum("measures").alias("measure_count"), *estimates)
        .join(pick(tables["project"], project_id="id"), "project_id")
    )
