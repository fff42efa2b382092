"""Idempotent backfill and cleanup jobs for the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, lower, when

from tallyhouse.functions.json_text import json_object
from tallyhouse.functions.text import strip
from tallyhouse.operators.dedupe import keep_first, keep_last
from tallyhouse.operators.frames import all_present, pick, union_all
from tallyhouse.operators.joins import HotKeys, join_lookup
from tallyhouse.operators.merge import update_by_key
from tallyhouse.runtime.scratch import materialize
from tallyhouse.warehouse import Warehouse
from tallyhouse.warehouse.changes import add_absent, get_or_create
from tallyhouse.warehouse.placeholders import PlaceholderFiller


def register_logged_models(
    warehouse: Warehouse,
    logged_results: DataFrame,
    parent_ids: Mapping[str, int] | None = None,
) -> DataFrame:
    """Ensure each model in the logged results has an element row and a model row with the same id.

    New elements take their description from the first run that references them. New rows use the
    project and dataset ids in ``parent_ids``, falling back to placeholders.
    """
    model_references = pick(
        logged_results,
        "row_no",
        name="model_name",
        type_spec=lit("model"),
        description="run_name",
    )
    with warehouse.transaction() as tx:
        placeholders = PlaceholderFiller(tx, parent_ids)
        candidates = model_references.dropna(subset="name").withColumn(
            "project_id", lit(placeholders.id_in("project"))
        )
        models = get_or_create(
            tx, "element", candidates, ["name", "type_spec"], ["row_no"]
        )
        inserted = placeholders.add_absent("model", pick(models, "id", pid="name"))
    return pick(
        models.drop("description")
        .join(warehouse["element"].select("id", "description"), "id")
        .join(pick(inserted, "id", model_row="id"), "id", "left"),
        model_name="name",
        element_id="id",
        created="created",
        description="description",
        model_row_added=isnotnull("model_row"),
    )


def register_answer_rules(warehouse: Warehouse, verdicts: DataFrame) -> DataFrame:
    """Get or create a datashape for each distinct bias test answer rule, keyed by the rule's JSON string."""
    rule_columns = ["oracle_evaluation", "oracle_prediction"]
    rules = (
        verdicts.dropna(subset=rule_columns)
        .groupBy(*rule_columns)
        .agg(F.min("row_no").alias("row_no"), count("*").alias("tests"))
    )
    rule_json = json_object(
        operation=col("oracle_evaluation"), expected_value=col("oracle_prediction")
    )
    candidates = pick(rules, "row_no", "tests", accepted_target_values=rule_json)
    with warehouse.transaction() as tx:
        datashapes = get_or_create(
            tx, "datashape", candidates, ["accepted_target_values"], ["row_no"]
        )
    return pick(
        datashapes,
        "accepted_target_values",
        datashape_id="id",
        created="created",
        tests="tests",
    )


def add_missing_subtype_rows(
    warehouse: Warehouse, parent_ids: Mapping[str, int] | None = None
) -> DataFrame:
    """Backfill missing subtype rows according to each base row's ``type_spec``, and return the inserted rows.

    Columns are filled with placeholders, except foreign keys to tables listed in ``parent_ids``.
    """
    with warehouse.transaction() as tx:
        placeholders = PlaceholderFiller(tx, parent_ids)
        inserted_dfs = []
        for table in tx.schema.parents_first():
            if table.base:
                base_rows = tx[table.base].filter(lower("type_spec") == table.name)
                inserted = placeholders.add_absent(
                    table.name, pick(base_rows, "id", base_name="name")
                )
                inserted_dfs.append(
                    pick(inserted, subtype=lit(table.name), id="id", name="base_name")
                )
    return union_all(inserted_dfs)


def link_measured_models(warehouse: Warehouse) -> DataFrame:
    """Link each evaluation to the models it has measures for. Returns all links, flagging new ones as ``added``."""
    with warehouse.transaction() as tx:
        models = pick(
            tx["element"].filter(lower("type_spec") == "model"), right_id="id"
        )
        observations = pick(tx["observation"], observation_id="id", left_id="eval_id")
        valid_observations = join_lookup(
            observations, pick(tx["evaluation"], left_id="id"), "left_id", "left_semi"
        )
        pairs = materialize(
            pick(tx["measure"], "observation_id", right_id="measurand_id").distinct()
        )
        hot_keys = HotKeys(pairs, "right_id", "observation_id")
        candidate_links = (
            join_lookup(pairs, models, "right_id", "left_semi", keys_like=hot_keys)
            .transform(
                join_lookup, valid_observations, "observation_id", keys_like=hot_keys
            )
            .select("left_id", "right_id")
            .distinct()
        )
        existing_links = tx["evaluates_eval"].distinct()
        new_links = add_absent(tx, "evaluates_eval", candidate_links).rows
    return union_all(
        pick(
            links,
            eval_id="left_id",
            element_id="right_id",
            added=lit(links is new_links),
        )
        for links in (existing_links, new_links)
    )


def update_licensing(warehouse: Warehouse, leaderboard: DataFrame) -> DataFrame:
    """Update each tool's licensing from the last leaderboard row with a matching name. Returns all tools."""
    updates = pick(leaderboard, "row_no", name=strip("llm"), licensing="closed_open")
    with warehouse.transaction() as tx:
        tools = update_by_key(
            tx["tool"], keep_last(updates, ["name"], ["row_no"]), ["name"]
        )
        return tx.replace("tool", tools, ["updated"]).rows


def deduplicate_measures(warehouse: Warehouse) -> DataFrame:
    """Deduplicate measures on their three key columns, value and unit, keeping the lowest id.

    Measures with a null key are never treated as duplicates. Returns the remaining rows with a ``copies`` count.
    """
    keys = warehouse.schema["measure"].natural_key
    with warehouse.transaction() as tx:
        measures = tx["measure"].withColumn(
            "unkeyed", when(~all_present(keys), col("id"))
        )
        deduplicated = keep_first(
            measures, [*keys, "value", "unit", "unkeyed"], ["id"], copies=count("*")
        )
        return tx.replace("measure", deduplicated, ["copies"]).rows
