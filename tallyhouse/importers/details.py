"""Helpers for storing per-test prompts, responses and verdicts as measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit, monotonically_increasing_id

from tallyhouse.functions.placeholders import or_placeholder
from tallyhouse.importers.context import ImportContext
from tallyhouse.operators.frames import pick
from tallyhouse.operators.numbering import assign_row_numbers
from tallyhouse.runtime.scratch import WriteResult
from tallyhouse.schema.evaluation import NOT_APPLICABLE
from tallyhouse.warehouse import Transaction


def append_group_observations(
    context: ImportContext, groups: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Append an observation for each row of ``groups``, named after its ``key`` values.

    ``groups`` must include ``dataset_2_id`` and ``measurand_id``. Returns the key columns with
    ``observation_id`` and ``measurand_id``, so that the large per-test DataFrame needs only one join.
    """
    tx = context.tx
    groups_with_ids = assign_row_numbers(
        groups, key, "id", after=tx.highest_id("observation")
    ).rows
    label_cols = {
        "name": concat_ws("/", *map(or_placeholder, key)),
        "description": lit(context.profile.description),
    }
    tx.append("observation", context.observed(groups_with_ids.withColumns(label_cols)))
    return pick(groups_with_ids, *key, "measurand_id", observation_id="id")


def append_detail_measures(
    tx: Transaction, measures: DataFrame, audit: Sequence[str], **aggregates: Column
) -> WriteResult:
    """Append unitless measures with ids that are unique but not consecutive.

    Each partition generates ids in its own range, which avoids sorting rows with long text values.
    """
    new_id = monotonically_increasing_id() + (tx.highest_id("measure") + 1)
    return tx.append(
        "measure",
        measures.withColumns({"id": new_id, "unit": lit(NOT_APPLICABLE)}),
        audit,
        **aggregates,
    )
