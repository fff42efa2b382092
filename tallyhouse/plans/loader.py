"""Load a source into a single table according to a mapping spec."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.errors import LoadError
from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.operators.dedupe import keep_last
from tallyhouse.operators.frames import all_present
from tallyhouse.operators.numbering import assign_row_numbers
from tallyhouse.plans.inputs import Source
from tallyhouse.plans.mapping import Mapper
from tallyhouse.plans.spec import Lookup, MappingSpec, Rule
from tallyhouse.quality.keys import find_orphan_keys, validate_new_primary_keys
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.warehouse import Transaction, Warehouse
from tallyhouse.warehouse.changes import merge_into

log = logging.getLogger(__name__)

LOADED = "loaded"
INCOMPLETE = "incomplete"
AMBIGUOUS = "ambiguous"


@dataclass(frozen=True)
class LoadResult:
    """The output and row counts of a load.

    ``outcome`` has one row per source row not dropped by ``pre_dedupe_on``, with its ``origin``,
    ``load_status`` and target column values, including the generated ``id`` after an insert.
    ``written`` contains the appended rows after an insert, or the whole table with each row's
    ``action`` after an upsert.
    """

    outcome: DataFrame
    written: DataFrame
    inserted: int
    updated: int = 0
    rejected: int = 0
    unreadable: int = 0
    unknown_keys: int = 0

    @property
    def loaded(self) -> int:
        return self.inserted + self.updated

    @property
    def accepted(self) -> DataFrame:
        return self.outcome.filter(col("load_status") == LOADED)


def load(
    warehouse: Warehouse,
    source: Source,
    spec: Mapping[str, Any],
    *,
    strict: bool = False,
) -> LoadResult:
    """Map ``source`` using ``spec`` (see :mod:`tallyhouse.plans.spec`) and insert or upsert the rows.

    A row is rejected as ``ambiguous`` if a lookup matches multiple rows, and as ``incomplete`` if a
    required column is mapped to null. Validation runs before values are cast to the target column
    types; values that fail the cast become null.

    Rejected rows are quarantined in ``<table>_rejected``, unreadable files and records in
    ``unreadable``, and orphan foreign keys are listed in ``unknown_keys``. With ``strict``,
    any of these raises ``LoadError`` instead and leaves the warehouse unchanged.
    """
    parsed_spec = MappingSpec.of(spec, warehouse.schema)
    with warehouse.transaction() as tx:
        result = stage_load(tx, source, parsed_spec)
        if strict and (result.rejected or result.unreadable or result.unknown_keys):
            raise LoadError(
                f"{result.rejected} rejected rows, {result.unreadable} unreadable files or records and "
                f"{result.unknown_keys} unknown keys; nothing was loaded into {parsed_spec.table.name}"
            )
    log.info(
        "%s: %d rows inserted, %d updated, %d rejected",
        *(parsed_spec.table.name, result.inserted, result.updated, result.rejected),
    )
    return result


def stage_load(tx: Transaction, source: Source, spec: MappingSpec) -> LoadResult:
    """Stage a load within an existing transaction. See :func:`load`."""
    mapper = Mapper(tx, source, spec.fields())
    result, unreadable_count = run_concurrently(
        tx.spark,
        lambda: stage_mapped_rows(tx, mapper.apply(spec.columns), spec),
        lambda: (
            0
            if mapper.unreadable is None
            else tx.set_aside("unreadable", mapper.unreadable)
        ),
    )
    return replace(result, unreadable=unreadable_count)


def stage_mapped_rows(
    tx: Transaction, mapped: DataFrame, spec: MappingSpec
) -> LoadResult:
    """Validate the output of a :class:`Mapper`, stage the valid rows and quarantine the rest."""
    if missing := spec.unmapped_required():
        log.warning(
            "%s: the spec leaves required columns empty: %s",
            spec.table.name,
            ", ".join(missing),
        )

    is_loaded = col("load_status") == LOADED
    outcome = _with_load_status(mapped, spec)
    if spec.table.has_id and "id" not in spec.columns and not spec.key:
        order = [
            col("origin")[name] for name in outcome.schema["origin"].dataType.names
        ]
        outcome = assign_row_numbers(
            outcome, order, "id", after=tx.highest_id(spec.table.name), where=is_loaded
        ).rows
    elif spec.dedupe_on or any(
        isinstance(rule, Lookup) for rule in spec.columns.values()
    ):
        outcome = materialize(outcome)

    accepted = outcome.filter(is_loaded).drop("load_status")
    (written, inserted, updated), rejected, unknown_keys = run_concurrently(
        tx.spark,
        lambda: (
            _upsert(tx, accepted, spec) if spec.key else _insert(tx, accepted, spec)
        ),
        lambda: tx.set_aside(f"{spec.table.name}_rejected", outcome.filter(~is_loaded)),
        lambda: _quarantine_unknown_keys(tx, accepted, spec),
    )
    return LoadResult(
        outcome, written, inserted, updated, rejected, unknown_keys=unknown_keys
    )


def _with_load_status(mapped: DataFrame, spec: MappingSpec) -> DataFrame:
    status = col("load_status")
    is_complete = all_present(
        name for name in spec.columns if spec.table.attribute(name).required
    )
    validated = mapped.withColumn(
        "load_status",
        when(col("ambiguous"), AMBIGUOUS)
        .when(is_complete, LOADED)
        .otherwise(INCOMPLETE),
    )
    if spec.dedupe_on:
        tagged = validated.withColumn(
            "_rejected_row", when(status != LOADED, col("origin"))
        )
        validated = keep_last(tagged, [*spec.dedupe_on, "_rejected_row"], ["origin"])

    # A failed cast yields null, which is allowed for any column except the primary key.
    typed = conform_to_schema(validated, spec.table, ["origin", "load_status"])
    has_primary_key = all_present(
        name for name in spec.table.primary_key if name in spec.columns
    )
    return typed.withColumn(
        "load_status",
        when((status == LOADED) & ~has_primary_key, INCOMPLETE).otherwise(status),
    )


def _insert(
    tx: Transaction, accepted: DataFrame, spec: MappingSpec
) -> tuple[DataFrame, int, int]:
    table = spec.table
    if any(name in spec.columns for name in table.primary_key):
        validate_new_primary_keys(tx, table, accepted)
    written = tx.append(table.name, accepted, ["origin"])
    return written.rows, written.count, 0


def _upsert(
    tx: Transaction, accepted: DataFrame, spec: MappingSpec
) -> tuple[DataFrame, int, int]:
    incoming = accepted.select("origin", *spec.columns)
    merged = merge_into(
        tx, spec.table.name, incoming, spec.key, ["origin"], spec.update
    )
    return merged.rows, merged.inserted, merged.updated


def _quarantine_unknown_keys(
    tx: Transaction, accepted: DataFrame, spec: MappingSpec
) -> int:
    # Foreign keys resolved by a lookup are guaranteed to exist.
    keys = [
        key
        for key in spec.table.foreign_keys
        if isinstance(spec.columns.get(key.column), Rule)
    ]
    return (
        tx.set_aside(
            "unknown_keys", find_orphan_keys(tx, keys, {spec.table.name: accepted})
        )
        if keys
        else 0
    )
