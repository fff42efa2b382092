"""Parse a mapping spec and validate it against a schema before any data is read.

A spec is a plain dict, typically loaded from JSON or YAML::

    table:          the target table
    mode:           insert (the default) or upsert
    key:            upsert only: the columns that identify a row
    update:         upsert only: the columns to overwrite on a match; defaults to all mapped columns
    pre_dedupe_on:  deduplicate on these columns, keeping the last row
    columns:        a rule or a lookup for each target column

    rule:    from: a source column, or a list of candidates where the first one present is used
                 (with default: the value to use if none is present)
             or const: a literal value
             or expr: a Spark SQL expression, where row['Name'] references a source column
             transform: a chain such as "strip | lower";  as_type: int, float or str
    lookup:  table, get, match: {column: rule}, create_if_missing, defaults: {column: rule}

Keys that start with ``_`` are ignored, so they can be used for notes and YAML anchors.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from tallyhouse.errors import SpecError
from tallyhouse.functions.text import parse_transform_chain
from tallyhouse.schema import Schema, Table
from tallyhouse.sources.csv_text import FieldSpec

log = logging.getLogger(__name__)

TYPES = {"int": "bigint", "float": "double", "str": "string"}
ROW_FIELD = re.compile(r"""\brow\[(['"])(?P<name>.+?)\1\]""")


def _check_keys(entry: Any, allowed_keys: Collection[str], context: str) -> None:
    if not isinstance(entry, Mapping):
        raise SpecError(f"{context} must be a mapping, not {entry!r}")
    unknown = [
        key for key in entry if key not in allowed_keys and not str(key).startswith("_")
    ]
    if unknown:
        raise SpecError(
            f"{context} has unknown keys {unknown}; choose from {', '.join(allowed_keys)}"
        )


def _as_tuple(names: str | Collection[str] | None) -> tuple[str, ...]:
    return (names,) if isinstance(names, str) else tuple(names or ())


@dataclass(frozen=True)
class Rule:
    """Computes a value from ``field``, ``expr`` or ``const``, in that precedence, then transforms and casts it."""

    field: FieldSpec | None = None
    expr: str | None = None
    const: Any = None
    transform: str | None = None
    data_type: str | None = None

    @classmethod
    def of(cls, entry: Mapping[str, Any], context: str) -> Rule:
        _check_keys(
            entry, ("from", "default", "const", "expr", "transform", "as_type"), context
        )
        transform = entry.get("transform")
        as_type = entry.get("as_type")
        if transform:
            parse_transform_chain(transform)
        if as_type and as_type not in TYPES:
            raise SpecError(
                f"{context} has unknown type {as_type!r}; choose from {', '.join(TYPES)}"
            )

        if "from" in entry:
            default = None if entry.get("default") is None else str(entry["default"])
            source = {
                "field": FieldSpec(
                    _as_tuple(entry["from"]), "default" not in entry, default
                )
            }
        elif "const" in entry:
            source = {"const": entry["const"]}
        elif "expr" in entry:
            source = {"expr": entry["expr"]}
        else:
            raise SpecError(f"{context} needs one of from, const and expr")
        return cls(**source, transform=transform, data_type=TYPES.get(as_type))

    def fields(self) -> Iterator[FieldSpec]:
        """Yield the source columns that the rule reads."""
        if self.field:
            yield self.field
        for match in ROW_FIELD.finditer(self.expr or ""):
            yield FieldSpec((match["name"],))


@dataclass(frozen=True)
class Lookup:
    """Looks up column ``get`` from the unique row of ``table`` that satisfies the ``match`` rules."""

    table: Table
    get: str
    match: dict[str, Rule]
    create_if_missing: bool
    defaults: dict[str, Rule]

    @classmethod
    def of(cls, entry: Mapping[str, Any], schema: Schema, context: str) -> Lookup:
        _check_keys(
            entry, ("table", "get", "match", "create_if_missing", "defaults"), context
        )
        table = schema.table(entry.get("table"))

        def parse_rules(section: str) -> dict[str, Rule]:
            return {
                table.attribute(name).name: Rule.of(
                    rule, f"{context}, {section} {name!r}"
                )
                for name, rule in (entry.get(section) or {}).items()
            }

        create = bool(entry.get("create_if_missing"))
        if create and not table.has_id:
            raise SpecError(
                f"{context} cannot create rows in {table.name!r}, which has no ids"
            )
        return cls(
            table,
            table.attribute(entry.get("get")).name,
            parse_rules("match"),
            create,
            parse_rules("defaults"),
        )

    def fields(self) -> Iterator[FieldSpec]:
        """Yield the source columns that the lookup reads."""
        for rule in (*self.match.values(), *self.defaults.values()):
            yield from rule.fields()


@dataclass(frozen=True)
class MappingSpec:
    """A validated mapping spec. ``key`` is empty for an insert."""

    table: Table
    columns: dict[str, Rule | Lookup]
    key: tuple[str, ...] = ()
    update: tuple[str, ...] = ()
    dedupe_on: tuple[str, ...] = ()

    @classmethod
    def of(cls, spec: Mapping[str, Any], schema: Schema) -> MappingSpec:
        _check_keys(
            spec,
            ("table", "mode", "key", "update", "pre_dedupe_on", "columns"),
            "the spec",
        )
        table = schema.table(spec.get("table"))
        if not isinstance(spec.get("columns"), Mapping) or not spec["columns"]:
            raise SpecError("the spec maps no columns")
        columns = {
            table.attribute(name).name: _parse_rule_or_lookup(
                entry, schema, f"column {name!r}"
            )
            for name, entry in spec["columns"].items()
        }

        def resolve_columns(section: str) -> tuple[str, ...]:
            names = tuple(
                table.attribute(name).name for name in _as_tuple(spec.get(section))
            )
            if unmapped := [name for name in names if name not in columns]:
                raise SpecError(
                    f"{section} names columns that the spec does not map: {unmapped}"
                )
            return names

        key = resolve_columns("key") if _is_upsert(spec, columns) else ()
        update_cols = resolve_columns("update") if "update" in spec else columns
        updatable_cols = tuple(name for name in update_cols if name not in (*key, "id"))
        return cls(
            table, columns, key, updatable_cols, resolve_columns("pre_dedupe_on")
        )

    def fields(self) -> list[FieldSpec]:
        """Return the distinct source columns that the spec reads."""
        return list(
            dict.fromkeys(
                field for rule in self.columns.values() for field in rule.fields()
            )
        )

    def unmapped_required(self) -> list[str]:
        """Return the required target columns that the spec does not map."""
        return [
            attr.name
            for attr in self.table.required_attributes
            if attr.name not in self.columns
        ]


def _parse_rule_or_lookup(entry: Any, schema: Schema, context: str) -> Rule | Lookup:
    if isinstance(entry, Mapping) and "lookup" in entry:
        return Lookup.of(entry["lookup"], schema, f"the lookup of {context}")
    return Rule.of(entry, context)


def _is_upsert(spec: Mapping[str, Any], columns: Collection[str]) -> bool:
    mode = spec.get("mode", "insert")
    key = _as_tuple(spec.get("key"))
    if mode not in ("insert", "upsert"):
        raise SpecError(f"unknown mode {mode!r}; choose insert or upsert")
    if mode == "insert":
        return False
    if not key:
        raise SpecError("an upsert needs a key")
    if "id" in key and "id" not in columns:
        log.warning(
            "the upsert key holds the generated id, which matches no row: all rows are inserted"
        )
        return False
    if "id" in columns and key != ("id",):
        raise SpecError(
            "an upsert that maps id must have id as its key, or it could store an id twice"
        )
    return True
