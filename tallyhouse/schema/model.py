"""Classes and helpers for declaring a warehouse schema."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter
from typing import NamedTuple

from tallyhouse.errors import SpecError


@dataclass(frozen=True)
class Attribute:
    """A column definition. ``aliases`` are alternative names that files and mapping specs may use."""

    name: str
    data_type: str = "string"
    required: bool = True
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    parent: str | None = None
    aliases: tuple[str, ...] = ()

    @property
    def spellings(self) -> tuple[str, ...]:
        return (self.name, *self.aliases)


class ForeignKey(NamedTuple):
    """A foreign key from ``table.column`` to the ``id`` column of ``parent``."""

    table: str
    column: str
    parent: str


@dataclass(frozen=True)
class Table:
    """A table definition. ``natural_key`` lists the columns that form its business key."""

    name: str
    attributes: tuple[Attribute, ...]
    primary_key: tuple[str, ...] = ("id",)
    natural_key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{attribute.name}` {attribute.data_type}" for attribute in self.attributes
        )

    @property
    def has_id(self) -> bool:
        return self.primary_key == ("id",)

    @property
    def base(self) -> str | None:
        """The name of the base table whose ids this table shares, if it is a subtype."""
        return self.attribute("id").parent if self.has_id else None

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        return [
            ForeignKey(self.name, attr.name, attr.parent)
            for attr in self.attributes
            if attr.parent
        ]

    @property
    def required_attributes(self) -> list[Attribute]:
        """The attributes a load must supply. Excludes ``id``, which is generated."""
        return [attr for attr in self.attributes if attr.required and attr.name != "id"]

    def attribute(self, name: str) -> Attribute:
        """Look up a column by name or alias."""
        for attribute in self.attributes:
            if name in attribute.spellings:
                return attribute
        raise SpecError(f"table {self.name!r} has no column {name!r}")


class Schema(Mapping[str, Table]):
    """A mapping of table names to table definitions."""

    def __init__(self, *tables: Table):
        self._tables = {table.name: table for table in tables}
        for key in self.foreign_keys:
            self.table(key.parent)

    def __getitem__(self, name: str) -> Table:
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def table(self, name: str) -> Table:
        """Look up a table by a user-supplied name, raising ``SpecError`` if it is unknown."""
        if name not in self._tables:
            raise SpecError(f"unknown table {name!r}")
        return self._tables[name]

    @property
    def entities(self) -> list[Table]:
        """The tables with an ``id`` primary key, as opposed to bridge tables."""
        return [table for table in self.values() if table.has_id]

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        return [key for table in self.values() for key in table.foreign_keys]

    def subtypes_of(self, base: str) -> list[Table]:
        return [table for table in self.values() if table.base == base]

    def parents_first(self) -> list[Table]:
        """Return all tables in topological order, each after the tables it references."""
        dependencies = {
            name: [key.parent for key in table.foreign_keys]
            for name, table in self.items()
        }
        try:
            return [
                self[name] for name in TopologicalSorter(dependencies).static_order()
            ]
        except CycleError as error:
            raise SpecError(
                f"foreign keys form a cycle: {' -> '.join(error.args[1])}"
            ) from None


def text(name: str, max_length: int | None = 100, **options) -> Attribute:
    return Attribute(name, max_length=max_length, **options)


def choice(name: str, allowed: Sequence[str], **options) -> Attribute:
    return Attribute(name, allowed=tuple(allowed), **options)


def number(name: str, **options) -> Attribute:
    return Attribute(name, "double", **options)


def optional(name: str, data_type: str = "string") -> Attribute:
    return Attribute(name, data_type, required=False)


def foreign_key_to(parent: str, name: str, **options) -> Attribute:
    return Attribute(name, "bigint", parent=parent, **options)


def entity_table(
    name: str, *attributes: Attribute, natural_key: Sequence[str] = ()
) -> Table:
    """Define a table with a generated surrogate key, ``id``."""
    return Table(
        name, (Attribute("id", "bigint"), *attributes), natural_key=tuple(natural_key)
    )


def subtype_table(name: str, base: str, *attributes: Attribute) -> Table:
    """Define a subtype table that extends the ``base`` rows whose ``type_spec`` is ``name`` and shares their ids."""
    return Table(name, (foreign_key_to(base, "id"), *attributes))


def bridge_table(name: str, **parent_by_role: str) -> Table:
    """Define a many-to-many bridge table. Its two roles become aliases of ``left_id`` and ``right_id``."""
    key_columns = ("left_id", "right_id")
    pairs = zip(key_columns, parent_by_role.items(), strict=True)
    attributes = tuple(
        foreign_key_to(parent, column, aliases=(role,))
        for column, (role, parent) in pairs
    )
    return Table(name, attributes, primary_key=key_columns)
