"""Source types that a mapping spec can be applied to."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tallyhouse.errors import SpecError
from tallyhouse.functions.text import column
from tallyhouse.schema import Table
from tallyhouse.sources.csv_text import FieldSpec, read_records
from tallyhouse.sources.staging import get_staged_headers


class SourceReadResult(NamedTuple):
    """Source rows with the requested fields added, plus any unreadable files or records."""

    rows: DataFrame
    unreadable: DataFrame | None = None


class Source(Protocol):
    """An ordered data source. The ``order_by`` columns uniquely identify rows and define their order."""

    order_by: Sequence[str]

    def read(self, fields: Mapping[str, FieldSpec]) -> SourceReadResult: ...


@dataclass(frozen=True)
class Rows:
    """A DataFrame source. Reading raises ``SpecError`` if a required column is missing."""

    frame: DataFrame
    order_by: Sequence[str]

    def read(self, fields: Mapping[str, FieldSpec]) -> SourceReadResult:
        return SourceReadResult(
            self.frame.withColumns(
                {name: self._find(field) for name, field in fields.items()}
            )
        )

    def _find(self, field: FieldSpec) -> Column:
        for header in field.headers:
            if header in self.frame.columns:
                return column(header)
        if field.required:
            raise SpecError(
                f"the source has no column {' or '.join(map(repr, field.headers))}"
            )
        return lit(field.default).cast("string")


@dataclass(frozen=True)
class CsvFiles:
    """A DataFrame of CSV files. Files missing a required column are quarantined and the rest are loaded."""

    files: DataFrame
    order_by: ClassVar[Sequence[str]] = ("path", "record_no")

    def read(self, fields: Mapping[str, FieldSpec]) -> SourceReadResult:
        records = read_records(self.files, fields).materialized()
        return SourceReadResult(records.rows, records.unreadable)


@dataclass(frozen=True)
class StagedFiles:
    """Exports of ``table`` in either header style. Specs refer to fields by the table's column names.

    Exports contain stored values, so only empty fields are read as null and ``NA`` is preserved.
    """

    files: DataFrame
    table: Table
    order_by: ClassVar[Sequence[str]] = CsvFiles.order_by

    def read(self, fields: Mapping[str, FieldSpec]) -> SourceReadResult:
        staged_fields = {
            name: replace(
                field,
                headers=get_staged_headers(self.table.attribute(field.headers[0])),
            )
            for name, field in fields.items()
        }
        records = read_records(self.files, staged_fields, missing=[""]).materialized()
        return SourceReadResult(records.rows, records.unreadable)
