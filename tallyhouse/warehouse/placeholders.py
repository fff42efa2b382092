"""Rows named ``Not Available``, for new rows to refer to when their real parent is not known."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators.frames import all_of
from tallyhouse.operators.keys import get_unmatched_rows
from tallyhouse.runtime.scratch import write_scratch
from tallyhouse.schema import Attribute
from tallyhouse.schema.evaluation import NOT_AVAILABLE, UNKNOWN_NUMBER
from tallyhouse.warehouse.changes import literal_columns, get_or_create_row
from tallyhouse.warehouse.store import Transaction


class PlaceholderFiller:
    """Fills missing required columns with placeholders within one transaction. Not thread-safe.

    ``parents`` maps parent tables to the ids to reference. Other foreign keys default to the parent
    table's placeholder row, which is created on first use.
    """

    def __init__(self, tx: Transaction, parents: Mapping[str, int] | None = None):
        self._tx, self._ids = tx, dict(parents or {})

    def id_in(self, table: str) -> int:
        """The lowest id of the rows called ``Not Available``. A subtype's row has a base row of its own."""
        if table not in self._ids:
            table_schema = self._tx.schema[table]
            if table_schema.base:
                key = {
                    "id": self._ensure(
                        table_schema.base,
                        {"name": f"{NOT_AVAILABLE} ({table})", "type_spec": table},
                    )
                }
            else:
                key = {table_schema.required_attributes[0].name: NOT_AVAILABLE}
            self._ids[table] = self._ensure(table, key)
        return self._ids[table]

    def add_absent(self, table: str, source_df: DataFrame) -> DataFrame:
        """Insert rows whose primary key is new, filling missing required columns with placeholders."""
        unmatched = write_scratch(
            get_unmatched_rows(
                source_df, self._tx[table], self._tx.schema[table].primary_key
            )
        )
        if unmatched.count:
            self._tx.append(
                table,
                unmatched.rows.withColumns(
                    literal_columns(**self._values(table, source_df.columns))
                ),
            )
        return unmatched.rows

    def _ensure(self, table: str, key: dict[str, Any]) -> int:
        matched_df = self._tx[table].filter(
            all_of(col(name) == value for name, value in key.items())
        )
        existing_id = matched_df.agg(F.min("id")).first()[0]
        return (
            get_or_create_row(self._tx, table, key, self._values(table, list(key)))
            if existing_id is None
            else existing_id
        )

    def _values(self, table: str, provided_columns: Sequence[str]) -> dict[str, Any]:
        missing = [
            attr
            for attr in self._tx.schema[table].required_attributes
            if attr.name not in provided_columns
        ]
        return {attr.name: self._value(attr) for attr in missing}

    def _value(self, attribute: Attribute) -> Any:
        if attribute.parent:
            return self.id_in(attribute.parent)
        return NOT_AVAILABLE if attribute.data_type == "string" else UNKNOWN_NUMBER
