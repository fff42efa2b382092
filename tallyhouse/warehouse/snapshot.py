"""A read-only export of the evaluation warehouse in six Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import EVALUATION, Table
from tallyhouse.warehouse.tables import Tables

_STANDALONE_TABLES = ("measure", "observation", "element", "metric")


class Snapshot(Tables):
    """Reads a warehouse export from ``folder``.

    The four main tables are stored as ``wh_<name>``. Other entity tables are unioned into ``wh_entity``
    and bridge tables into ``wh_bridge``, with ``table_name`` as the discriminator column.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, EVALUATION)
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        table = self.schema.table(name)
        df = self._open(_get_physical_table_name(table))
        return (
            df
            if name in _STANDALONE_TABLES
            else df.filter(f"table_name = '{name}'").selectExpr(*table.columns)
        )

    def _open(self, physical_name: str) -> DataFrame:
        """Read a physical table, reusing the DataFrame across logical tables to list its files only once."""
        if physical_name not in self._opened:
            path = f"{self.folder}/{physical_name}.parquet"
            self._opened[physical_name] = self.spark.read.schema(
                get_physical_table_ddl(physical_name)
            ).parquet(path)
        return self._opened[physical_name]


def _get_physical_table_name(table: Table) -> str:
    if table.name in _STANDALONE_TABLES:
        return f"wh_{table.name}"
    return "wh_entity" if table.has_id else "wh_bridge"


def get_physical_table_ddl(physical_name: str) -> str:
    """Return the DDL schema of one of the six physical tables."""
    tables = [
        table
        for table in EVALUATION.values()
        if _get_physical_table_name(table) == physical_name
    ]
    columns = dict.fromkeys(
        f"{attr.name} {attr.data_type}" for table in tables for attr in table.attributes
    )
    return ", ".join(columns if len(tables) == 1 else ["table_name string", *columns])
