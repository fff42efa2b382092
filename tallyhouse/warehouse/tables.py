"""Read-only interface to a schema's tables, used by reports and checks."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.operators.frames import pick, union_all
from tallyhouse.runtime.literals import create_literal_df
from tallyhouse.schema import Schema


class Tables(ABC):
    """Table lookup by name: ``tables["measure"]`` returns that table with exactly its declared columns."""

    def __init__(self, spark: SparkSession, schema: Schema):
        self.spark = spark
        self.schema = schema

    @abstractmethod
    def __getitem__(self, name: str) -> DataFrame: ...

    def sql(self, query: str) -> DataFrame:
        """Register each table as a temporary view of the same name and run a Spark SQL query."""
        for name in self.schema:
            self[name].createOrReplaceTempView(name)
        return self.spark.sql(query)

    def row_counts(self) -> DataFrame:
        """Return ``row_count`` and ``max_id`` for every table, including empty ones."""
        null_id = lit(None).cast("bigint")
        ids = union_all(
            pick(self[name], table_name=lit(name), id="id" if table.has_id else null_id)
            for name, table in self.schema.items()
        )
        counts = ids.groupBy("table_name").agg(
            count("*").alias("row_count"), F.max("id").alias("max_id")
        )
        table_names_df = create_literal_df(
            self.spark,
            [{"table_name": name} for name in self.schema],
            "table_name string",
        )
        return table_names_df.join(counts, "table_name", "left").fillna(
            {"row_count": 0}
        )
