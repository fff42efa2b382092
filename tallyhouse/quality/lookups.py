"""Dry-run validation of a mapping spec's lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tallyhouse.operators.frames import all_present, pick, union_all
from tallyhouse.operators.keys import build_key_index
from tallyhouse.warehouse import Tables


def find_lookup_failures(
    tables: Tables,
    source_df: DataFrame,
    lookup_keys: Mapping[str, Mapping[str, str]],
    order_by: str,
) -> DataFrame:
    """Return the distinct source keys that match no stored row (``unknown``) or several (``ambiguous``).

    ``lookup_keys`` maps each lookup table to a ``{key column: source column}`` mapping.
    Keys that contain a null are ignored, as are duplicate stored keys that no source row references.
    """

    def count_matches(table: str, column_mapping: Mapping[str, str]) -> DataFrame:
        join_keys = list(column_mapping)
        source_keys = (
            pick(source_df, order_by, **column_mapping)
            .filter(all_present(join_keys))
            .groupBy(*join_keys)
            .agg(count("*").alias("source_rows"), F.min(order_by).alias("first_row"))
        )
        return pick(
            source_keys.join(
                build_key_index(tables[table], join_keys), join_keys, "left"
            ),
            *source_keys.columns,
            lookup_table=lit(table),
            matches=zeroifnull("matches"),
        )

    failures = union_all(
        count_matches(table, key) for table, key in lookup_keys.items()
    ).filter(col("matches") != 1)
    return failures.withColumn(
        "problem", when(col("matches") == 0, "unknown").otherwise("ambiguous")
    )
