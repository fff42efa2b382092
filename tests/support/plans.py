"""Helpers for inspecting Spark query plans."""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime.session import settings_of


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan. After an action on ``df``, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def executed_plans(spark: SparkSession, mode: str = "simple") -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame collected or written within the ``with`` block."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        return lambda df: plans.append(get_physical_plan(df, mode)) or action(df)

    with (
        settings_of(spark, {"spark.sql.maxMetadataStringLength": "1000"}),
        patch.multiple(
            df_class,
            collect=with_plan_capture(df_class.collect),
            write=property(with_plan_capture(df_class.write.fget)),
        ),
    ):
        yield plans
