"""Helpers for operators that are written as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    split,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return transform(array(value), lambda bound: body(bound))[0]


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th element of ``replacements``."""
    parts = zip_with(
        split(text, pattern),
        replacements,
        lambda segment, repl: concat_ws("", segment, repl),
    )
    return array_join(parts, "")
