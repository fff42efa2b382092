"""Parse numeric strings more strictly than ``cast``, which also accepts ``1d`` and ``nan``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    get,
    left,
    length,
    lit,
    nanvl,
    regexp_extract_all,
    sequence,
    transform,
    try_divide,
    when,
)

from tallyhouse.functions.text import WHITESPACE_PATTERN

DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
INTEGER_PATTERN = r"[+-]?+[0-9]++"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since in Spark NaN sorts above every number and propagates through sums."""
    return nanvl(value, lit(None).cast("double"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on both giving NaN when multiplied by zero."""
    return nan_to_null(value + value * 0.0)


def _extract_or_null(text: Column | str, regex: str) -> Column:
    """Extract the first capture group, or null if there is no match (``regexp_extract`` gives an empty string)."""
    return get(regexp_extract_all(text, lit(regex), 1), 0)


def to_number(text: Column | str) -> Column:
    """Parse trimmed text as a finite decimal with optional sign and exponent; return null if invalid."""
    return finite_or_null(
        _extract_or_null(
            text,
            rf"\A{WHITESPACE_PATTERN}*+({DECIMAL_PATTERN}){WHITESPACE_PATTERN}*+\z",
        ).cast("double")
    )


def to_integer(text: Column | str) -> Column:
    """Parse trimmed text as a 64-bit integer with optional sign; return null if invalid or out of range."""
    return _extract_or_null(
        text, rf"\A{WHITESPACE_PATTERN}*+({INTEGER_PATTERN}){WHITESPACE_PATTERN}*+\z"
    ).try_cast("bigint")


def leading_number(text: Column) -> Column:
    """Parse the longest prefix that is a finite decimal, defaulting to 0: ``12abc`` is 12 and ``n/a`` is 0.

    This lenient parsing turns placeholders into zeros, so reports use :func:`to_number` instead.
    """
    prefix = _extract_or_null(text, rf"\A\s*+({DECIMAL_PATTERN})")
    prefix_values = transform(
        sequence(length(prefix), lit(1)), lambda n: to_number(left(prefix, n))
    )
    overflow_fallback = get(array_compact(prefix_values), 0)
    return coalesce(
        finite_or_null(prefix.cast("double")),
        overflow_fallback,
        when(text.isNotNull(), 0.0),
    )


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
