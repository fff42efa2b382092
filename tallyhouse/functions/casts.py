"""Cast values from their source type to the target column type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, unix_micros, when

from tallyhouse.functions.numbers import nan_to_null, to_integer, to_number
from tallyhouse.functions.times import to_time

_STRING_PARSERS = {"bigint": to_integer, "double": to_number, "timestamp_ntz": to_time}


def safe_cast(value: Column, from_type: str, to_type: str) -> Column:
    """Cast between two Spark SQL types, returning null for values that cannot be converted.

    Cast to an integer, the number 3.7 becomes 3, but the string ``3.7`` becomes null. Booleans become
    1 and 0 as numbers, ``True`` and ``False`` as strings.
    """
    if from_type == to_type:
        return value
    if from_type == "string" and to_type in _STRING_PARSERS:
        return _STRING_PARSERS[to_type](value)
    if (from_type, to_type) == ("boolean", "string"):
        return when(value, "True").when(~value, "False")
    if (from_type, to_type) == ("timestamp", "timestamp_ntz"):
        since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(value)
        return lit("1970-01-01").cast(to_type) + since_epoch
    if from_type in ("float", "double"):
        value = nan_to_null(value)
    return value.try_cast(to_type)
