"""Timestamp functions. Values are UTC, stored as ``timestamp_ntz`` to be independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, make_dt_interval, substring

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_PATTERN = r"(?:[01][0-9]|2[0-3])"
_TIME_PATTERN = rf"{_HOUR_PATTERN}:[0-5][0-9]:[0-5][0-9]"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?: {_TIME_PATTERN}(?:[+-]{_HOUR_PATTERN}[0-5][0-9])?|T{_TIME_PATTERN}Z)\z"
_NAIVE_TIMESTAMP_LENGTH = len("2025-10-30 14:35:00")


def to_time(text: Column) -> Column:
    """Parse ``2025-10-30 14:35:00[+0200]`` or ``2025-10-30T14:35:00Z`` to UTC, returning null for other input."""
    local_time = F.when(
        text.rlike(_TIMESTAMP_PATTERN), substring(text, 1, _NAIVE_TIMESTAMP_LENGTH)
    ).try_cast("timestamp_ntz")
    utc_offset = substring(text, _NAIVE_TIMESTAMP_LENGTH + 1, 5)
    offset_hhmm = F.when(length(utc_offset) == 5, utc_offset.try_cast("int")).otherwise(
        0
    )
    return local_time - make_dt_interval(
        hours=(offset_hhmm / 100).cast("int"), mins=offset_hhmm % 100
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``YYYY-MM-DD hh:mm:ss``."""
    return substring(timestamp.cast("string"), 1, _NAIVE_TIMESTAMP_LENGTH)


def timestamp_or_now(when: datetime | str | None = None) -> Column:
    """Return ``when`` as a UTC timestamp literal, defaulting to now. Naive values are assumed to be UTC."""
    timestamp = (
        datetime.fromisoformat(when)
        if isinstance(when, str)
        else when or datetime.now(UTC)
    )
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat(" ", "seconds")).cast("timestamp_ntz")
