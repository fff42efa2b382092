"""Parse list literals stored as strings, such as ``['yes', "it's so"]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    regexp_extract_all,
    substring,
    transform,
    when,
)

_ITEM_PATTERN = r"""(?:'[^'\\]*+'|"[^"\\]*+")"""
_LIST_PATTERN = (
    rf"\A *+\[ *+(?:{_ITEM_PATTERN} *+(?:, *+{_ITEM_PATTERN} *+)*+)?+\] *+\z"
)


def is_list_literal(text: Column) -> Column:
    """Return whether the text is a bracketed list of quoted items containing no backslashes."""
    return text.rlike(_LIST_PATTERN)


def list_items(text: Column) -> Column:
    """Parse a list literal into an array of unquoted items, or return null if it is invalid."""
    quoted_items = when(
        is_list_literal(text), regexp_extract_all(text, lit(_ITEM_PATTERN), 0)
    )
    return transform(quoted_items, lambda item: substring(item, 2, length(item) - 2))
