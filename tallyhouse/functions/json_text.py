"""JSON serialization and validation."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    from_json,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    substring,
    to_json,
    transform,
    when,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_END_SENTINEL = "end of the document"


def json_string(text: Column) -> Column:
    """Serialize text as a JSON string, byte-identical to ``json.dumps(text, ensure_ascii=False)``."""
    json_array = to_json(array(text))
    quoted = substring(json_array, 2, length(json_array) - 2)
    tokens = regexp_extract_all(quoted, lit(r"\\u[0-9A-F]{4}|\\.|[^\\]+"), 0)
    normalized_tokens = transform(
        tokens,
        lambda token: when(token.startswith("\\"), lower(token)).otherwise(token),
    )
    return array_join(normalized_tokens, "")


def json_object(**members: Column) -> Column:
    """Serialize string columns as ``{"a": "x", "b": "y"}``, with fixed spacing so it can be used as a key."""
    pairs = [
        concat(lit(f"{json.dumps(name)}: "), json_string(text))
        for name, text in members.items()
    ]
    return concat(lit("{"), concat_ws(", ", *pairs), lit("}"))


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one valid JSON object.

    Spark stops parsing after the first value and ignores trailing content. Wrapping the text in
    an array, followed by a sentinel, forces it to parse the entire input.
    """
    items = from_json(
        concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return text.rlike(r"\A\s*+\{") & get(items, 1).eqNullSafe(_END_SENTINEL)
