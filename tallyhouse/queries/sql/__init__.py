"""DuckDB SQL reference implementations of the queries, run against the tables in a data folder.

Each file is named after the query it implements. Two macros reduce repetition:
``stripped(column)`` and ``as_number(column)``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x85]*"
_DECIMAL_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"

_SQL_MACROS = {
    "stripped": f"regexp_extract({{}}, '(?s)^{_WHITESPACE_PATTERN}(.*?){_WHITESPACE_PATTERN}$', 1)",
    "as_number": (
        f"nullif(nullif(TRY_CAST(regexp_extract({{}}, '^{_WHITESPACE_PATTERN}({_DECIMAL_PATTERN}){_WHITESPACE_PATTERN}$', 1) AS DOUBLE), "
        "'inf'), '-inf')"
    ),
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)")


def load_sql_statements() -> dict[str, str]:
    """Load the available SQL statements with macros expanded, keyed by query name."""
    raw_sql = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__package__).iterdir()
        if file.name.endswith(".sql")
    }
    return {
        name: _MACRO_CALL_PATTERN.sub(
            lambda match: _SQL_MACROS[match[1]].format(match[2]), raw_sql[name]
        )
        for name in sorted(raw_sql)
    }
