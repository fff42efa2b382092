"""Column functions for cleaning and matching text. Null inputs produce null outputs."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    initcap,
    isnotnull,
    lit,
    lower,
    printf,
    regexp_extract_all,
    replace,
    substr,
    transform,
    translate,
    upper,
    xxhash64,
)

from tallyhouse.errors import SpecError

# Unicode whitespace, as a regex class and as a string. Excludes four extra separators that str.isspace accepts.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
WHITESPACE_CHARS = "".join(
    character
    for character in map(chr, range(0x3001))
    if character.isspace() and character not in "\x1c\x1d\x1e\x1f"
)

_CASED_CHAR_CLASS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def column(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, whereas ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def title(text: Column) -> Column:
    """Capitalize each run of letters: ``o'neil 3b`` becomes ``O'Neil 3B``, unlike ``initcap``."""
    tokens = regexp_extract_all(
        text, lit(f"[{_CASED_CHAR_CLASS}]+|[^{_CASED_CHAR_CLASS}]+"), 0
    )
    return array_join(transform(tokens, initcap), "")


TRANSFORMS: dict[str, Callable[[Column], Column]] = {
    "strip": strip,
    "lower": lower,
    "upper": upper,
    "title": title,
}


def parse_transform_chain(chain: str) -> list[str]:
    """Parse a chain such as ``"strip | Lower"`` into names, validating them against ``TRANSFORMS``."""
    names = [name.strip().lower() for name in chain.split("|")]
    for name in names:
        if name not in TRANSFORMS:
            raise SpecError(
                f"unknown transform {name!r}; choose from {', '.join(TRANSFORMS)}"
            )
    return names


def apply_transforms(text: Column, chain: str) -> Column:
    """Apply a chain of transforms from left to right."""
    for name in parse_transform_chain(chain):
        # The substr stops Spark from optimizing lower(upper(x)) to lower(x), which differs for "ß" (U+00DF).
        text = TRANSFORMS[name](substr(text, lit(1)))
    return text


def normalize_header(header: Column) -> Column:
    """Normalize a header to snake case, e.g. ``" Body Mass (g)"`` becomes ``body_mass_g``."""
    return translate(lower(strip(header)), " ()", "_")


def remove(text: Column | str, substring: str) -> Column:
    """Remove every occurrence of ``substring``."""
    return replace(text, lit(substring), lit(""))


def add_prefix(prefix: str, text: Column | str) -> Column:
    return concat(lit(prefix), text)


def like_ignoring_ascii_case(text: Column | str, pattern: str) -> Column:
    """Match a SQL ``LIKE`` pattern, ignoring case for ASCII letters only and with no escape character."""
    case_mapping = (string.ascii_uppercase, string.ascii_lowercase)
    return translate(text, *case_mapping).like(
        pattern.translate(str.maketrans(*case_mapping)).replace("\\", "\\\\")
    )


def replace_markers(text: Column, *replacements: tuple[Column, Column]) -> Column:
    """Replace every occurrence of each marker with its value, without rescanning substituted values.

    Markers must be delimited, like ``{NAME}``. Null markers are ignored.
    """

    def escape_percent(col: Column) -> Column:
        return replace(col, lit("%"), lit("%%"))

    format_string = escape_percent(text)
    for arg_index, (marker, _) in enumerate(replacements, 1):
        format_string = replace(
            format_string,
            coalesce(escape_percent(marker), lit("")),
            lit(f"%{arg_index}$s"),
        )
    return printf(format_string, *[value for _, value in replacements])


def fingerprint(*columns: str) -> dict[str, Column]:
    """Return a 128-bit hash as two columns, for use as a join key in place of long strings."""
    not_null_flags = [isnotnull(name) for name in columns]
    return {
        f"fingerprint_{seed}": xxhash64(lit(seed), *not_null_flags, *columns)
        for seed in (1, 2)
    }
