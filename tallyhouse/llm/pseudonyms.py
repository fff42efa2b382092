"""Format-preserving pseudonymization of PII using only built-in Spark functions.

Each value is matched by a regex, validated, and encrypted with a keyed permutation over all valid
values of its format, so card numbers still pass the Luhn check and dates remain valid dates.
For a given key, the mapping is one-to-one and deterministic across documents and runs, and needs
no lookup table or shuffle. Anyone with the key can reverse it.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    conv,
    date_add,
    date_diff,
    day,
    element_at,
    floor,
    format_string,
    get,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from tallyhouse.errors import TallyhouseError
from tallyhouse.functions.text import column
from tallyhouse.llm.expressions import let, replace_matches
from tallyhouse.llm.feistel import FeistelCipher
from tallyhouse.llm.texts import get_columns_except
from tallyhouse.operators.frames import pick

_DIGITS = [string.digits]
_START = r"(?<![A-Za-z0-9])"
_END = r"(?![A-Za-z0-9])"
# Avoid matching part of a longer decimal or dot-separated number.
_NUMBER_START = r"(?<!\d\.)"
_NUMBER_END = rf"{_END}(?!\.\d)"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Dates are permuted within the years 1900 to 2099, which have 17 x 4297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
# Each step ends the cycle walk with probability 0.39 or more, so this limit is never reached in practice.
_MAX_CYCLE_WALK_STEPS = 128
# English month names, abbreviated by their first three letters.
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_ABBREVIATIONS = [month[:3] for month in _MONTHS]
_MONTH = "|".join(_MONTHS)
_SHORT_MONTH = "|".join(_MONTH_ABBREVIATIONS)
_YEAR = r"(?:19|20)\d\d"
# (Spark date format, regex, replacement that reorders to year-month-day). The first valid match wins.
_DATE_FORMATS = (
    ("yyyy-MM-dd", rf"({_YEAR})-(\d\d)-(\d\d)", "$1-$2-$3"),
    ("yyyy/MM/dd", rf"({_YEAR})/(\d\d)/(\d\d)", "$1-$2-$3"),
    ("dd.MM.yyyy", rf"(\d\d)\.(\d\d)\.({_YEAR})", "$3-$2-$1"),
    ("MM/dd/yyyy", rf"(\d\d)/(\d\d)/({_YEAR})", "$3-$1-$2"),
    ("dd/MM/yyyy", rf"(\d\d)/(\d\d)/({_YEAR})", "$3-$2-$1"),
    ("d.M.yyyy", rf"{_NUMBER_START}(\d\d?)\.(\d\d?)\.({_YEAR})", "$3-$2-$1"),
    ("M/d/yyyy", rf"(\d\d?)/(\d\d?)/({_YEAR})", "$3-$1-$2"),
    ("d/M/yyyy", rf"(\d\d?)/(\d\d?)/({_YEAR})", "$3-$2-$1"),
    ("MMMM d, yyyy", rf"({_MONTH}) (\d\d?), ({_YEAR})", "$3-$1-$2"),
    ("MMM d, yyyy", rf"({_SHORT_MONTH}) (\d\d?), ({_YEAR})", "$3-$1-$2"),
    ("d MMMM yyyy", rf"(\d\d?) ({_MONTH}) ({_YEAR})", "$3-$2-$1"),
    ("d MMM yyyy", rf"(\d\d?) ({_SHORT_MONTH}) ({_YEAR})", "$3-$2-$1"),
)
_DATE_PATTERN = "|".join(dict.fromkeys(pattern for _, pattern, _ in _DATE_FORMATS))


@dataclass(frozen=True)
class PiiFormat:
    """A PII type (``kind``), its regex, and a ``pseudonym`` function that returns null for invalid values."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _extract_numbers(value: Column, pattern: str = r"\d+") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return aggregate(
        transform(reverse(_extract_numbers(number, r"\d")), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving the first (network) digit and recomputing the check digit."""
    payload = concat(
        substring(value, 1, 1),
        cipher.respell(substring(value, 2, F.length(value) - 2), _DIGITS),
    )
    pseudonym = let(
        payload,
        lambda digits: concat(
            digits, pmod(-_luhn_sum(concat(digits, lit("0"))), lit(10))
        ),
    )
    return when(_luhn_sum(value) % 10 == 0, pseudonym)


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            remainder * when(character > "9", 100).otherwise(10)
            + conv(character, 36, 10).cast("int")
        ) % 97

    rotated = regexp_replace(iban, "^(.{4})(.*)", "$2$1")
    return aggregate(
        regexp_extract_all(rotated, lit(r"\w"), 0), lit(0), update_remainder
    )


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IBAN, preserving the country code and any letters and recomputing the check digits."""

    def build_iban(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
        return concat(country, format_string("%02d", check_digits), account)

    country = substring(value, 1, 2)
    return when(
        _iban_remainder(value) == 1,
        let(cipher.respell(substr(value, lit(5)), _DIGITS), build_iban),
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 001-899 except 666, group 01-99, serial 0001-9999."""

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    area, group, serial = (_extract_numbers(value)[index] for index in range(3))
    symbols = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid, let(cipher.permute(symbols, lit([898, 99, 9999])), format_ssn)
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a phone number, preserving the world zone digit after a leading plus sign."""
    zone_regex = r"^\+\d"
    return concat(
        regexp_extract(value, zone_regex, 0),
        cipher.respell(regexp_replace(value, zone_regex, ""), _DIGITS),
    )


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def select_by_width(*choices: int) -> Column:
        return transform(
            split(value, r"\."),
            lambda octet: element_at(lit(list(choices)), F.length(octet)),
        )

    minimums = select_by_width(0, 10, 100)
    permuted = cipher.permute(
        zip_with(_extract_numbers(value), minimums, lambda a, b: a - b),
        select_by_width(10, 90, 156),
    )
    return array_join(
        zip_with(permuted, minimums, lambda a, b: a + b).cast("array<string>"), "."
    )


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a date, preserving its format. Ambiguous dates with slashes are parsed month first.

    The permutation is repeated (cycle walking) until the new and original days of the month are both
    above 12 or both at most 12. This ensures that a pseudonym parses in the same field order as the
    original, so two different dates never produce the same string.
    """

    def match_format(date_format: str, pattern: str, iso_replacement: str) -> Column:
        reordered = when(
            value.rlike(f"^{pattern}$"), regexp_replace(value, pattern, iso_replacement)
        )
        return struct(lit(date_format).alias("layout"), reordered.alias("day"))

    def parse_date(match: Column) -> Column:
        month = array_position(
            lit(_MONTH_ABBREVIATIONS), regexp_extract(match["day"], "[A-Za-z]{3}", 0)
        )
        return match.withField(
            "day",
            regexp_replace(match["day"], "[A-Za-z]+", month.cast("string")).try_cast(
                "date"
            ),
        )

    def permute_date(date: Column) -> Column:
        day_offset = date_diff(date, start_date)
        radix = _DAY_RADICES[1]
        permuted = cipher.permute(
            array(floor(day_offset / radix), day_offset % radix),
            lit(list(_DAY_RADICES)),
        )
        return let(
            permuted,
            lambda digits: date_add(
                start_date, (digits[0] * radix + digits[1]).cast("int")
            ),
        )

    def cycle_walk(date: Column) -> Column:
        def step(current: Column, iteration: Column) -> Column:
            is_done = (iteration > 1) & ((day(current) > 12) == (day(date) > 12))
            return when(is_done, current).otherwise(permute_date(current))

        return aggregate(sequence(lit(1), lit(_MAX_CYCLE_WALK_STEPS)), date, step)

    def format_date(date: Column, date_format: Column) -> Column:
        return coalesce(
            *[
                when(date_format == fmt, F.date_format(date, fmt))
                for fmt, _, _ in _DATE_FORMATS
            ]
        )

    start_date = lit(_FIRST_DAY).cast("date")
    candidates = transform(
        array(*[match_format(*spec) for spec in _DATE_FORMATS]), parse_date
    )
    return let(
        get(F.filter(candidates, lambda match: match["day"].isNotNull()), 0),
        lambda match: when(
            match.isNotNull(),
            let(
                cycle_walk(match["day"]),
                lambda date: format_date(date, match["layout"]),
            ),
        ),
    )


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving the top-level domain, punctuation and non-ASCII letters."""
    tld_regex = r"\.[A-Za-z]+$"
    alphabets = [string.digits, string.ascii_lowercase, string.ascii_uppercase]
    return concat(
        cipher.respell(regexp_replace(value, tld_regex, ""), alphabets),
        regexp_extract(value, tld_regex, 0),
    )


def _pseudonymize_hex_secret(value: Column, cipher: FeistelCipher) -> Column:
    return cipher.respell(value, [string.digits, "abcdef", "ABCDEF"])


# Every match contains a digit or an at sign. If patterns overlap, the first one listed takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{IsLatin}\d._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
        + _END,
        _pseudonymize_email,
    ),
    PiiFormat(
        "hex_secret",
        r"(?=[a-fA-F]{0,127}+\d)[0-9a-fA-F]{32,128}+" + _END,
        _pseudonymize_hex_secret,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: \d{4}){1,6}(?: \d{1,3})?)"
        + _END,
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        _NUMBER_START
        + r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})"
        + _NUMBER_END,
        _pseudonymize_card,
    ),
    PiiFormat("social_security", r"\d{3}-\d\d-\d{4}" + _NUMBER_END, _pseudonymize_ssn),
    PiiFormat(
        "phone",
        r"(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9](?:[ -]?\d){7,14})"
        + _NUMBER_END,
        _pseudonymize_phone,
    ),
    PiiFormat(
        "ip_address",
        rf"{_NUMBER_START}{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}{_NUMBER_END}",
        _pseudonymize_ip_address,
    ),
    PiiFormat("date", rf"(?=[\dA-Z])(?:{_DATE_PATTERN})(?!\d)", _pseudonymize_date),
)


def pseudonymize(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    *,
    text: str = "text",
    length: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Replace PII throughout each text with pseudonyms derived from the secret ``key``.

    Null and empty texts, values that fail validation, duplicate rows and all other columns are
    preserved. As with any permutation, a value may occasionally map to itself.
    Only dates with a month name or without leading zeros can change length. If ``length`` names a
    column of ``docs``, it is set to the new character count in rows whose text length changed.
    ``report`` names a column, added or replaced, that lists each ``kind`` and ``pseudonym`` in order.
    The key appears in the query plan, so plans and event logs must be protected like the key itself.
    """
    if not key or not formats:
        raise TallyhouseError("pseudonyms need a key and at least one format")
    pii_pattern = f"{_START}(?:{'|'.join(fmt.pattern for fmt in formats)})"

    def pseudonymize_match(value: Column) -> Column:
        candidates = [
            when(
                value.rlike(f"^(?:{fmt.pattern})$"),
                struct(
                    lit(fmt.kind).alias("kind"),
                    fmt.pseudonym(value, FeistelCipher(key, fmt.kind)).alias(
                        "pseudonym"
                    ),
                    value.alias("original"),
                ),
            )
            for fmt in formats
        ]
        return coalesce(*candidates)

    raw_matches = when(
        column(text).rlike("[0-9@]"),
        regexp_extract_all(column(text), lit(pii_pattern), 0),
    )
    matches_df = pick(
        docs,
        row=struct("*"),
        found=coalesce(transform(raw_matches, pseudonymize_match), array()),
    )

    original_text = col("row")[text]
    matches = col("found")
    replacements = transform(
        matches, lambda match: coalesce(match["pseudonym"], match["original"])
    )
    new_text = when(
        size(matches) > 0, replace_matches(original_text, pii_pattern, replacements)
    ).otherwise(original_text)
    updated_columns = {text.lower(): col("new")}
    for field in docs.schema:
        if length and field.name.lower() == length.lower():
            new_length = when(
                F.length("new") != F.length(original_text),
                F.length("new").cast(field.dataType),
            )
            updated_columns[length.lower()] = new_length.otherwise(
                col("row")[field.name]
            )
    column_names = get_columns_except(docs, [report] if report else [])
    columns = [
        updated_columns.get(name.lower(), col("row")[name]).alias(name)
        for name in column_names
    ]
    if report:
        valid_matches = F.filter(matches, lambda match: match["pseudonym"].isNotNull())
        columns.append(
            transform(valid_matches, lambda match: match.dropFields("original")).alias(
                report
            )
        )
    return matches_df.withColumn("new", new_text).select(*columns)
