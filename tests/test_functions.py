"""Tests for column expressions, mostly checked against pure-Python equivalents."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from math import nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from tallyhouse.errors import SpecError
from tallyhouse.functions.casts import safe_cast
from tallyhouse.functions.json_text import is_json_object, json_string
from tallyhouse.functions.lists import list_items
from tallyhouse.functions.numbers import leading_number, to_integer, to_number
from tallyhouse.functions.text import (
    apply_transforms,
    like_ignoring_ascii_case,
    normalize_header,
    replace_markers,
)
from tallyhouse.functions.times import timestamp_or_now, format_timestamp, to_time
from tests.support import plain
from tests.support.awkward import TIMESTAMP_STRINGS, VALUES
from tests.support.frames import frame, collect_column_values

few_large_examples = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def text_lists(alphabet: str) -> st.SearchStrategy:
    return st.lists(
        st.text(alphabet, max_size=7), min_size=60, max_size=120, unique=True
    )


@pytest.fixture(scope="module")
def apply(spark):
    def apply_to_values(column_fn, values, data_type="string"):
        return collect_column_values(
            frame(spark, f"x {data_type}", [[value] for value in values]),
            column_fn(col("x")),
        )

    return apply_to_values


@few_large_examples
@given(text_lists("019+-.eE d\t\xa0"))
def test_number_parsing_matches_python(apply, texts):
    texts = texts + VALUES
    assert apply(to_number, texts) == [plain.number(text) for text in texts]
    assert apply(to_integer, texts) == [plain.integer(text) for text in texts]


def test_leading_number_parses_longest_finite_prefix(apply):
    cases = {
        "12abc": 12,
        " \t-.5e1x": -5,
        "1e": 1,
        "1e999": 1e99,
        "\xa07": 0,
        "Not Available": 0,
        "": 0,
        None: None,
    }
    assert apply(leading_number, cases) == list(cases.values())


@few_large_examples
@given(text_lists("aZß ǆİ'3\t\xa0é模"))
def test_string_transforms_match_python(apply, texts):
    chains = {
        "strip": str.strip,
        "Title": str.title,
        " upper|LOWER ": lambda text: text.upper().lower(),
    }
    results = apply(
        lambda x: array(*[apply_transforms(x, chain) for chain in chains]), texts
    )
    assert results == [
        [transform(text) for transform in chains.values()] for text in texts
    ]


def test_unknown_transform_raises_spec_error(spark):
    with pytest.raises(SpecError, match="reverse"):
        apply_transforms(col("x"), "strip|reverse")


def test_headers_are_normalized(apply):
    assert apply(normalize_header, [" Body  Mass (g)\t", ""]) == ["body__mass_g", ""]


def test_markers_are_replaced_literally_and_non_recursively(apply):
    replacements = [
        (lit("{%1}"), lit("{%2}")),
        (lit("{%2}"), lit("%s $1\\")),
        (lit(None), lit("never")),
    ]
    texts = ["{%1} {%2} {%1}", "100% %1$s{%1}", "", None]
    assert apply(lambda x: replace_markers(x, *replacements), texts) == [
        "{%2} %s $1\\ {%2}",
        "100% %1$s{%2}",
        "",
        None,
    ]


def test_like_ignores_only_ascii_case_and_has_no_escape_character(apply):
    texts = ["K\\🙂", "k\\\n", "\N{KELVIN SIGN}\\x", "k\\"]
    assert apply(lambda x: like_ignoring_ascii_case(x, "K\\_"), texts) == [
        True,
        True,
        False,
        False,
    ]


def test_to_time_parses_three_formats_to_utc(apply):
    assert apply(lambda x: format_timestamp(to_time(x)), TIMESTAMP_STRINGS) == [
        plain.normalize_timestamp(text) for text in TIMESTAMP_STRINGS
    ]


def test_timestamp_or_now_returns_given_or_current_time(apply):
    assert apply(lambda _: timestamp_or_now("2025-10-30T16:35:00+02:00"), [""]) == [
        datetime(2025, 10, 30, 14, 35)
    ]
    [now] = apply(lambda _: timestamp_or_now(), [""])
    assert abs(now.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


@pytest.mark.parametrize(
    ("from_type", "to_type", "values", "converted"),
    [
        ("double", "bigint", [3.7, -3.7, nan, 1e30], [3, -3, None, None]),
        ("string", "bigint", ["3.7", " 3 "], [None, 3]),
        ("boolean", "string", [True, False, None], ["True", "False", None]),
        ("boolean", "double", [True, False], [1.0, 0.0]),
        ("double", "string", [0.5, nan], ["0.5", None]),
        ("string", "boolean", ["Yes", "No", "."], [True, False, None]),
        (
            "timestamp",
            "timestamp_ntz",
            [datetime(2025, 10, 26, 1, 30, tzinfo=UTC)],
            [datetime(2025, 10, 26, 1, 30)],
        ),
    ],
)
def test_safe_cast(apply, from_type, to_type, values, converted):
    assert (
        apply(lambda x: safe_cast(x, from_type, to_type), values, from_type)
        == converted
    )


@few_large_examples
@given(text_lists('\\"u01F\x1f\x0b\n\x7f/é🙂'))
def test_json_string_matches_json_dumps(apply, texts):
    assert apply(json_string, texts) == [
        json.dumps(text, ensure_ascii=False) for text in texts
    ]


def test_is_json_object_requires_single_well_formed_object(apply):
    # The invalid documents are synthetic test data.
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    invalid = [
        "",
        "[]",
        '"{}"',
        '{"a": 1',
        "{} x",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    assert apply(is_json_object, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_list_items_parses_literals_of_any_length(apply):
    long_list = ["it's"] * 20_000
    assert apply(list_items, ["[ 'a' , '']", "[]", "['a' 'b']", str(long_list)]) == [
        ["a", ""],
        [],
        None,
        long_list,
    ]
