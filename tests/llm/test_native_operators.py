"""Tests for pseudonymization, sketches and corpus mixing. All personal data and keys are synthetic."""

from __future__ import annotations

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, explode, expr, lit

from tallyhouse.llm import mixing
from tallyhouse.llm.feistel import FeistelCipher
from tallyhouse.llm.pseudonyms import pseudonymize
from tallyhouse.llm.sketches import BottomKSketch
from tests.support.frames import frame, collect_sorted_rows, collect_column_values
from tests.support.plans import get_physical_plan

CARD_NUMBERS = ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"]
IBANS = [
    "DE89370400440532013000",
    "DE89 3704 0044 0532 0130 00",
    "GB82 WEST 1234 5698 7654 32",
]
PHONES = ["+1 (202) 555-0143", "202.555.0143", "+44 20 7946 0958"]
DATES = {
    "2024-02-29": "%Y-%m-%d",
    "29.02.2024": "%d.%m.%Y",
    "02/29/2024": "%m/%d/%Y",
    "29/02/2024": "%d/%m/%Y",
}
# Variable-width dates. With a day of 12 or less, the day-first slash format would be parsed as month-first.
LOOSE_DATES = {
    "February 29, 2024": "%B %d, %Y",
    "Feb 29, 2024": "%b %d, %Y",
    "29 February 2024": "%d %B %Y",
    "29 Feb 2024": "%d %b %Y",
    "29.2.2024": "%d.%m.%Y",
    "2/29/2024": "%m/%d/%Y",
    "29/2/2024": "%d/%m/%Y",
}
OTHER_PII = [
    "078-05-1120",
    "192.0.2.255",
    "Zoé.b+7@mail.example.org",
    "0123456789abcdef" * 2,
]
NON_PII = [
    *(
        "4111111111111112",
        "DE00370400440532013000",
        "666-05-1120",
        "2023-02-29",
        "256.1.1.1",
        "1.2.3.4.5",
    ),
    *(
        "Version 2.0.",
        "0.4111111111111111",
        "x4111111111111111",
        "a@b",
        "in 1999, 12 of 300",
        "+",
        "a" * 99_999 + "1",
    ),
    *(
        "February 30, 2024",
        "31 Apr 1999",
        "May 2024",
        "5 Mayors 2024",
        "13/13/2024",
        "7.1.2.2024",
        "March 5, 20245",
    ),
]


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def pseudonym_of(spark) -> dict[str, str]:
    values = [
        *CARD_NUMBERS,
        *IBANS,
        *PHONES,
        *DATES,
        *LOOSE_DATES,
        *OTHER_PII,
        *NON_PII,
    ]
    values += [
        str(date(1900, 1, 1) + timedelta(days))
        for days in (*range(0, 73_049, 400), 73_048)
    ]
    docs = frame(
        spark,
        "value string, text string",
        [(value, f"{value} <is> {value}.") for value in values],
    )
    replacements = {
        value: text[:-1].split(" <is> ")
        for value, text in pseudonymize(docs, "key").collect()
    }
    assert all(first == second for first, second in replacements.values())
    return {value: first for value, (first, _) in replacements.items()}


def test_pseudonymize_changes_values_and_preserves_format(pseudonym_of):
    def to_format_mask(text: str) -> str:
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))

    for value in (*CARD_NUMBERS, *IBANS, *PHONES, *DATES, *OTHER_PII):
        assert pseudonym_of[value] != value and to_format_mask(
            pseudonym_of[value]
        ) == to_format_mask(value)
    assert len(set(pseudonym_of.values())) == len(pseudonym_of)


def test_values_that_fail_validation_are_unchanged(pseudonym_of):
    assert [value for value in NON_PII if pseudonym_of[value] != value] == []


def test_pseudonyms_are_valid_values(pseudonym_of):
    for card in CARD_NUMBERS:
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2))
            for i, digit in enumerate(extract_digits(pseudonym_of[card])[::-1])
        )
        assert sum(map(int, luhn_digits)) % 10 == 0
    for iban in IBANS:
        compact = pseudonym_of[iban].replace(" ", "")
        assert (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        )
    for value in pseudonym_of.keys() - NON_PII:
        if re.fullmatch(r"\d{4}-\d\d-\d\d", value):
            assert 1900 <= date.fromisoformat(pseudonym_of[value]).year <= 2099
    assert ipaddress.ip_address(pseudonym_of["192.0.2.255"]).version == 4


def test_pseudonyms_are_consistent_across_formats(pseudonym_of):
    for first, second, _ in (CARD_NUMBERS, IBANS, PHONES):
        assert extract_digits(pseudonym_of[first]).endswith(
            extract_digits(pseudonym_of[second])
        )
    assert (
        len(
            {
                datetime.strptime(pseudonym_of[value], fmt)
                for value, fmt in DATES.items()
            }
        )
        == 1
    )


def test_variable_width_dates_map_to_same_date_and_preserve_format(pseudonym_of):
    days = {
        datetime.strptime(pseudonym_of[value], fmt).date()
        for value, fmt in LOOSE_DATES.items()
    }
    assert days == {date.fromisoformat(pseudonym_of["2024-02-29"])}


def test_slash_date_pseudonyms_preserve_day_month_order(spark):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(120)]
    texts = [f"{day:%m/%d/%Y}" for day in days] + [
        f"{day:%d/%m/%Y}" for day in days if day.day > 12
    ]
    pseudonyms = dict(
        pseudonymize(
            frame(spark, "value string, text string", zip(texts, texts)), "key"
        ).collect()
    )
    assert len(set(pseudonyms.values())) == len(texts) and all(
        old != new for old, new in pseudonyms.items()
    )
    assert [
        old
        for old, new in pseudonyms.items()
        if (int(old[:2]) > 12) != (int(new[:2]) > 12)
    ] == []


def test_length_column_is_updated_when_text_length_changes(spark):
    texts = [f"née le {day} September 1980" for day in range(1, 20)]
    docs = frame(
        spark,
        "text string, N_chars bigint",
        [*((text, len(text)) for text in texts), ("x 1", 7), (None, 7)],
    )
    result = pseudonymize(docs, "key", length="n_chars")
    rows = result.collect()
    assert result.dtypes == docs.dtypes and [size for _, size in rows[:-2]] != [
        len(text) for text in texts
    ]
    assert all(len(text) == size for text, size in rows[:-2]) and rows[-2:] == [
        ("x 1", 7),
        (None, 7),
    ]


def test_feistel_keys_produce_distinct_permutations_of_full_domain(spark):
    symbols = expr("array(id % 7, id DIV 7 % 10, id DIV 70)")
    radices = lit([7, 10, 3])
    domain = collect_column_values(spark.range(210), symbols)
    perm_a, perm_b = (
        collect_column_values(
            spark.range(210), FeistelCipher(key, "test").permute(symbols, radices)
        )
        for key in "ab"
    )
    assert sorted(perm_a) == sorted(perm_b) == sorted(domain)
    assert domain != perm_a != perm_b


def numbered_words(start: int, stop: int):
    return lit(" ".join(f"w{number}" for number in range(start, stop)))


def test_sketches_estimate_resemblance_containment_and_cardinality(spark):
    bottom_k = BottomKSketch(k=512)
    spans = {
        "a": (0, 6004),
        "b": (3000, 12_004),
        "few": (0, 14),
        "fewer": (0, 9),
        "none": (0, 0),
    }
    df = spark.range(1).select(
        *[
            bottom_k.sketch(numbered_words(*span)).alias(name)
            for name, span in spans.items()
        ]
    )
    a, b, few, fewer, none = map(col, spans)
    metrics = (
        bottom_k.resemblance,
        bottom_k.containment,
        lambda sketch, _: bottom_k.distinct_shingles(sketch),
    )
    estimates = df.select(
        *[
            array(*[fn(*pair) for fn in metrics])
            for pair in ((a, b), (fewer, few), (none, none))
        ]
    )
    assert estimates.first() == (
        pytest.approx([0.25, 0.5, 6000], rel=0.2),
        [0.5, 1, 5],
        [1, 1, 0],
    )


def test_merged_sketches_of_overlapping_parts_equal_full_sketch(spark):
    bottom_k = BottomKSketch(k=16)
    parts = [
        bottom_k.sketch(numbered_words(start, start + 104)) for start in (0, 100, 200)
    ]
    expected, merged = (
        spark.range(1)
        .select(bottom_k.sketch(numbered_words(0, 304)), bottom_k.merge(*parts))
        .first()
    )
    parts_df = spark.range(2).select(
        lit(None).cast("int").alias("hash"), explode(array(*parts)).alias("sketch")
    )
    assert len(expected) == 16 and merged == expected
    assert collect_sorted_rows(bottom_k.merge_by(parts_df, ["hash"])) == [
        (None, expected)
    ]


def test_mix_approximates_targets_regardless_of_partitioning(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id < 1000, 'rare', if(id < 9000, 'mid', NULL)) AS source"
    )
    weighted = mixing.assign_weights_by_name(
        mixing.compute_source_sizes(docs, lit(1)), {"rare": 6, "mid": 3}, others=1.0
    )
    plan = mixing.plan_mix(weighted, share=1.0, max_repeats=4)
    targets = [(None, 4000), ("mid", 12_000), ("rare", 4000)]
    assert collect_sorted_rows(plan, "source", "target") == targets

    mixed = mixing.mix_corpus(docs, plan)
    assert dict(mixed.groupBy("source").count().collect()) == pytest.approx(
        dict(targets), rel=0.04
    )
    assert (
        collect_sorted_rows(mixed)
        == collect_sorted_rows(mixing.mix_corpus(docs.repartition(7), plan))
        != collect_sorted_rows(mixing.mix_corpus(docs, plan, seed=1))
    )

    texts = pseudonymize(mixed.withColumn("text", col("source")), "key")
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        get_physical_plan(texts.select(BottomKSketch().sketch(col("text")))),
    )
