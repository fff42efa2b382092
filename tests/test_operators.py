"""Tests for the generic DataFrame operators, checked against plain Python reference results."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, count, desc, when

from tallyhouse import EVALUATION
from tallyhouse.errors import SpecError
from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.operators.dedupe import keep_first, keep_last
from tallyhouse.operators.graph import find_shortest_paths
from tallyhouse.operators.keys import resolve_ids
from tallyhouse.operators.merge import update_by_key, upsert
from tallyhouse.operators.nested import explode_json_leaves
from tallyhouse.operators.numbering import (
    assign_row_numbers,
    with_lag_columns,
    with_rank,
)
from tallyhouse.operators.pairing import find_name_column
from tallyhouse.runtime.session import settings_of
from tests.support.brute_force import leaves
from tests.support.frames import assert_same_rows, frame, collect_sorted_rows

STORED_SCHEMA = "id bigint, name string, value string, note string"
INCOMING_SCHEMA = "n int, name string, value string, note string"


@pytest.mark.parametrize("partitions", ["1", "7", "60"])
def test_row_numbers_are_consecutive_for_any_partition_count(spark, partitions):
    keys = random.Random(1).sample(range(10_000), 500)
    df = frame(spark, "key int", [[key] for key in keys])
    with settings_of(spark, {"spark.sql.shuffle.partitions": partitions}):
        numbered = assign_row_numbers(
            df, [desc("key")], after=100, where=when(col("key") % 3 > 0, True)
        )

    selected_keys = sorted((key for key in keys if key % 3), reverse=True)
    assert numbered.count == len(selected_keys)
    assert dict(numbered.rows.collect()) == dict.fromkeys(keys) | {
        key: n for n, key in enumerate(selected_keys, 101)
    }


def test_assign_row_numbers_handles_empty_input(spark):
    numbered = assign_row_numbers(frame(spark, "key int", []), ["key"])
    assert (numbered.count, numbered.rows.collect()) == (0, [])


def test_rank_and_lag_are_correct_across_partitions(spark):
    rng = random.Random(2)
    data = [(n, rng.choice("aaaab"), float(rng.randint(0, 5))) for n in range(200)]
    df = frame(spark, "n int, g string, score double", data)

    expected_ranks = [
        (*row, 1 + sum(g == row[1] and score > row[2] for _, g, score in data))
        for row in data
    ]
    assert (
        collect_sorted_rows(with_rank(df, ["g"], "score", "n", "place"))
        == expected_ranks
    )
    expected_lags = [
        (*row, max((n for n, g, _ in data[: row[0]] if g == row[1]), default=None))
        for row in data
    ]
    assert (
        collect_sorted_rows(with_lag_columns(df, ["g"], ["n"], before="n"))
        == expected_lags
    )


@pytest.mark.parametrize(
    ("kind", "values"), [("string", ["x", "y"]), ("double", [1.0, 2.0])]
)
def test_keep_first_and_keep_last_preserve_nulls(spark, kind, values):
    x, y = values
    df = frame(
        spark,
        f"n int, key string, value {kind}",
        [(3, None, None), (1, None, x), (2, "a", y)],
    )
    assert collect_sorted_rows(keep_first(df, ["key"], ["n"])) == [
        (1, None, x),
        (2, "a", y),
    ]
    assert collect_sorted_rows(keep_last(df, ["key"], ["n"], copies=count("*"))) == [
        (2, "a", y, 1),
        (3, None, None, 2),
    ]


def test_resolve_ids_reuses_lowest_id_or_assigns_new_ids_in_first_seen_order(spark):
    existing_df = frame(
        spark, STORED_SCHEMA, [{"id": 9, "name": "a"}, {"id": 4, "name": "a"}]
    )
    incoming_df = frame(
        spark,
        "n int, name string",
        [(1, "z"), (2, "a"), (3, None), (4, "z"), (5, None)],
    )
    resolved = resolve_ids(incoming_df, existing_df, ["name"], ["n"], highest_id=9)
    assert collect_sorted_rows(resolved.rows) == [
        (1, "z", 10, True),
        (2, "a", 4, False),
        (3, None, 11, True),
    ]


def test_update_by_key_overwrites_with_null_and_never_inserts(spark):
    existing_df = frame(
        spark,
        STORED_SCHEMA,
        [(1, "a", "old", "n"), (2, "a", "old", "n"), (3, None, "old", "n")],
    )
    updates_df = frame(
        spark,
        "name string, value string, extra int",
        [("a", None, 1), (None, "x", 1), ("b", "x", 1)],
    )
    assert collect_sorted_rows(update_by_key(existing_df, updates_df, ["name"])) == [
        (1, "a", None, "n", True),
        (2, "a", None, "n", True),
        (3, None, "old", "n", False),
    ]


@pytest.mark.parametrize("lowest_id_only", [False, True])
def test_upsert_matches_row_by_row_reference(spark, lowest_id_only):
    rng = random.Random(3)
    target_rows = [
        [n * 2, rng.choice([*"abcd", None]), "old", "kept"] for n in range(1, 9)
    ]
    incoming_rows = [
        (n, rng.choice([*"cdefg", None]), rng.choice([f"v{n}", None]), "new")
        for n in range(30)
    ]
    merged_df = upsert(
        frame(spark, STORED_SCHEMA, target_rows),
        frame(spark, INCOMING_SCHEMA, incoming_rows),
        ["name"],
        ["n"],
        ["value"],
        ids_after=16,
        lowest_id_only=lowest_id_only,
    )

    for _, name, value, note in incoming_rows:
        matches = [row for row in target_rows if name is not None and row[1] == name]
        for row in matches[:1] if lowest_id_only else matches:
            row[2] = value
        if not matches:
            target_rows.append([target_rows[-1][0] + 1, name, value, note])
    assert_same_rows(merged_df.drop("action"), target_rows)
    assert (
        Counter(action for (action,) in collect_sorted_rows(merged_df, "action"))[
            "inserted"
        ]
        == len(target_rows) - 8
    )


def test_conform_to_schema_renames_casts_adds_and_drops_columns(spark):
    df = frame(
        spark, "type string, datashape_id string, Source string", [("Test", "x", "s")]
    )
    assert collect_sorted_rows(conform_to_schema(df, EVALUATION["dataset"])) == [
        (None, None, None, None, "Test", None)
    ]
    with pytest.raises(SpecError, match="none of the columns"):
        conform_to_schema(df.select("Source"), EVALUATION["dataset"])


def test_shortest_paths_in_long_cycle_with_shortcut(spark):
    edges = [(n, (n + 1) % 12) for n in range(12)] + [(0, 3), (0, 3), (20, 20)]
    depths, frontier, depth = {}, set(edges), 1
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier = {
            (a, d) for a, b in frontier for c, d in edges if b == c
        } - depths.keys()
        depth += 1
    paths_df = find_shortest_paths(frame(spark, "source int, target int", edges))
    assert collect_sorted_rows(paths_df) == sorted(
        (*pair, depth) for pair, depth in depths.items()
    )


def test_explode_json_leaves_handles_deep_nesting(spark):
    document = {"flat": "[1]"}
    for level in range(8):
        document = {"in": [document, level, None, {}], "on": level > 3}
    leaves_df = explode_json_leaves(
        frame(spark, "text string", [[json.dumps(document)]]), [], "text"
    )
    expected = [
        ("_".join(path), leaf_type, text or str(int(number)))
        for path, leaf_type, text, number in leaves(document)
    ]
    assert_same_rows(leaves_df.select("name", "leaf_type", "value"), expected)


def test_find_name_column_returns_first_candidate_matching_enough_tools(spark):
    tools_df = frame(spark, "name string", [[name] for name in "abcd"])
    results_df = frame(
        spark,
        "family string, Tool string, LLM string, model string",
        ["aaaa", ("b", "x", " a", "b")],
    )
    assert find_name_column(results_df, tools_df) == "LLM"
    assert find_name_column(results_df.select("family", "Tool"), tools_df) is None
    assert find_name_column(results_df.select("family"), tools_df) is None
