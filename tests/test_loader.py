"""Tests for loading data with mapping specs."""

from __future__ import annotations

from math import nan
from pathlib import Path

import pytest

from tallyhouse import EVALUATION, CsvFiles, Rows, load
from tallyhouse.errors import IntegrityError, LoadError, SpecError
from tallyhouse.jobs import specs
from tallyhouse.plans import MappingSpec
from tallyhouse.schema.results import LONG_RESULTS_DDL
from tests.support.frames import (
    create_files_df,
    populate_warehouse,
    frame,
    collect_sorted_rows,
)

NAME_COLUMN_SPEC = {"name": {"from": "a"}}


def source(spark, columns_ddl: str, *rows) -> Rows:
    return Rows(
        frame(
            spark, f"n int, {columns_ddl}", [(n, *row) for n, row in enumerate(rows)]
        ),
        ["n"],
    )


def create_long_result_rows(spark, *rows) -> Rows:
    return Rows(frame(spark, LONG_RESULTS_DDL, rows), ["row_no"])


@pytest.fixture
def stocked(warehouse):
    return populate_warehouse(
        warehouse,
        metric=[{"id": 1, "name": "acc", "type_spec": "q"}],
        observation=[
            {"id": 1, "name": "run"},
            {"id": 2, "name": "twice"},
            {"id": 3, "name": "twice"},
        ],
        element=[{"id": 7, "name": "known"}],
        measure=[
            {
                "id": 40,
                "observation_id": 1,
                "metric_id": 1,
                "measurand_id": 7,
                "value": "0",
                "error": "e",
            }
        ],
    )


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"table": "tools"}, "unknown table"),
        ({"mode": "merge"}, "unknown mode"),
        ({"mode": "upsert"}, "needs a key"),
        ({"mode": "upsert", "key": ["version"]}, "does not map"),
        (
            {
                "mode": "upsert",
                "key": ["name"],
                "columns": {**NAME_COLUMN_SPEC, "id": {"from": "n"}},
            },
            "id as its key",
        ),
        ({"pre_dedupe_on": ["version"]}, "does not map"),
        ({"dedupe": ["name"]}, "unknown keys"),
        ({"columns": {}}, "no columns"),
        ({"columns": {"Name": {"from": "a"}}}, "no column 'Name'"),
        ({"columns": {"name": "a"}}, "must be a mapping"),
        ({"columns": {"name": {"copy": "a"}}}, "unknown keys"),
        ({"columns": {"name": {"transform": "strip"}}}, "needs one of"),
        (
            {"columns": {"name": {"from": "a", "transform": "trim"}}},
            "unknown transform",
        ),
        ({"columns": {"name": {"from": "a", "as_type": "date"}}}, "unknown type"),
        (
            {"columns": {"name": {"lookup": {"table": "x", "get": "id"}}}},
            "unknown table",
        ),
        (
            {"columns": {"name": {"lookup": {"table": "element", "get": "data"}}}},
            "no column 'data'",
        ),
    ],
)
def test_invalid_spec_raises_spec_error(changes, message):
    with pytest.raises(SpecError, match=message):
        MappingSpec.of(
            {"table": "tool", "columns": NAME_COLUMN_SPEC, **changes}, EVALUATION
        )


def test_source_column_matching_is_case_sensitive(spark, warehouse):
    with pytest.raises(SpecError, match="no column 'a'"):
        load(
            warehouse,
            source(spark, "A string", ["x"]),
            {"table": "tool", "columns": NAME_COLUMN_SPEC},
        )


def test_column_rules_copy_compute_transform_and_cast(spark, warehouse):
    columns = {
        "name": {
            "from": ["absent", "Model.Name"],
            "const": "loses to from",
            "transform": "strip|title",
        },
        "source": {"expr": "concat(row['Model.Name'], '/', size)"},
        "version": {"from": "size", "as_type": "int"},
        "licensing": {"from": "absent", "default": "Proprietary"},
    }
    rows = source(
        spark, "`Model.Name` string, size double", (" o'neil 3b", 3.7), ("x", nan)
    )
    result = load(
        warehouse, rows, {"_note": "ignored", "table": "tool", "columns": columns}
    )
    assert collect_sorted_rows(warehouse["tool"]) == [
        (1, "O'Neil 3B", " o'neil 3b/3.7", "3", "Proprietary")
    ]
    assert (result.loaded, result.rejected) == (1, 1)


def test_upsert_on_generated_id_appends_and_warns(spark, warehouse, caplog):
    spec = {
        "table": "dataset",
        "mode": "upsert",
        "key": ["id"],
        "columns": {"type": {"const": "Test"}},
    }
    load(warehouse, source(spark, "a string", "x", "y"), spec)
    assert collect_sorted_rows(warehouse["dataset"], "id", "dataset_type") == [
        (1, "Test"),
        (2, "Test"),
    ]
    assert "all rows are inserted" in caplog.text
    assert (
        "required columns empty: source, version, licensing, datashape_id"
        in caplog.text
    )


def test_upsert_accepts_explicit_ids(spark, warehouse):
    populate_warehouse(warehouse, project=[{"id": 5, "name": "old", "status": "Ready"}])
    spec = {
        "table": "project",
        "mode": "upsert",
        "key": "id",
        "columns": {**NAME_COLUMN_SPEC, "id": {"from": "b"}},
    }
    result = load(
        warehouse, source(spark, "a string, b string", "x5", "y2", "z?"), spec
    )
    assert collect_sorted_rows(warehouse["project"]) == [
        (2, "y", None),
        (5, "x", "Ready"),
    ]
    assert (result.inserted, result.updated, result.rejected) == (1, 1, 1)


def test_lookups_resolve_ids_create_missing_parents_and_reject_invalid_rows(
    spark, stocked
):
    rows = create_long_result_rows(
        spark,
        (1, "twice", "first new", "q", "acc", "1"),
        (2, "run", "second new", "q", "acc", " 2 "),
        (3, "run", "known", "q", "acc", "n/a"),
        (4, "run", None, "q", "acc", "4"),
        (5, "run", "known", "q", "acc", "5"),
    )
    result = load(stocked, rows, specs.build_logged_results_spec(project_id=1))
    assert (result.loaded, result.rejected) == (2, 3)
    assert collect_sorted_rows(stocked["element"], "id", "name") == [
        (7, "known"),
        (8, "first new"),
        (9, "second new"),
    ]
    assert collect_sorted_rows(stocked["measure"].filter("id > 40")) == [
        (41, "score", "2.0", "NA", 0.0, 1, 1, 9),
        (42, "score", "5.0", "NA", 0.0, 1, 1, 7),
    ]
    rejected = collect_sorted_rows(
        stocked.set_aside("measure_rejected"), "origin.row_no", "load_status"
    )
    assert rejected == [(1, "ambiguous"), (3, "incomplete"), (4, "incomplete")]


def test_strict_load_writes_nothing_if_any_row_is_rejected(spark, stocked):
    files_before = set(Path(stocked.folder).rglob("*"))
    rows = create_long_result_rows(
        spark, (1, "run", "new", "q", "acc", "1"), (2, "twice", "new", "q", "acc", "1")
    )
    with pytest.raises(LoadError, match="1 rejected"):
        load(stocked, rows, specs.build_logged_results_spec(project_id=1), strict=True)
    assert set(Path(stocked.folder).rglob("*")) == files_before


def test_upserting_corrections_is_idempotent(spark, stocked):
    populate_warehouse(stocked, element=[{"id": 8, "name": "other"}])
    rows = create_long_result_rows(
        spark,
        *[
            (n, "run", model, "q", "acc", f"v{n}")
            for n, model in enumerate(["other", "known"] * 2)
        ],
    )
    results = [load(stocked, rows, specs.LOGGED_CORRECTIONS_SPEC) for _ in range(2)]
    assert [(result.inserted, result.updated) for result in results] == [(1, 1), (0, 2)]
    assert collect_sorted_rows(stocked["measure"], "id", "value", "error") == [
        (40, "v3", "e"),
        (41, "v2", "NA"),
    ]


def test_dropped_duplicates_still_create_missing_lookup_rows(spark, warehouse):
    project_lookup = {
        "table": "project",
        "get": "id",
        "match": {"name": {"from": "b"}},
        "create_if_missing": True,
        "defaults": {"status": {"from": "a"}},
    }
    spec = {
        "table": "element",
        "pre_dedupe_on": ["name"],
        "columns": {**NAME_COLUMN_SPEC, "project_id": {"lookup": project_lookup}},
    }
    load(warehouse, source(spark, "a string, b string", "xp", "yq", "xq"), spec)
    assert collect_sorted_rows(warehouse["project"]) == [(1, "p", "x"), (2, "q", "y")]
    assert collect_sorted_rows(warehouse["element"], "id", "name", "project_id") == [
        (1, "y", 2),
        (2, "x", 2),
    ]


def test_lookup_without_match_keys_requires_single_row_table(spark, stocked):
    def load_with_lookup(table: str) -> list[tuple]:
        spec = {
            "table": "tool",
            "columns": {"name": {"lookup": {"table": table, "get": "name"}}},
        }
        return collect_sorted_rows(
            load(stocked, source(spark, "a string", "x"), spec).outcome,
            "name",
            "load_status",
        )

    assert load_with_lookup("metric") == [("acc", "loaded")]
    assert load_with_lookup("observation") == [(None, "ambiguous")]
    assert load_with_lookup("project") == [(None, "incomplete")]


def test_link_table_deduplicates_on_upsert_and_rejects_duplicate_insert(
    spark, warehouse
):
    spec = {
        "table": "derived_metric",
        "columns": {"baseMetric": {"from": "a"}, "derivedBy": {"from": "b"}},
    }
    populate_warehouse(warehouse, derived_metric=[{"left_id": 1, "right_id": 2}])
    rows = source(spark, "a string, b string", "12", "34", "34", "x4")
    result = load(
        warehouse, rows, {**spec, "mode": "upsert", "key": ["baseMetric", "derivedBy"]}
    )
    assert collect_sorted_rows(warehouse["derived_metric"]) == [(1, 2), (3, 4)]
    assert result.rejected == 1
    with pytest.raises(IntegrityError, match=r"\(1, 2\)"):
        load(warehouse, source(spark, "a string, b string", "12"), spec)


def test_csv_load_validates_before_casting_and_reports_unknown_foreign_keys(
    spark, warehouse
):
    # The malformed record is synthetic test data.
    files_df = create_files_df(
        spark,
        {
            "a.csv": "a,p\nx,Not Available\ny,999\nz,NA\nbroken,1,2",
            "b.csv": "a\nlacks p",
        },
    )
    result = load(
        warehouse,
        CsvFiles(files_df),
        {
            "table": "element",
            "columns": {**NAME_COLUMN_SPEC, "project_id": {"from": "p"}},
        },
    )
    assert (result.loaded, result.rejected, result.unreadable, result.unknown_keys) == (
        2,
        1,
        2,
        1,
    )
    assert collect_sorted_rows(warehouse["element"], "name", "project_id") == [
        ("x", None),
        ("y", 999),
    ]
    assert collect_sorted_rows(warehouse.set_aside("unknown_keys")) == [
        ("element", "project_id", 999, "project", 1)
    ]
    assert collect_sorted_rows(
        warehouse.set_aside("unreadable"), "path", "record_no"
    ) == [("a.csv", 4), ("b.csv", None)]


def test_empty_load_does_not_commit(spark, warehouse):
    assert (
        load(
            warehouse,
            source(spark, "a string"),
            {"table": "tool", "columns": NAME_COLUMN_SPEC},
        ).loaded
        == 0
    )
    assert warehouse.version.number == 0
    assert warehouse.set_aside("tool_rejected") is None
