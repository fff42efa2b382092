"""Tests for the warehouse schema, transactions and key-based writes."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse import EVALUATION, Snapshot, Warehouse, create_tables
from tallyhouse.errors import (
    ConcurrentWriteError,
    IntegrityError,
    SpecError,
    TallyhouseError,
)
from tallyhouse.jobs.flat_files import BIRD_SURVEY_SCHEMA
from tallyhouse.quality.keys import find_duplicate_keys, require_parents
from tallyhouse.runtime.scratch import materialize, scratch_scope, get_shared_folder
from tallyhouse.runtime.session import settings_of
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.schema import Schema
from tallyhouse.schema.model import entity_table, foreign_key_to
from tallyhouse.warehouse.changes import (
    get_or_create_row,
    merge_into,
    overwrite_by_primary_key,
)
from tests.support.frames import populate_warehouse, frame, collect_sorted_rows


def test_schema_has_21_tables_and_28_foreign_keys():
    assert (
        len(EVALUATION),
        len(EVALUATION.entities),
        len(EVALUATION.foreign_keys),
    ) == (21, 17, 28)
    table_order = [table.name for table in EVALUATION.parents_first()]
    assert all(
        table_order.index(key.parent) < table_order.index(key.table)
        for key in EVALUATION.foreign_keys
    )


def test_invalid_schema_raises_spec_error():
    with pytest.raises(SpecError, match="unknown table"):
        Schema(entity_table("a", foreign_key_to("b", "b_id")))
    with pytest.raises(SpecError, match="cycle"):
        Schema(entity_table("a", foreign_key_to("a", "parent_id"))).parents_first()


def test_create_tables_writes_typed_tables_and_preserves_existing_ones(spark, tmp_path):
    populate_warehouse(
        Warehouse(spark, str(tmp_path), BIRD_SURVEY_SCHEMA),
        species=[{"id": 1, "species_name": "diver"}],
    )
    warehouse = create_tables(spark, str(tmp_path), BIRD_SURVEY_SCHEMA)
    assert (
        spark.read.parquet(*warehouse["individual"].inputFiles()).dtypes
        == warehouse["individual"].dtypes
    )
    assert collect_sorted_rows(warehouse.row_counts().filter("row_count > 0")) == [
        ("species", 1, 1)
    ]

    files_before = set(tmp_path.rglob("*"))
    create_tables(spark, str(tmp_path), BIRD_SURVEY_SCHEMA)
    assert set(tmp_path.rglob("*")) == files_before


def test_changes_are_not_visible_to_other_readers_until_commit(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append(
            "project",
            frame(spark, "id bigint, source_row int", [(1, 7)]),
            ["source_row"],
        )
        assert (
            tx["project"].count(),
            Warehouse(spark, warehouse.folder)["project"].count(),
        ) == (1, 0)
    reopened = Warehouse(spark, warehouse.folder)
    assert collect_sorted_rows(reopened["project"]) == [(1, None, None)]
    assert collect_sorted_rows(reopened.read("project", audit="source_row int")) == [
        (1, None, None, 7)
    ]


def test_failed_transaction_is_rolled_back(spark, warehouse):
    populate_warehouse(warehouse, project=[{"id": 1}])
    files_before = set(Path(warehouse.folder).rglob("*"))
    with pytest.raises(
        IntegrityError, match="element.project_id = 1"
    ), warehouse.transaction() as tx:
        tx.replace("project", frame(spark, "id bigint", [[2]]))
        tx.append(
            "element",
            frame(spark, "id bigint, project_id bigint", [(1, 1), (2, 2), (3, None)]),
        )
        require_parents(tx)
    assert set(Path(warehouse.folder).rglob("*")) == files_before
    assert collect_sorted_rows(warehouse["project"], "id") == [(1,)]


def test_conflicting_commit_raises_concurrent_write_error(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as tx:
        tx.append("project", frame(spark, "id bigint", [[1]]))
        populate_warehouse(Warehouse(spark, warehouse.folder), project=[{"id": 2}])
    warehouse.refresh()
    assert collect_sorted_rows(warehouse["project"], "id") == [(2,)]


def test_reopened_warehouse_retains_base_snapshot(spark, awkward_dir, tmp_path):
    populate_warehouse(
        Warehouse(spark, str(tmp_path), snapshot=awkward_dir), project=[{"id": 50}]
    )
    snapshot_rows = collect_sorted_rows(Snapshot(spark, awkward_dir)["project"])
    assert collect_sorted_rows(Warehouse(spark, str(tmp_path))["project"]) == [
        *snapshot_rows,
        (50, None, None),
    ]


def test_merge_rewrites_only_files_with_matching_keys(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "with space"))
    unaffected_files = populate_warehouse(warehouse, tool=[{"id": 1, "name": "a"}])[
        "tool"
    ].inputFiles()
    files_before = populate_warehouse(
        warehouse, tool=[{"id": 2, "name": "b"}, {"id": 3, "name": "c"}]
    )["tool"].inputFiles()
    for version in ("1", "2"):
        incoming_df = frame(
            spark,
            "n int, name string, version string",
            [(1, "b", version), (2, "d", version)],
        )
        with warehouse.transaction() as tx:
            merge_result = merge_into(
                tx, "tool", incoming_df, ["name"], ["n"], ["version"]
            )

    assert set(warehouse["tool"].inputFiles()) & set(files_before) == set(
        unaffected_files
    )
    assert collect_sorted_rows(warehouse["tool"], "id", "version") == [
        (1, None),
        (2, "2"),
        (3, None),
        (4, "2"),
    ]
    assert collect_sorted_rows(merge_result.rows, "id", "action") == [
        (1, "kept"),
        (2, "updated"),
        (3, "kept"),
        (4, "updated"),
    ]


@pytest.mark.parametrize(
    "change",
    [
        lambda tx, df: merge_into(
            tx,
            "measure",
            df.drop("id"),
            ["observation_id", "metric_id"],
            ["n"],
            ["value"],
        ),
        lambda tx, df: overwrite_by_primary_key(tx, "measure", df),
    ],
)
def test_corrections_for_one_run_leave_most_files_untouched(spark, warehouse, change):
    df = spark.range(3200).selectExpr(
        "id", "hash(id) AS n", "id DIV 50 AS observation_id", "id % 50 AS metric_id"
    )
    with settings_of(
        spark, {"spark.sql.shuffle.partitions": "16"}
    ), warehouse.transaction() as tx:
        change(tx, df.selectExpr("*", "'old' AS value"))
    files_before = set(warehouse["measure"].inputFiles())
    with warehouse.transaction() as tx:
        change(tx, df.filter("observation_id = 9").selectExpr("*", "'new' AS value"))

    assert (
        len(files_before) == 16
        and len(files_before - set(warehouse["measure"].inputFiles())) <= 2
    )
    assert collect_sorted_rows(warehouse["measure"].groupBy("value").count()) == [
        ("new", 50),
        ("old", 3150),
    ]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_files] = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
    assert unscoped_df.count() == 3
    assert scoped_files and not any(
        Path(file.removeprefix("file:")).exists() for file in scoped_files
    )


def test_highest_id_reflects_appends_and_replacements(spark, warehouse):
    populate_warehouse(warehouse, tool=[{"id": 9}, {"id": 2}])
    with Warehouse(spark, warehouse.folder).transaction() as tx:
        tx.append("tool", frame(spark, "id bigint", [[5]]))
        assert (tx.highest_id("tool"), tx.highest_id("project")) == (9, 0)
        tx.replace("tool", tx["tool"].filter("id < 9"))
        assert tx.highest_id("tool") == 5


def test_get_or_create_row_reuses_updates_or_inserts(warehouse):
    populate_warehouse(
        warehouse,
        project=[
            {"id": 5, "name": "p", "status": "old"},
            {"id": 3, "name": "p", "status": "old"},
        ],
    )
    with warehouse.transaction() as tx:
        assert (
            get_or_create_row(tx, "project", {"name": "p"}, {"status": "ignored"}) == 3
        )
        assert get_or_create_row(tx, "project", {"name": "q"}, {"status": "Ready"}) == 6
        assert (
            get_or_create_row(
                tx, "project", {"name": "p"}, {"status": "Closed"}, refresh=True
            )
            == 3
        )
    assert collect_sorted_rows(warehouse["project"]) == [
        (3, "p", "Closed"),
        (5, "p", "old"),
        (6, "q", "Ready"),
    ]


def test_tables_support_sql_and_duplicate_checks_on_custom_keys(warehouse):
    populate_warehouse(
        warehouse,
        tool=[
            {"id": 1, "name": "a", "source": "s"},
            {"id": 2, "name": "b", "source": "s"},
        ],
    )
    assert collect_sorted_rows(
        warehouse.sql("SELECT name FROM tool WHERE id NOT IN (SELECT id FROM metric)")
    ) == [("a",), ("b",)]
    assert collect_sorted_rows(
        find_duplicate_keys(warehouse, {"tool": ["source"]})
    ) == [("tool", 1, 2, 2)]


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(TallyhouseError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
