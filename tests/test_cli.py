"""Tests for the command-line interface."""

from __future__ import annotations

from tallyhouse import Warehouse
from tallyhouse.cli import main
from tests.support.frames import collect_sorted_rows

SPEC = """
table: project
mode: upsert
key: [name]
columns:
  name: {from: Name, transform: strip}
  status: {from: Status}
"""


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_list_prints_query_descriptions(capsys):
    assert run("list") == 0
    assert "The measures above 90" in capsys.readouterr().out


def test_load_check_and_sql_commands_end_to_end(spark, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    csv_path = tmp_path / "projects.csv"
    spec_path = tmp_path / "spec.yml"
    spec_path.write_text(SPEC)
    csv_path.write_text("Name;Status\n a ;Ready\nb;\n")
    assert run("load", warehouse_dir, csv_path, spec_path, "--strict") == 1
    assert run("load", warehouse_dir, csv_path, spec_path) == 0
    assert run("check", warehouse_dir, tmp_path / "clean") == 0

    csv_path.write_text("Name;Status\na;Closed\nc;Done\n")
    assert run("load", warehouse_dir, csv_path, spec_path) == 0
    assert run("check", warehouse_dir, tmp_path / "findings") == 1
    assert run("sql", warehouse_dir, "SELECT * FROM project", "--out", tmp_path) == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        (1, "a", "Closed"),
        (2, "c", "Done"),
    ]


def test_query_writes_result_and_output_tables(spark, awkward_dir, tmp_path):
    assert run("query", "update_tool_licensing", awkward_dir, "--out", tmp_path) == 0
    result_df = spark.read.parquet(f"{tmp_path}/result").drop("updated")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        Warehouse(spark, f"{tmp_path}/output")["tool"]
    )
