"""Tests for the query plan properties that let jobs scale to large and skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, input_file_name, spark_partition_id

from tallyhouse.operators.joins import HotKeys, join_lookup
from tallyhouse.operators.keys import build_key_index
from tallyhouse.operators.numbering import assign_row_numbers
from tallyhouse.quality.files import profile_columns
from tallyhouse.queries import analysis, checks, files, reports
from tallyhouse.runtime.session import settings_of
from tallyhouse.sources.csv_text import FieldSpec, read_records
from tallyhouse.sources.data_folder import DataFolder
from tests.support.frames import create_files_df, frame, collect_sorted_rows
from tests.support.plans import executed_plans, get_physical_plan

ROW_COUNT = 120_000

# Simulate a cluster on small data: disable automatic broadcast joins and lower the AQE size thresholds to 20 KB.
SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    with settings_of(spark, SMALL_CLUSTER_CONF):
        yield spark.range(ROW_COUNT, numPartitions=8).withColumn(
            "key", expr("if(id % 3 = 0, 0, id)")
        )


def get_max_task_row_fraction(df: DataFrame, task_col) -> float:
    return (
        max(
            count
            for _, count in df.select(task_col.alias("task"))
            .groupBy("task")
            .count()
            .collect()
        )
        / ROW_COUNT
    )


def test_hot_key_is_split_across_partitions_when_joined_to_aggregate(skewed):
    index_df = build_key_index(skewed, ["key"])

    def get_max_partition_fraction(joined_df: DataFrame) -> float:
        return get_max_task_row_fraction(
            joined_df.filter(col("found").isNull() | (col("found") >= 0)),
            spark_partition_id(),
        )

    assert get_max_partition_fraction(skewed.join(index_df, "key", "left")) > 0.33
    assert (
        get_max_partition_fraction(join_lookup(skewed, index_df, "key", "left")) < 0.1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(spark, how, nulls_match):
    df = spark.range(900, numPartitions=4).withColumn(
        "key", expr("elt(int(id % 4) + 1, 'a', NULL, 'lost', id)")
    )
    lookup_df = frame(
        spark,
        "key string, value int",
        [("a", 1), ("a", 2), (None, 3), ("7", 4), ("unused", 5)],
    )
    expected = collect_sorted_rows(
        join_lookup(df, lookup_df, "key", how, nulls_match=nulls_match)
    )
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_df = join_lookup(df, lookup_df, "key", how, nulls_match=nulls_match)
        assert "_salt" in get_physical_plan(salted_df)
        assert collect_sorted_rows(salted_df) == expected


def test_empty_input_has_no_hot_keys(spark):
    assert HotKeys(frame(spark, "key int", []), "key").of("key") == {}


def test_keys_with_quarter_percent_of_rows_are_hot_at_20000_tasks(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.joins.task_count", lambda _: 20_000)
    df = spark.range(400_000, numPartitions=4).selectExpr(
        "id", "if(id % 400 < 200, -1 - id % 400, id) AS key"
    )
    hot_keys = HotKeys(df, "key", "id")
    assert list(hot_keys.of("key").values()) == pytest.approx([50] * 200, rel=0.02)
    assert hot_keys.of("id") == {}


@pytest.mark.parametrize(
    "report",
    [
        checks.cascade_orphans,
        reports.report_all_measures,
        reports.report_language_preview,
    ],
)
def test_measures_are_scanned_at_most_twice_across_all_jobs(spark, awkward_dir, report):
    with settings_of(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), executed_plans(spark) as plans:
        report(spark, awkward_dir).collect()
    assert 1 <= sum(plan.count("wh_measure.parquet") for plan in plans) <= 2


def test_report_all_measures_shuffles_value_column_once(spark, awkward_dir):
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with executed_plans(spark, "formatted") as plans:
            reports.report_all_measures(spark, awkward_dir).collect()
    assert len(re.findall(r"\) Exchange\nInput.*\bvalue#", "".join(plans))) == 1


def test_hot_key_is_split_across_tasks_when_assigning_row_numbers(skewed):
    assert (
        get_max_task_row_fraction(
            assign_row_numbers(skewed, ["key", "id"]).rows, input_file_name()
        )
        < 0.1
    )


def test_large_file_records_are_distributed_across_tasks(spark):
    csv_text = "n,padding\n" + "".join(
        f"{n},some padding\n" for n in range(1, ROW_COUNT + 1)
    )
    with settings_of(spark, SMALL_CLUSTER_CONF):
        files_df = create_files_df(
            spark,
            {"long": csv_text, "short": "n\n1", "long but rejected": "x" + csv_text},
        )
        records = read_records(files_df, {"n": FieldSpec(["n"])})
        assert get_max_task_row_fraction(records.rows, spark_partition_id()) < 0.1
        assert records.rows.filter("n = record_no").distinct().count() == ROW_COUNT + 1
        assert collect_sorted_rows(records.unreadable, "path") == [
            ("long but rejected",)
        ]
        profile = collect_sorted_rows(
            profile_columns(files_df).filter("path = 'long'"),
            "column_name",
            "filled",
            "data_type",
        )
    assert profile == [("n", ROW_COUNT, "integer"), ("padding", ROW_COUNT, "text")]


def test_catalog_join_does_not_shuffle_measures(spark, awkward_dir):
    with settings_of(spark, SMALL_CLUSTER_CONF):
        assert "hashpartitioning" not in get_physical_plan(
            reports.measures_above_threshold(spark, awkward_dir)
        )


def test_top_models_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(analysis.leaderboard_top_models(spark, awkward_dir)),
    )


def test_path_filter_is_pushed_down_to_parquet_scan(spark, awkward_dir):
    plan = get_physical_plan(
        DataFolder(spark, awkward_dir).result_files("runs/*.csv"), "formatted"
    )
    assert "StringStartsWith(path,runs/)" in plan


def test_records_are_split_once_regardless_of_field_count(spark, awkward_dir):
    records_df = read_records(
        DataFolder(spark, awkward_dir).result_files(),
        {name: FieldSpec([name]) for name in "abcde"},
    ).rows
    assert (
        len(re.findall(r"split\(line#", get_physical_plan(records_df.filter("a > b"))))
        == 1
    )


def test_provenance_prunes_measure_scan_to_two_columns(spark, awkward_dir):
    plan = get_physical_plan(
        reports.measure_provenance(spark, awkward_dir), "formatted"
    )
    assert "ReadSchema: struct<id:bigint,observation_id:bigint>" in plan


@pytest.mark.parametrize(
    ("report", "largest_table"),
    [
        (checks.check_foreign_keys, "wh_measure"),
        (checks.check_not_null, "wh_measure"),
        (checks.cascade_orphans, "wh_measure"),
        (reports.pivot_rag_measures, "wh_measure"),
        (reports.legal_requirement_evidence, "wh_measure"),
        (analysis.evaluate_derived_metrics, "wh_measure"),
        (analysis.link_responses_to_verdicts, "bias_responses"),
        (analysis.requirement_coverage, "result_files"),
        (files.catalog_coverage, "result_files"),
    ],
)
def test_largest_table_is_scanned_once_and_unbounded_tables_are_not_broadcast(
    spark, awkward_dir, monkeypatch, report, largest_table
):
    monkeypatch.setattr("tallyhouse.operators.joins.input_bytes", lambda _: 1 << 40)
    with settings_of(
        spark, {**SMALL_CLUSTER_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = get_physical_plan(report(spark, awkward_dir))
    assert plan.count(f"{largest_table}.parquet") == 1
    assert not re.search("Broadcast|CartesianProduct|SinglePartition|EvalPython", plan)
