"""Tests that sort-based steps scale their task count with input size without changing their results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import count, input_file_name

from tallyhouse.operators.dedupe import keep_first, keep_last
from tallyhouse.operators.numbering import with_rank
from tallyhouse.queries import analysis, checks, cleaning
from tallyhouse.runtime.session import settings_of
from tests.support.frames import collect_sorted_rows

ROWS, KEYS = 12_000, 6_000


@pytest.fixture(scope="module")
def bulky(spark, tmp_path_factory):
    """Return a DataFrame backed by 24 Parquet files (about 48 MB). ``task`` is each row's scan partition ID."""
    path = str(tmp_path_factory.mktemp("bulky") / "rows")
    df = spark.range(ROWS, numPartitions=24).selectExpr(
        "id", f"id % {KEYS} AS key", "rpad(id, 4000, '.') AS padding"
    )
    df.write.parquet(path, compression="none")
    return spark.read.parquet(path).selectExpr(
        "id", "key", "string(id) AS label", "spark_partition_id() AS task"
    )


@pytest.mark.parametrize(
    ("keep", "ids"), [(keep_first, range(KEYS)), (keep_last, range(KEYS, ROWS))]
)
def test_large_table_is_deduplicated_in_small_tasks(bulky, keep, ids):
    deduped_df = keep(bulky, ["key"], ["id"], copies=count("*"))
    assert collect_sorted_rows(deduped_df, "id", "label", "copies") == [
        (n, str(n), 2) for n in ids
    ]
    # Deduplication keeps a contiguous half of the rows, which doubles a scan task's share of the output.
    assert max(n for _, n in deduped_df.groupBy("task").count().collect()) < 0.3 * KEYS
    assert (
        max(n for _, n in deduped_df.groupBy(input_file_name()).count().collect())
        < 0.15 * KEYS
    )


def test_large_table_is_ranked_in_small_tasks(spark, bulky):
    ranked_df = with_rank(
        bulky.selectExpr("id", "0 AS g", "key"), ["g"], "key", "id", "place"
    )
    assert collect_sorted_rows(ranked_df, "id", "place") == [
        (n, 1 + 2 * (KEYS - 1 - n % KEYS)) for n in range(ROWS)
    ]
    task_row_counts_df = (
        spark.read.parquet(*ranked_df.inputFiles()).groupBy(input_file_name()).count()
    )
    assert max(n for _, n in task_row_counts_df.collect()) < 0.15 * ROWS


def test_small_or_unknown_size_inputs_are_not_materialized(spark):
    for df in spark.range(3), spark.createDataFrame([(1,), (2,)], "id bigint"):
        assert (
            keep_last(
                df.selectExpr("id", "0 AS key", "'text' AS label"), ["key"], ["id"]
            ).inputFiles()
            == []
        )


@pytest.mark.parametrize(
    ("query", "broadcast"),
    [
        (analysis.latest_model_scores, "10m"),
        (analysis.latest_model_scores, "-1"),
        (checks.reconcile_leaderboard, "10m"),
        (cleaning.dedupe_results, "10m"),
        (cleaning.remove_rerun_measures, "10m"),
    ],
)
def test_smaller_task_size_preserves_results_and_session_config(
    spark, awkward_dir, monkeypatch, query, broadcast
):
    expected = collect_sorted_rows(query(spark, awkward_dir))
    monkeypatch.setattr("tallyhouse.runtime.sizing._TASK_BYTES", 1)
    monkeypatch.setattr("tallyhouse.runtime.sizing._MOST_TASKS", 7)
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        conf_before = spark.conf.getAll
        assert collect_sorted_rows(query(spark, awkward_dir)) == expected
        assert spark.conf.getAll == conf_before
