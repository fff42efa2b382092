"""Tests that compare each built-in query with an independent reference implementation."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyhouse.queries.registry import discover_queries
from tallyhouse.queries.sql import load_sql_statements
from tests.support import plain
from tests.support.brute_force import JAILBREAK_FILE_PATTERN
from tests.support.frames import assert_same_rows

QUERIES = discover_queries()
STATEMENTS = load_sql_statements()
APPROXIMATE_QUERIES = {"approx_metric_quantiles", "approx_project_coverage"}


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    # Read through Arrow because DuckDB relies on Parquet statistics, which ignore NaN.
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if re.search(rf"\b{path.stem}\b", statement):
            connection.register(path.stem, pq.read_table(path))
    return duckdb.from_arrow(connection.sql(statement).to_arrow_table())


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Run the selected queries concurrently, since each spends most of its time waiting on small Spark jobs."""
    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    selected_queries = dict.fromkeys(
        params["query"] for params in test_params if "query" in params
    )
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(lambda n: QUERIES[n](spark, data_dir).toArrow(), name)
            for name in selected_queries
        }
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)


def test_jailbreak_import_creates_one_measure_per_cell(spark, data_dir):
    expected_cells = [
        (file.path, record_no, name, "Not Available" if cell is None else cell)
        for file in plain.read_csv_files(
            data_dir, JAILBREAK_FILE_PATTERN, "jailbreak_files"
        )
        for record_no, record in file.records.items()
        for column_index, (name, cell) in enumerate(zip(file.names, record))
        if file.header.index(file.header[column_index]) == column_index
    ]
    measures_df = QUERIES["import_jailbreak_results"](spark, data_dir)
    assert expected_cells
    assert_same_rows(
        measures_df.select("path", "record_no", "metric_name", "value"), expected_cells
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    values_by_metric = defaultdict(list)
    for measure in plain.table(data_dir, "wh_measure"):
        if measure.metric_id is not None and plain.number(measure.value) is not None:
            values_by_metric[measure.metric_id].append(plain.number(measure.value))

    rows = QUERIES["approx_metric_quantiles"](spark, data_dir).collect()
    assert sorted(row.metric_id for row in rows) == sorted(values_by_metric)
    for row in rows:
        values = sorted(values_by_metric[row.metric_id])
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.p05 <= row.p50 <= row.p95
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * row.n) for rank in ranks) <= 0.001 * row.n + 1
            )


def test_approx_coverage_is_within_tolerance_of_exact_counts(spark, data_dir):
    exact_sql = """
        SELECT p.id, count(*), count(DISTINCT measurand_id), count(DISTINCT measurand_id || '/' || metric_id)
        FROM wh_measure m
        JOIN wh_observation o ON o.id = m.observation_id
        JOIN wh_entity v ON v.table_name = 'evaluation' AND v.id = o.eval_id
        JOIN wh_entity p ON p.table_name = 'project' AND p.id = v.project_id
        GROUP BY p.id
    """
    approx_rows = sorted(QUERIES["approx_project_coverage"](spark, data_dir).collect())
    for row, expected in zip(
        approx_rows, sorted(run_sql(data_dir, exact_sql).fetchall()), strict=True
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
