"""Tests for the warehouse state after each importer runs. All prompts and responses are synthetic test data."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tallyhouse import EVALUATION, Warehouse
from tallyhouse.errors import IntegrityError, LoadError
from tallyhouse.functions.text import remove
from tallyhouse.importers import bias, boards, jailbreak, leaderboard, rag, run_tree
from tallyhouse.operators.frames import union_all
from tallyhouse.quality.keys import find_orphan_keys
from tallyhouse.quality.values import count_nulls
from tallyhouse.reports import wide
from tallyhouse.reports.measures import get_named_measures, trace_provenance
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.schema import results
from tallyhouse.sources.configs import RunConfigs
from tests.support.frames import (
    create_files_df,
    populate_warehouse,
    frame,
    collect_sorted_rows,
)

AGGREGATE_HEADER = ",".join(
    ["language", *(aggregate.column for aggregate in results.RAG_AGGREGATES)]
)
AGGREGATE_FILES = {
    "rag/1/agg.csv": f"{AGGREGATE_HEADER}\nen,40,2,.1,.2,.3,.4,,1,2,3,4,0\n,1\nfr,9,1,1,1,1,1,1,9,9,9,9,9",
    "rag/2/agg.csv": "language\nde",
}


def create_metric_catalog(spark, type_spec: str, *names: str):
    return frame(
        spark,
        EVALUATION["metric"].ddl,
        [(n * 10, name, "%", type_spec) for n, name in enumerate(names, 1)],
    )


def assert_warehouse_integrity(warehouse: Warehouse, **expected_counts: int) -> None:
    """Assert that the warehouse has the expected row counts, unique IDs, no orphan keys and no missing values."""
    ids_df = union_all(
        warehouse[table.name].select(lit(table.name).alias("of"), "id")
        for table in EVALUATION.entities
    )
    actual_counts, *violations = run_concurrently(
        warehouse.spark,
        warehouse.row_counts().drop("max_id").collect,
        ids_df.groupBy("of", "id").count().filter("count > 1").collect,
        find_orphan_keys(warehouse).collect,
        count_nulls(warehouse).filter("NOT passed").collect,
    )
    context_counts = dict.fromkeys(
        ["project", "configuration", "evaluation", "tool", "datashape"], 1
    )
    assert (
        dict(actual_counts)
        == dict.fromkeys(EVALUATION, 0) | context_counts | expected_counts
    )
    assert violations == [[], [], []]


def test_rag_aggregates_round_trip_and_rerun_appends_only_measures(spark, warehouse):
    rag.import_aggregates(warehouse, create_files_df(spark, AGGREGATE_FILES))
    assert collect_sorted_rows(
        wide.pivot_measurands(
            warehouse, remove("name", "Lang="), results.RAG_AGGREGATES
        )
    ) == [
        ("en", 40, 2, 0.1, 0.2, 0.3, 0.4, None, 1, 2, 3, 4, 0),
        ("fr", 9, 1, 1, 1, 1, 1, 1, 9, 9, 9, 9, 9),
    ]
    assert collect_sorted_rows(warehouse.set_aside("unreadable"), "path") == [
        ("rag/2/agg.csv",)
    ]
    assert collect_sorted_rows(
        warehouse.set_aside("aggregates_without_language"), "record_no"
    ) == [(2,)]

    rag.import_aggregates(warehouse, create_files_df(spark, AGGREGATE_FILES))
    metric_table_counts = dict.fromkeys(
        ["metric", "direct", "metriccategory_metric"], 12
    )
    assert_warehouse_integrity(
        warehouse,
        **metric_table_counts,
        metriccategory=1,
        element=2,
        dataset=2,
        observation=2,
        measure=48,
    )


def test_failed_import_leaves_warehouse_unchanged(spark, warehouse, monkeypatch):
    def raise_integrity_error(_):
        raise IntegrityError("refused")

    paths_before = set(
        Path(populate_warehouse(warehouse, project=[{"id": 1}]).folder).rglob("*")
    )
    monkeypatch.setattr(rag, "require_parents", raise_integrity_error)
    with pytest.raises(IntegrityError):
        rag.import_aggregates(warehouse, create_files_df(spark, AGGREGATE_FILES))
    assert set(Path(warehouse.folder).rglob("*")) == paths_before


def test_bias_summaries_upsert_context_and_observations(spark, warehouse):
    populate_warehouse(
        warehouse,
        project=[{"id": 3, "name": bias.SUMMARY_PROFILE.project, "status": "Closed"}],
    )
    files_df = create_files_df(
        spark,
        {
            "bias/r/en/m/1_global_evaluation.csv": "Language;Total;Model\nen;1;m\nen;2;m\nfr;;m"
        },
    )
    for day in (1, 2):
        bias.import_summaries(warehouse, files_df, when=datetime(2025, 7, day))

    assert_warehouse_integrity(
        warehouse, metric=1, direct=1, element=2, dataset=2, observation=2, measure=4
    )
    assert collect_sorted_rows(warehouse["project"], "id", "status") == [(3, "Ready")]
    assert collect_sorted_rows(
        warehouse["observation"], "id", "name", "when_observed"
    ) == [
        (1, "obs__en__1_global_evaluation", datetime(2025, 7, 2)),
        (2, "obs__fr__1_global_evaluation", datetime(2025, 7, 2)),
    ]
    pivoted_df = wide.pivot_slices(
        warehouse,
        bias.SUMMARY_OBSERVATION_PATTERN,
        bias.SLICE_PREFIX,
        {"total": "Total"},
    )
    assert collect_sorted_rows(pivoted_df) == [(1, "en", 1.5), (2, "fr", None)]


def test_leaderboard_with_53_models_imports_1590_measures(spark, warehouse):
    exam_rows = [{"row_no": 0}] + [
        {
            "row_no": n,
            "llm": f"m{n}",
            "closed_open": "Open",
            **dict.fromkeys(results.LEVEL_TOTALS, n / 2),
        }
        for n in range(1, 54)
    ]
    leaderboard_df = frame(spark, results.LEADERBOARD_DDL, exam_rows)
    metrics_df = create_metric_catalog(spark, "percent", *results.EXAM_SCORES)
    import_result = leaderboard.import_exam_results(
        warehouse, leaderboard_df, metrics_df
    )

    assert (
        import_result.rejected,
        import_result.row_counts["measure"],
        import_result.row_counts["element"],
    ) == (1, 1590, 55)
    assert_warehouse_integrity(warehouse, **import_result.row_counts)
    assert collect_sorted_rows(wide.pivot_exam_totals(warehouse)) == [
        (n, f"m{n}", "Open", *[n / 2] * 6) for n in range(1, 54)
    ]
    with pytest.raises(LoadError, match="not empty"):
        leaderboard.import_exam_results(warehouse, leaderboard_df, metrics_df)


def test_bias_details_are_traceable_to_their_run_config(spark, warehouse):
    common_fields = {"language": "en", "model": "m"}
    import_result = bias.import_details(
        warehouse,
        frame(
            spark,
            results.BIAS_VERDICTS_DDL,
            [{"row_no": 1, "run_id": "r", "evaluation": "Passed", **common_fields}],
        ),
        frame(
            spark,
            results.BIAS_RESPONSES_DDL,
            [{"run_id": "r", "response": "no", **common_fields}, {"run_id": "s"}],
        ),
        RunConfigs(
            create_files_df(spark, {"bias/r/config.json": '{"tokens": 8, "seed": 1}'})
        ),
        create_metric_catalog(spark, "NA", "evaluation", "response"),
    )
    assert import_result.counts == {"verdicts": 1, "responses": 2}
    two_row_tables = dict.fromkeys(
        ["configuration", "confparam", "evaluation", "metric", "model", "observation"],
        2,
    )
    assert_warehouse_integrity(
        warehouse, **two_row_tables, element=3, dataset=1, measure=3
    )
    provenance_rows = collect_sorted_rows(
        trace_provenance(warehouse), "observation_name", "configuration_name"
    )
    assert provenance_rows == [("r/en/m", "r")] * 2 + [
        ("s/Not Available/Not Available", bias.DETAIL_PROFILE.configuration)
    ]
    assert set(
        collect_sorted_rows(warehouse["measure"], "unit", "error", "uncertainty")
    ) == {("NA", "NA", 999)}


def test_rag_details_report_raw_metrics_without_source_column(spark, warehouse):
    details_df = frame(
        spark,
        results.RAG_ROWS_DDL,
        [{"row_no": 1, "run_id": "r", "target_language": "en", "answer": "42"}],
    )
    rag.import_details(
        warehouse,
        details_df,
        create_metric_catalog(spark, "raw", "answer", "faithfulness", "latency"),
    )
    assert_warehouse_integrity(
        warehouse, metric=3, element=1, dataset=1, observation=1, measure=2
    )
    assert collect_sorted_rows(warehouse.set_aside("skipped_metrics")) == [
        (30, "latency")
    ]
    assert collect_sorted_rows(get_named_measures(warehouse).drop("measure_id")) == [
        ("r/en", "Lang=en", "answer", "42", "NA"),
        ("r/en", "Lang=en", "faithfulness", "Not Available", "NA"),
    ]


def test_jailbreak_files_are_imported_once_regardless_of_schema(spark, warehouse):
    original_files = {
        "jailbreak/1%pre%m/role play/set.csv": 'prompt,score\n"say, please",0.5\nx,1,2',
        "a.csv": "a\n1",
    }
    paraphrased_files = {
        "jailbreak/1%pre%m/fr/role play/set_paraphrased_2.csv": "score;refused\n;1"
    }
    columns = (
        "model",
        "language",
        "paraphrase_number",
        "metric_name",
        "value",
        "value_num",
    )

    first_import_df = jailbreak.import_results(
        warehouse, create_files_df(spark, original_files)
    )
    assert collect_sorted_rows(first_import_df, *columns) == [
        ("m", "en", 0, "prompt", "say, please", None),
        ("m", "en", 0, "score", "0.5", 0.5),
    ]
    second_import_df = jailbreak.import_results(
        warehouse, create_files_df(spark, original_files | paraphrased_files)
    )
    assert collect_sorted_rows(second_import_df, *columns) == [
        ("m", "fr", 2, "refused", "1", 1),
        ("m", "fr", 2, "score", "Not Available", None),
    ]

    assert_warehouse_integrity(
        warehouse,
        metric=3,
        direct=3,
        element=4,
        dataset=3,
        model=1,
        observation=2,
        measure=4,
    )
    assert collect_sorted_rows(warehouse.set_aside("unreadable"), "line") == [
        ("x,1,2",)
    ]
    assert collect_sorted_rows(warehouse.set_aside("stray_files").distinct()) == [
        ("a.csv",)
    ]


def test_board_and_run_tree_imports_preserve_warehouse_integrity(spark, warehouse):
    populate_warehouse(
        warehouse,
        metric=[
            row.asDict()
            for row in create_metric_catalog(
                spark, "direct", "score", "unused"
            ).collect()
        ],
    )
    boards.import_boards(
        warehouse,
        create_files_df(
            spark, {"board/a.csv": "LLM,score\n m ,1\n ,2\nm,", "board/b.csv": ""}
        ),
    )
    run_tree_files = {
        "bias/r/config.json": '{"seed": 1}',
        "bias/r/en/m/1_responses.csv": "Model,Response\nm,yes",
        "bias/cut/config.json": "{",
        "bias/cut/en/other/1_evaluations.csv": "Evaluation\nPassed\n1,2",
    }
    run_tree.import_run_tree(warehouse, create_files_df(spark, run_tree_files))

    four_row_tables = dict.fromkeys(
        ("measure", "observation", "evaluation", "element", "metric"), 4
    )
    two_row_tables = dict.fromkeys(("project", "dataset", "model", "tool", "direct"), 2)
    assert_warehouse_integrity(
        warehouse, **four_row_tables, **two_row_tables, configuration=3, confparam=1
    )
    assert collect_sorted_rows(warehouse.set_aside("unreadable"), "problem") == [
        ("empty_file",),
        ("malformed_record",),
    ]
    assert collect_sorted_rows(warehouse.set_aside("unnamed_models")) == [
        ("board/a.csv", 2)
    ]
    assert collect_sorted_rows(warehouse.set_aside("skipped_metrics"), "name") == [
        ("unused",)
    ]
    assert collect_sorted_rows(warehouse.set_aside("invalid_configs"), "run_id") == [
        ("cut",)
    ]
