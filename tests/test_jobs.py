"""Tests for job writes, reporting and error handling that the query result tests do not cover."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from tallyhouse import EVALUATION, Rows, Warehouse
from tallyhouse.analysis.derived import compute_derived_metrics, build_formula_plan
from tallyhouse.analysis.exams import fit_total_weights
from tallyhouse.errors import LoadError, SpecError
from tallyhouse.importers.bias import SUMMARY_FILES, compute_slice_means
from tallyhouse.jobs import maintenance, specs
from tallyhouse.jobs.configs import store_configs, write_wide_configs
from tallyhouse.jobs.duplicates import merge_duplicates
from tallyhouse.jobs.flat_files import (
    BIRD_SURVEY_SCHEMA,
    conform_files,
    normalize_bird_surveys,
)
from tallyhouse.jobs.measures import load_metric_columns, append_observation_measures
from tallyhouse.jobs.staging import load_measure_files
from tallyhouse.jobs.summaries import read_summaries, write_summaries
from tallyhouse.quality.keys import find_orphan_keys
from tallyhouse.quality.values import count_nulls
from tallyhouse.queries import cleaning
from tallyhouse.schema.results import EXAM_SKILLS, LEADERBOARD_DDL
from tallyhouse.sources.configs import RunConfigs
from tallyhouse.sources.data_folder import DataFolder
from tallyhouse.sources.files import filter_by_path_pattern
from tallyhouse.warehouse import Snapshot
from tests.support.frames import (
    assert_same_rows,
    create_files_df,
    populate_warehouse,
    frame,
    collect_sorted_rows,
)


def ids(*values: int) -> list[dict]:
    return [{"id": value} for value in values]


def named(*names: str) -> list[dict]:
    return [{"id": row_id, "name": name} for row_id, name in enumerate(names, 1)]


def test_measures_are_matched_to_observations_by_name_or_order(spark, warehouse):
    results_df = frame(
        spark, "n int, LLM string, `A1 Total` double", [(1, "b ", 10.0), (2, "a", None)]
    )
    with pytest.raises(LoadError, match="empty"):
        append_observation_measures(warehouse, results_df, "n")
    with pytest.raises(SpecError):
        append_observation_measures(warehouse, results_df, "n", "by_luck")

    observations = [{"id": n, "tool_id": n} for n in (1, 2, 3)]
    populate_warehouse(
        warehouse,
        tool=named("a", "b", "c"),
        observation=observations,
        metric=named("A1 Total", "absent"),
    )
    append_observation_measures(warehouse, results_df, "n", "by_name")
    assert collect_sorted_rows(warehouse.set_aside("tools_not_found")) == [(3, "c")]
    assert collect_sorted_rows(warehouse.set_aside("skipped_observations"), "id") == [
        (3,)
    ]
    assert collect_sorted_rows(warehouse.set_aside("skipped_metrics")) == [
        (2, "absent")
    ]

    append_observation_measures(warehouse, results_df, "n", "by_order", measurand_id=5)
    assert collect_sorted_rows(
        warehouse["measure"], "id", "observation_id", "value", "measurand_id"
    ) == [
        (1, 1, "Not Available", 999),
        (2, 2, "10.0", 999),
        (3, 1, "10.0", 5),
        (4, 2, "Not Available", 5),
    ]


def test_batch_load_filters_metrics_skips_missing_and_counts_rejected_cells(
    spark, warehouse
):
    populate_warehouse(warehouse, metric=named("score", "verdict", "absent"))
    source = Rows(
        frame(
            spark,
            "n int, score string, verdict string",
            [(1, "0.5", " ok"), (2, "x", None)],
        ),
        ["n"],
    )
    with pytest.raises(LoadError, match="absent"):
        load_metric_columns(warehouse, source, specs.UNATTRIBUTED_MEASURES_SPEC)

    load_result = load_metric_columns(
        warehouse, source, specs.UNATTRIBUTED_MEASURES_SPEC, skip_missing=True
    )
    assert (
        load_result.rejected_cells,
        collect_sorted_rows(load_result.skipped_metrics),
    ) == ({1: 1, 2: 2}, [(3, "absent")])

    string_value_spec = {
        "table": "measure",
        "columns": {"value": {"const": 1, "as_type": "str", "transform": "strip"}},
    }
    load_metric_columns(
        warehouse,
        source,
        string_value_spec,
        metrics_sql="SELECT id, name FROM metric WHERE id = 2",
    )
    assert collect_sorted_rows(warehouse["measure"], "id", "metric_id", "value") == [
        (1, 1, "0.5"),
        (2, 2, "ok"),
    ]


def test_bird_surveys_reuse_studies_and_species_across_loads(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), BIRD_SURVEY_SCHEMA)
    first_batch = {
        "a.csv": "Species,Year,Flipper Length (mm),Clutch Completion\np,2025,190,Yes\nq,2025,x,No"
    }
    second_batch = {"b.csv": "species,year\nq,2025\nq,2026", "c.csv": "sex,Sex \nm,f"}
    for contents in (first_batch, second_batch):
        normalize_bird_surveys(warehouse, create_files_df(spark, contents))

    assert collect_sorted_rows(warehouse["species"]) == [(1, "p"), (2, "q")]
    assert collect_sorted_rows(warehouse["study"], "id", "study_number") == [
        (1, "2025"),
        (2, "2026"),
    ]
    assert collect_sorted_rows(warehouse["study_species"]) == [(1, 1), (1, 2), (2, 2)]
    individuals = collect_sorted_rows(
        warehouse["individual"], "id", "species_id", "flipper_len", "egg"
    )
    assert individuals == [
        (1, 1, 190.0, True),
        (2, 2, None, False),
        (3, 2, None, None),
        (4, 2, None, None),
    ]
    assert collect_sorted_rows(
        warehouse.set_aside("unreadable"), "path", "problem"
    ) == [("c.csv", "colliding_headers")]


def test_files_are_conformed_to_target_schema(spark):
    records = conform_files(
        create_files_df(spark, {"a": "status,x\nReady,1", "b": "x\n1"}),
        EVALUATION["project"],
    )
    assert collect_sorted_rows(records.rows) == [("a", 1, None, None, "Ready")]
    assert collect_sorted_rows(records.unreadable, "path", "problem") == [
        ("b", "no_usable_column")
    ]


def test_maintenance_jobs_are_idempotent(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), snapshot=awkward_dir)
    data_folder = DataFolder(spark, awkward_dir)

    def run_maintenance() -> int:
        maintenance.register_logged_models(warehouse, data_folder.long_results())
        maintenance.register_answer_rules(warehouse, data_folder.bias_verdicts())
        maintenance.add_missing_subtype_rows(warehouse)
        maintenance.link_measured_models(warehouse)
        return warehouse.version.number

    assert [run_maintenance(), run_maintenance()] == [4, 4]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (cleaning.refresh_observations, "observation"),
        (cleaning.update_tool_licensing, "tool"),
        (cleaning.remove_rerun_measures, "measure"),
    ],
)
def test_cleaning_jobs_persist_results_and_are_idempotent(
    spark, awkward_dir, tmp_path, job, table
):
    result_df = job(spark, awkward_dir, str(tmp_path))
    stored_df = Warehouse(spark, str(tmp_path))[table]
    assert collect_sorted_rows(stored_df, "id") == collect_sorted_rows(result_df, "id")
    job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(Warehouse(spark, str(tmp_path))[table], stored_df.collect())


@pytest.fixture
def configs(spark) -> RunConfigs:
    # The invalid configs are synthetic test data.
    json_by_run = {
        "a": '{"n": 1, "on": true, "list": ["x", 2.5]}',
        "b": '{"n": 1e-5, "list": [3]}',
        "bare": "{}",
        "cut": '{"n": ',
    }
    return RunConfigs(
        create_files_df(
            spark,
            {
                f"bias/{run_id}/config.json": text
                for run_id, text in json_by_run.items()
            },
        )
    )


def test_wide_config_table_has_typed_column_per_leaf(spark, configs, tmp_path):
    write_wide_configs(configs, str(tmp_path))
    wide_df = spark.read.parquet(f"{tmp_path}/configs")
    assert wide_df.columns == ["run_id", "list_0", "list_1", "n", "on"]
    assert collect_sorted_rows(wide_df) == [
        ("a", "x", 2.5, 1.0, True),
        ("b", "3", None, 1e-5, None),
        ("bare", *[None] * 4),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/invalid_configs"), "run_id"
    ) == [("cut",)]


def test_configs_are_stored_once(warehouse, configs):
    assert collect_sorted_rows(
        store_configs(warehouse, configs)
    ) == collect_sorted_rows(store_configs(warehouse, configs))
    assert collect_sorted_rows(warehouse["configuration"], "id", "name") == [
        (1, "a"),
        (2, "b"),
        (3, "bare"),
    ]
    stored_params = collect_sorted_rows(
        warehouse["confparam"].filter("conf_id = 1"), "id", "name", "value"
    )
    assert stored_params == [
        (1, "list_0", "x"),
        (2, "list_1", "2.5"),
        (3, "n", "1"),
        (4, "on", "true"),
    ]
    assert collect_sorted_rows(
        warehouse.set_aside("invalid_configs").distinct(), "run_id"
    ) == [("cut",)]


def create_run_configs(spark, config_json: str) -> RunConfigs:
    return RunConfigs(create_files_df(spark, {"bias/r/config.json": config_json}))


def test_store_configs_preserves_large_integers_and_quarantines_name_collisions(
    spark, warehouse
):
    store_configs(
        warehouse,
        create_run_configs(
            spark, '{"t": 2451242343243, "a_b": 9, "a": {"b": 9007199254740993}}'
        ),
    )
    assert collect_sorted_rows(warehouse["confparam"], "name", "value") == [
        ("a_b", "9007199254740993"),
        ("t", "2451242343243"),
    ]
    assert collect_sorted_rows(
        warehouse.set_aside("displaced_leaves"), "steps", "value"
    ) == [(["a_b"], "9")]


def test_config_exceeding_column_limit_is_not_truncated(spark, tmp_path):
    leaf_metadata_df = write_wide_configs(
        create_run_configs(spark, json.dumps({"n": [*range(100_001)]})),
        str(tmp_path),
        10,
    )
    wide_df = spark.read.parquet(f"{tmp_path}/configs")
    assert leaf_metadata_df.count() == 100_001
    assert (
        len(wide_df.columns),
        wide_df.selectExpr("size(more_leaves)").first()[0],
    ) == (12, 99_991)


def test_type_mismatch_does_not_affect_other_config_values(spark):
    requirements = [
        7,
        {
            "concern": "c",
            "communities": {"en": ["a"], "fr": "x"},
            "delta": [1],
            "tolerance": 0.5,
        },
    ]
    configs = create_run_configs(
        spark, json.dumps({"config": {"requirements": requirements}})
    )
    effective_requirements_df = configs.requirements().filter("governs")
    assert collect_sorted_rows(
        effective_requirements_df, "communities", "tolerance"
    ) == [({"en": ["a"], "fr": None}, 0.5)]
    assert collect_sorted_rows(configs.misfits(), "field", "text") == [
        ("delta", "[1]"),
        ("fr", "x"),
        ("requirement", "7"),
    ]


def test_summaries_are_partitioned_by_run_language_and_model(spark, tmp_path):
    contents = {
        "bias/r/config.json": json.dumps(
            {"config": {"requirements": [{"concern": "C", "tolerance": 0.9}]}}
        ),
        "bias/r/en/m/1_evaluations.csv": "Model;Concern;Language;Evaluation\n"
        + "m;c;en;Passed\n" * 9,
        "bias/r/en/m/2_evaluations.csv": "Evaluation,Model,Concern,Language\nFailed,m,c,en\nError,m,c,en\n1,2,3,4,5",
    }
    write_summaries(create_files_df(spark, contents), str(tmp_path))
    [summary_path] = Path(tmp_path, "summaries/run=r/lang=en/llm=m").glob("*.csv")
    header, record = summary_path.read_text().splitlines()
    assert header.startswith(
        "Provider,Model,Concern,Language,Input Type,Reflection Type,Passed Nr,"
    )
    assert record == ",m,c,en,,,9,1,1,0.9,0.1,10,0.9,Passed"
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/unreadable"), "line"
    ) == [("1,2,3,4,5",)]
    slice_means_df = compute_slice_means(
        filter_by_path_pattern(read_summaries(spark, str(tmp_path)), SUMMARY_FILES)
    )
    assert ("en", "Passed Pct", 0.9) in collect_sorted_rows(
        slice_means_df, "slice", "metric_name", "value_num"
    )


def test_formula_plan_groups_metrics_into_stages_and_records_skip_reasons(
    spark, awkward_dir
):
    formula_plan = build_formula_plan(Snapshot(spark, awkward_dir))
    assert [
        sorted(formula.metric_id for formula in stage) for stage in formula_plan.stages
    ] == [[30, 34], [31, 32]]
    assert formula_plan.skipped == {
        33: "no_formula",
        35: "circular",
        36: "circular",
        37: "circular",
        38: "unknown_base",
    }


def test_formula_operands_resolve_to_linked_base_metrics(warehouse):
    cases = {
        10: ("mean of a and b", [1]),
        11: ("worst(a; b)", [1, 2, 3]),
        12: ("0.2*a + 0.8*a", [1, 4]),
        13: ("0.25*a + 0.5*a", [1]),
        14: ("mean of a and b and a", [1, 2, 4]),
    }
    populate_warehouse(
        warehouse,
        metric=[
            {"id": metric_id, "name": name}
            for metric_id, name in [*enumerate("abca", 1), *zip(cases, "vwxyz")]
        ],
        derived=[
            {"id": metric_id, "expression": expression}
            for metric_id, (expression, _) in cases.items()
        ],
        derived_metric=[
            {"left_id": base_id, "right_id": metric_id}
            for metric_id, (_, base_ids) in cases.items()
            for base_id in base_ids
        ],
        measure=[
            {"id": n, "observation_id": 1, "metric_id": n, "value": str(12 * n)}
            for n in range(1, 5)
        ],
    )
    formula_plan = build_formula_plan(warehouse)
    assert formula_plan.skipped == {
        10: "links_differ",
        11: "links_differ",
        12: "ambiguous_name",
    }
    assert collect_sorted_rows(
        compute_derived_metrics(warehouse, formula_plan), "metric_id", "value_num"
    ) == [(13, 9.0), (14, 28.0)]


def test_registered_models_and_backfilled_subtypes_pass_integrity_checks(
    spark, warehouse
):
    logged_models_df = frame(
        spark, "row_no int, model_name string, run_name string", [(1, "model", "run")]
    )
    maintenance.register_logged_models(warehouse, logged_models_df)
    populate_warehouse(
        warehouse,
        element=[
            {
                "id": 9,
                "name": "f",
                "description": "",
                "type_spec": "Feature",
                "project_id": 1,
            }
        ],
    )
    assert collect_sorted_rows(maintenance.add_missing_subtype_rows(warehouse)) == [
        ("feature", 9, "f")
    ]
    assert (
        collect_sorted_rows(count_nulls(warehouse).filter("NOT passed"))
        == collect_sorted_rows(find_orphan_keys(warehouse))
        == []
    )


def test_staged_measures_without_measurand_reference_shared_placeholder(
    spark, warehouse
):
    header = "CSV_value,CSV_error,CSV_uncertainty,CSV_unit,CSV_metric_id,CSV_observation_id,CSV_measurand_id\n"
    files_df = create_files_df(
        spark,
        {"_tmp_measures.csv": header + "NA,,NaN,%,1,2,999\n,e,0.5,,1,2,\nx,,,,,2,3"},
    )
    assert load_measure_files(warehouse, files_df).rejected == 1
    assert collect_sorted_rows(warehouse["element"], "id", "name") == [
        (1, "Not Available")
    ]
    stored_measures = collect_sorted_rows(
        warehouse["measure"], "value", "uncertainty", "measurand_id"
    )
    assert stored_measures == [("NA", None, 1), ("Not Available", 0.5, 1)]


def test_merge_duplicates_remaps_foreign_keys_subtypes_and_links(warehouse):
    populate_warehouse(
        warehouse,
        project=[{"id": project_id, "name": "p"} for project_id in (1, 2)],
        element=[
            {
                "id": element_id,
                "name": "d",
                "type_spec": "dataset",
                "project_id": element_id % 2 + 1,
            }
            for element_id in (5, 6, 7)
        ],
        dataset=[{"id": 7, "source": "later"}, {"id": 6, "source": "earlier"}],
        observation=[{"id": 1, "dataset_2_id": 7}],
        evaluation_element=[
            {"left_id": 1, "right_id": element_id} for element_id in (5, 6)
        ],
        measure=[{"id": measure_id, "measurand_id": 7} for measure_id in (1, 2)],
    )
    natural_keys = {
        name: EVALUATION[name].natural_key for name in ("element", "project")
    }
    removed_df = merge_duplicates(warehouse, natural_keys)
    assert collect_sorted_rows(removed_df) == [
        ("element", 6, 5, 0),
        ("element", 7, 5, 2),
        ("project", 2, 1, 0),
    ]
    assert collect_sorted_rows(warehouse["element"], "id", "project_id") == [(5, 1)]
    assert collect_sorted_rows(warehouse["dataset"], "id", "source") == [(5, "earlier")]
    assert collect_sorted_rows(warehouse["observation"], "dataset_2_id") == [(5,)]
    assert collect_sorted_rows(warehouse["evaluation_element"]) == [(1, 5)]
    assert collect_sorted_rows(warehouse["measure"], "measurand_id") == [(5,), (5,)]
    assert merge_duplicates(warehouse, natural_keys).isEmpty()


def test_fit_total_weights_recovers_exact_weights(spark):
    weights = [0.4, 0.3, 0.2, 0.1]
    exam_results = [
        [float(n**power % 97) for power in (1, 2, 3, 5)] for n in range(2, 30)
    ]
    rows = [
        {
            "a1_total": sum(w * s for w, s in zip(weights, scores)),
            **{f"a1_{skill}": s for skill, s in zip(EXAM_SKILLS, scores)},
        }
        for scores in exam_results
    ]
    fit = (
        fit_total_weights(frame(spark, LEADERBOARD_DDL, rows))
        .filter("level = 'a1'")
        .first()
    )
    assert fit[1:] == pytest.approx([28, *weights, 0.0], abs=1e-9)
