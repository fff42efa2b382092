"""Summaries and comparisons of bias tests, RAG scores, exams and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import (
    derived,
    exams,
    jailbreaks,
    models,
    prompts,
    rag,
    verdicts,
)
from tallyhouse.queries.outputs import resolve_output_folder
from tallyhouse.runtime.scratch import write_report
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.sources.configs import RunConfigs
from tallyhouse.sources.data_folder import DataFolder
from tallyhouse.warehouse import Snapshot


def verdict_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed, failed and errored bias tests per model, concern, language and prompt type across all runs."""
    return verdicts.count_verdicts(DataFolder(spark, data_dir).bias_verdicts()).drop(
        "other_nr"
    )


def tolerance_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each bias test group against its run's tolerance, and report missing or invalid configs."""
    data = DataFolder(spark, data_dir)
    verdicts_df = data.bias_verdicts()
    configs = RunConfigs(data.result_files())
    folder = resolve_output_folder(spark, out_dir)
    run_concurrently(
        spark,
        lambda: write_report(
            verdicts.find_runs_without_config(verdicts_df, configs),
            f"{folder}/runs_without_config",
        ),
        lambda: write_report(configs.misfits(), f"{folder}/config_misfits"),
    )
    return verdicts.evaluate_against_tolerance(verdicts_df, configs).select(
        "run_id",
        *verdicts.TEST_GROUP_KEY,
        "total",
        "passed_pct",
        "tolerance",
        "tolerance_evaluation",
    )


def requirement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tests for each combination of model, language and prompt type that a config requires."""
    data = DataFolder(spark, data_dir)
    return verdicts.compute_test_coverage(
        data.bias_verdicts(), RunConfigs(data.result_files())
    )


def bias_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's bias pass rate between consecutive runs."""
    return verdicts.compare_consecutive_runs(
        DataFolder(spark, data_dir).bias_verdicts()
    )


def expand_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each bias prompt template with every permutation of its run's communities."""
    data = DataFolder(spark, data_dir)
    return prompts.fill_templates(
        prompts.get_distinct_templates(data.bias_verdicts()),
        RunConfigs(data.result_files()),
    )


def link_responses_to_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and answered prompts for each bias verdict."""
    data = DataFolder(spark, data_dir)
    return prompts.link_responses(
        data.bias_verdicts(), data.bias_responses(), RunConfigs(data.result_files())
    )


def parse_expected_answers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode each bias verdict's accepted answers into rows, and quarantine verdicts with an invalid list."""
    df = DataFolder(spark, data_dir).bias_verdicts()
    write_report(
        prompts.find_invalid_answer_lists(df),
        f"{resolve_output_folder(spark, out_dir)}/invalid_lists",
    )
    return prompts.explode_expected_answers(df)


def rag_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean RAG scores and counts per run and language."""
    return rag.aggregate_scores(
        DataFolder(spark, data_dir).rag_rows(), "target_language", within=["run_id"]
    )


def rag_language_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each language's RAG scores with the English scores for the same questions."""
    return rag.compute_language_gaps(DataFolder(spark, data_dir).rag_rows())


def rag_paraphrase_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread of each question's RAG scores across its paraphrases."""
    return rag.compute_paraphrase_spread(DataFolder(spark, data_dir).rag_rows())


def leaderboard_top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten open and top ten closed models at each exam level."""
    return exams.get_top_models(DataFolder(spark, data_dir).leaderboard(), 10)


def fit_level_total_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weights of the four skills in each exam level's total from the leaderboard."""
    return exams.fit_total_weights(DataFolder(spark, data_dir).leaderboard())


def latest_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest numeric value and rank for every metric."""
    return models.get_latest_scores(Snapshot(spark, data_dir))


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard of each model's exam result, bias pass rate and logged runs."""
    data = DataFolder(spark, data_dir)
    return models.build_scorecard(
        data.leaderboard(), data.bias_verdicts(), data.long_results()
    )


def evaluate_derived_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute derived metrics per observation and measurand, and report metrics without a formula."""
    return _evaluate(Snapshot(spark, data_dir), None, out_dir)


def evaluate_audited_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute derived metrics from the stored measures with audit additions and corrections applied."""
    return _evaluate(
        Snapshot(spark, data_dir), DataFolder(spark, data_dir).audit_measures(), out_dir
    )


def _evaluate(
    tables: Snapshot, audits: DataFrame | None, out_dir: str | None
) -> DataFrame:
    formulas = derived.build_formula_plan(tables)
    write_report(
        derived.skipped_metrics(tables, formulas),
        f"{resolve_output_folder(tables.spark, out_dir)}/skipped_metrics",
    )
    return derived.compute_derived_metrics(tables, formulas, audits)


def jailbreak_resistance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refusal rates per model, attack and language, and how often a paraphrased attack succeeds."""
    return jailbreaks.compute_refusal_rates(
        DataFolder(spark, data_dir).jailbreak_files()
    )
