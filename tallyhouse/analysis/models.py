"""Model rankings and scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lower,
    try_divide,
    zeroifnull,
)

from tallyhouse.analysis.verdicts import PASSED, count_if_verdict, is_judged
from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.functions.text import strip
from tallyhouse.operators.dedupe import keep_last
from tallyhouse.operators.frames import pick
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.numbering import with_rank
from tallyhouse.reports.measures import get_metric_names, get_numeric_measures
from tallyhouse.runtime.sizing import input_sized_partitioning
from tallyhouse.schema.results import LEVEL_TOTALS
from tallyhouse.warehouse import Tables


def get_latest_scores(tables: Tables) -> DataFrame:
    """Return the latest numeric score per model and metric, with its rank across models.

    Scores are ordered by observation time, so a late-arriving measure does not replace a newer one.
    """
    models_df = pick(
        tables["element"].filter(lower("type_spec") == "model"),
        measurand_id="id",
        model_name="name",
    )
    observations_df = pick(tables["observation"], "when_observed", observation_id="id")
    # Which observations count as hot keys depends on the number of join tasks.
    with input_sized_partitioning(tables["measure"]):
        measures_df = join_lookup(
            get_numeric_measures(tables),
            observations_df,
            "observation_id",
            keys_like=tables["measure"],
        )
    scores_df = measures_df.select(
        "measurand_id", "metric_id", "when_observed", "measure_id", "value_num"
    )
    latest_df = (
        keep_last(
            scores_df, ["measurand_id", "metric_id"], ["when_observed", "measure_id"]
        )
        .join(models_df, "measurand_id")
        .join(get_metric_names(tables, "metric_name"), "metric_id")
        .select(
            "measurand_id",
            "metric_id",
            "model_name",
            "metric_name",
            "measure_id",
            "value_num",
        )
    )
    return with_rank(latest_df, ["metric_id"], "value_num", "measurand_id", "place")


def build_scorecard(
    leaderboard_df: DataFrame, verdicts_df: DataFrame, run_logs_df: DataFrame
) -> DataFrame:
    """Return exam mean, bias pass rate and logged run count per trimmed, lowercased model name."""

    def group_by_model(df: DataFrame, model_col: str) -> GroupedData:
        return df.groupBy(lower(strip(model_col)).alias("model_key"))

    totals = [nan_to_null(name) for name in LEVEL_TOTALS]
    exams_df = group_by_model(leaderboard_df, "llm").agg(
        count("*").alias("exam_rows"),
        try_divide(
            sum(zeroifnull(F.sum(total)) for total in totals), sum(map(count, totals))
        ).alias("exam_mean"),
    )
    bias_df = group_by_model(verdicts_df, "model").agg(
        count_if(is_judged()).alias("bias_tests"),
        try_divide(count_if_verdict(PASSED), count_if(is_judged())).alias(
            "bias_passed_pct"
        ),
    )
    runs_df = group_by_model(run_logs_df, "model_name").agg(
        count_distinct("run_name").alias("logged_runs")
    )
    return (
        exams_df.join(bias_df, "model_key", "full")
        .join(runs_df, "model_key", "full")
        .filter(col("model_key") != "")
        .fillna(0, ["exam_rows", "bias_tests", "logged_runs"])
    )
