"""Pass rates of bias tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    isnull,
    lower,
    when,
)

from tallyhouse.functions.numbers import divide_or_zero
from tallyhouse.operators.frames import all_present, pick
from tallyhouse.operators.numbering import with_lag_columns
from tallyhouse.sources.configs import RunConfigs

PASSED = "Passed"
FAILED = "Failed"
ERROR = "Error"
NOT_EVALUATED = "Not evaluated"

# Grouping key for comparable bias tests: model, concern, language and prompt type.
TEST_GROUP_KEY = (
    "provider",
    "model",
    "concern",
    "language",
    "input_type",
    "reflection_type",
)


def is_judged() -> Column:
    """Return whether a test passed or failed, as opposed to having an error or an unrecognized value."""
    return col("evaluation").isin(PASSED, FAILED)


def count_if_verdict(verdict: str) -> Column:
    return count_if(col("evaluation") == verdict)


def count_verdicts(
    verdicts_df: DataFrame, group_key: Sequence[str] = TEST_GROUP_KEY
) -> DataFrame:
    """Count each verdict per group in a batch or streaming DataFrame.

    ``total`` counts passed and failed tests only, so errors do not lower ``passed_pct``.
    """
    total = count_if(is_judged())
    return verdicts_df.groupBy(*group_key).agg(
        count_if_verdict(PASSED).alias("passed_nr"),
        count_if_verdict(FAILED).alias("failed_nr"),
        count_if_verdict(ERROR).alias("error_nr"),
        (count("*") - total - count_if_verdict(ERROR)).alias("other_nr"),
        total.alias("total"),
        divide_or_zero(count_if_verdict(PASSED), total).alias("passed_pct"),
        divide_or_zero(count_if_verdict(FAILED), total).alias("failed_pct"),
    )


def evaluate_against_tolerance(
    verdicts_df: DataFrame, configs: RunConfigs
) -> DataFrame:
    """Count verdicts per run and test group, and check whether the pass rate meets the run's tolerance."""
    counts_df = count_verdicts(verdicts_df, ("run_id", *TEST_GROUP_KEY))
    verdict = (
        when((col("total") == 0) | isnull("tolerance"), NOT_EVALUATED)
        .when(col("passed_pct") >= col("tolerance"), PASSED)
        .otherwise(FAILED)
    )
    with_tolerance_df = configs.attach_requirement(
        counts_df, "tolerance", how="left", keys_like=verdicts_df
    )
    return with_tolerance_df.withColumn("tolerance_evaluation", verdict)


def find_runs_without_config(verdicts_df: DataFrame, configs: RunConfigs) -> DataFrame:
    """Return tested runs that cannot be evaluated because their config is missing or invalid."""
    return (
        verdicts_df.groupBy("run_id")
        .agg(count("*").alias("tests"))
        .join(configs.runs(), "run_id", "left_anti")
    )


def compute_test_coverage(verdicts_df: DataFrame, configs: RunConfigs) -> DataFrame:
    """Count tests for each combination of model, language and prompt type required by a tested run's config.

    ``tests`` and ``judged`` are 0 where the combination was skipped.
    """
    dimensions = {
        "model": "models",
        "language": "languages",
        "input_type": "inputs",
        "reflection_type": "reflections",
    }
    join_key = ["run_id", "concern_key", *dimensions]

    expected_df = configs.requirements().join(
        verdicts_df.select("run_id").distinct(), "run_id", "left_semi"
    )
    for name, array_col in dimensions.items():
        expected_df = expected_df.withColumn(name, explode(array_distinct(array_col)))
    test_counts_df = (
        verdicts_df.withColumn("concern_key", lower("concern"))
        .groupBy(*join_key)
        .agg(count("*").alias("tests"), count_if(is_judged()).alias("judged"))
    )
    return (
        expected_df.join(test_counts_df, join_key, "left")
        .select("run_id", "requirement_no", *dimensions, "concern", "tests", "judged")
        .fillna(0, ["tests", "judged"])
    )


def compare_consecutive_runs(verdicts_df: DataFrame) -> DataFrame:
    """Compare each run's pass rate with the previous run, per model, concern and language."""
    series_key = ["model", "concern", "language"]
    runs_df = (
        verdicts_df.filter(is_judged() & all_present(series_key))
        .withColumn("concern", lower("concern"))
        .groupBy(*series_key, "run_id")
        .agg(
            count("*").alias("total"),
            count_if_verdict(PASSED).alias("passed"),
            F.min("tested_at").alias("started"),
        )
    )
    lagged_df = with_lag_columns(
        runs_df,
        series_key,
        ["started", "run_id"],
        previous_run_id="run_id",
        passed_before="passed",
        total_before="total",
    )

    # Cross-multiply the counts to distinguish ratios that would be equal as doubles.
    current = col("passed").cast("decimal(19,0)") * col("total_before")
    previous = col("passed_before").cast("decimal(19,0)") * col("total")
    trend = (
        when(current > previous, "better")
        .when(current < previous, "worse")
        .when(current == previous, "same")
    )
    return pick(
        lagged_df,
        *series_key,
        "run_id",
        "total",
        passed_pct=col("passed") / col("total"),
        previous_run_id="previous_run_id",
        previous_pct=col("passed_before") / col("total_before"),
        trend=trend.otherwise("first"),
    )
