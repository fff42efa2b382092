"""Score analysis for retrieval-augmented generation (RAG) systems. NaN scores are treated as missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.operators.dedupe import keep_last
from tallyhouse.operators.frames import all_present, pick
from tallyhouse.operators.reshape import melt
from tallyhouse.schema.results import RAG_SCORES

_ANSWER_KEY = (
    "run_id",
    "question_index",
    "paraphrase_number",
    "strategy",
    "target_language",
)


def aggregate_scores(
    df: DataFrame, language_col: str = "target_language", within: Sequence[str] = ()
) -> DataFrame:
    """Compute row counts, mean scores and score counts per language.

    ``language`` holds the non-null values of ``language_col``. ``within`` adds grouping columns.
    """
    grouped = df.filter(isnotnull(language_col)).groupBy(
        *within, col(language_col).alias("language")
    )
    return grouped.agg(
        count("*").alias("total_rows_lang"),
        count_distinct("strategy").alias("unique_strategies_lang"),
        *[avg(nan_to_null(score)).alias(f"avg_{score}") for score in RAG_SCORES],
        *[count(nan_to_null(score)).alias(f"count_{score}") for score in RAG_SCORES],
    )


def _get_latest_answers(df: DataFrame) -> DataFrame:
    """Return the latest scores for each variant of a question; earlier rows were superseded by retries."""
    scores = {score: nan_to_null(score) for score in RAG_SCORES}
    return keep_last(
        pick(df.filter(all_present(_ANSWER_KEY)), *_ANSWER_KEY, "row_no", **scores),
        _ANSWER_KEY,
        ["row_no"],
    )


def compute_language_gaps(df: DataFrame, english_code: str = "en") -> DataFrame:
    """Compare scores with the English baseline on the same questions, per language, strategy and metric."""
    latest_df = _get_latest_answers(df)
    join_key = [name for name in _ANSWER_KEY if name != "target_language"]
    is_english = col("target_language") == english_code
    baseline_df = pick(
        latest_df.filter(is_english), *join_key, baseline=struct(*RAG_SCORES)
    )
    metric_columns = [
        {"metric": lit(score), "own": col(score), "english": col("baseline")[score]}
        for score in RAG_SCORES
    ]
    pairs_df = melt(
        latest_df.filter(~is_english).join(baseline_df, join_key),
        ["target_language", "strategy"],
        metric_columns,
    )
    return (
        pairs_df.filter(all_present(["own", "english"]))
        .groupBy(col("target_language").alias("language"), "strategy", "metric")
        .agg(
            count("*").alias("pairs"),
            avg("own").alias("mean_score"),
            avg("english").alias("mean_english"),
            count_if(col("own") < col("english")).alias("worse"),
            count_if(col("own") > col("english")).alias("better"),
        )
    )


def compute_paraphrase_spread(df: DataFrame) -> DataFrame:
    """Compute the range of each score across a question's variants, where at least two were scored."""
    question_key = ["run_id", "question_index", "target_language", "strategy"]
    scores_df = _get_latest_answers(df).unpivot(
        list(_ANSWER_KEY), list(RAG_SCORES), "metric", "score"
    )
    spread_df = (
        scores_df.filter(isnotnull("score"))
        .groupBy(*question_key, "metric")
        .agg(
            count("*").alias("wordings"),
            F.max(when(col("paraphrase_number") == 0, col("score"))).alias(
                "original_score"
            ),
            F.min("score").alias("min_score"),
            avg("score").alias("mean_score"),
            F.max("score").alias("max_score"),
        )
    )
    return spread_df.filter(col("wordings") >= 2)
