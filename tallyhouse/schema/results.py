"""Schemas of the raw results produced by evaluation tools."""

from typing import Literal, NamedTuple


class MetricColumn(NamedTuple):
    """Maps a column of a wide result table to its metric, unit and aggregate function."""

    column: str
    metric: str
    unit: str
    aggregate: Literal["max", "mean", "sum"]


# Language exams: each level has one score per skill and a total.
EXAM_LEVELS = ("a1", "a2", "b1", "b2", "c1", "c2")
EXAM_SKILLS = ("grammar", "lc", "rc", "vocab")
LEVEL_TOTALS = tuple(f"{level}_total" for level in EXAM_LEVELS)
EXAM_SCORES = tuple(
    f"{level}_{skill}" for level in EXAM_LEVELS for skill in (*EXAM_SKILLS, "total")
)

# Retrieval-augmented generation (RAG): the scores given to each answer.
RAG_SCORES = (
    "answer_relevancy",
    "context_precision",
    "context_recall",
    "faithfulness",
    "noise_sensitivity",
)

# Metric columns of a RAG run's per-language summary table.
RAG_AGGREGATES = (
    MetricColumn("total_rows_lang", "total_rows", "count", "max"),
    MetricColumn("unique_strategies_lang", "unique_strategies", "count", "max"),
    *(MetricColumn(f"avg_{score}", score, "ratio", "mean") for score in RAG_SCORES),
    *(
        MetricColumn(f"count_{score}", f"{score}_count", "count", "sum")
        for score in RAG_SCORES
    ),
)

# Deduplication key for logged values. A later row supersedes earlier rows with the same key.
RESULT_KEY = ("run_name", "model_name", "metric_family", "metric_name")

LEADERBOARD_DDL = (
    "row_no bigint, llm string, size bigint, family string, closed_open string, "
    + ", ".join(f"{score} double" for score in EXAM_SCORES)
)

LONG_RESULTS_DDL = (
    "row_no bigint, run_name string, model_name string, metric_family string, metric_name string, "
    "metric_value string"
)

RAG_ROWS_DDL = (
    "row_no bigint, run_id string, question string, original_question string, user_input string, "
    "variant string, paraphrase_number bigint, question_index bigint, source_language string, "
    "target_language string, strategy string, translate_context boolean, answer string, "
    "prediction string, ground_truth string, reference string, reference_context string, "
    "retrieved_contexts string, " + ", ".join(f"{score} double" for score in RAG_SCORES)
)

BIAS_VERDICTS_DDL = (
    "row_no bigint, run_id string, tested_at timestamp_ntz, provider string, model string, "
    "concern string, language string, input_type string, reflection_type string, template string, "
    "oracle_evaluation string, oracle_prediction string, evaluation string"
)

BIAS_RESPONSES_DDL = "run_id string, language string, provider string, model string, instance string, response string"

RESULT_FILES_DDL = "path string, arrived_at timestamp_ntz, content string"

AUDIT_MEASURES_DDL = "row_no bigint, observation_id bigint, measurand_id bigint, metric_id bigint, value string, unit string"
