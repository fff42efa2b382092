"""Reconciliation of warehouse measures against the source leaderboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from tallyhouse.functions.numbers import nan_to_null, to_number
from tallyhouse.functions.text import strip
from tallyhouse.operators.dedupe import keep_first, keep_last
from tallyhouse.operators.frames import pick
from tallyhouse.operators.joins import broadcast_if_small, join_lookup
from tallyhouse.schema.results import EXAM_SCORES
from tallyhouse.warehouse import Tables


def reconcile_scores(
    tables: Tables,
    leaderboard: DataFrame,
    scores: Sequence[str] = EXAM_SCORES,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compare each score in a model's first leaderboard row with the latest stored measure.

    ``status`` is ``not_stored``, ``same`` (within ``tolerance``, or both missing) or ``different``.
    """
    valid_df = pick(leaderboard, "row_no", *scores, model_name=strip("llm")).filter(
        isnotnull("model_name")
    )
    board = keep_first(valid_df, ["model_name"], ["row_no"]).unpivot(
        "model_name", list(scores), "metric_name", "score"
    )

    metrics = pick(
        tables["metric"].filter(col("name").isin(*scores)),
        metric_id="id",
        metric_name="name",
    )
    scores_df = (
        tables["measure"]
        .withColumnRenamed("id", "measure_id")
        .join(broadcast_if_small(metrics), "metric_id")
    )
    observations = pick(tables["observation"], observation_id="id", model_name="name")
    measures = join_lookup(scores_df, observations, "observation_id")
    join_keys = ["model_name", "metric_name"]
    latest_measures = keep_last(
        measures.select(*join_keys, "measure_id", "value"), join_keys, ["measure_id"]
    )

    comparison_df = pick(
        board.join(latest_measures, join_keys, "left"),
        *join_keys,
        board_value=nan_to_null("score"),
        measure_id="measure_id",
        stored_value=to_number("value"),
    )
    board_value = col("board_value")
    stored_value = col("stored_value")
    is_match = board_value.eqNullSafe(stored_value) | (
        F.abs(board_value - stored_value) < tolerance
    )
    status = (
        when(isnull("measure_id"), "not_stored")
        .when(is_match, "same")
        .otherwise("different")
    )
    return comparison_df.withColumn("status", status)
