"""Analysis of the language exam leaderboard."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    lit,
    sqrt,
)

from tallyhouse.functions.numbers import finite_or_null, nan_to_null
from tallyhouse.functions.text import strip
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.frames import pick
from tallyhouse.operators.numbering import top_n_per_group
from tallyhouse.operators.reshape import melt
from tallyhouse.runtime.literals import create_literal_df
from tallyhouse.schema.results import EXAM_LEVELS, EXAM_SKILLS, LEVEL_TOTALS

_TERMS = (*EXAM_SKILLS, "total")
_CROSS_PRODUCT_PAIRS = list(combinations_with_replacement(range(len(_TERMS)), 2))

# Skills are treated as collinear if the smallest eigenvalue of their scaled Gram matrix is below this.
_COLLINEARITY_TOLERANCE = 1e-12


def get_level_totals(leaderboard_df: DataFrame) -> DataFrame:
    """Return the summary leaderboard. Totals are copied because they are not a simple mean of the skills."""
    totals = {name: nan_to_null(name) for name in LEVEL_TOTALS}
    return pick(
        leaderboard_df, "row_no", "llm", "size", "family", "closed_open", **totals
    )


def get_top_models(leaderboard_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top open and top closed models per level, ranked by each model's first exam attempt."""
    attempts_df = (
        get_level_totals(leaderboard_df)
        .withColumn("model_name", strip("llm"))
        .filter(col("model_name") != "")
    )
    models_df = keep_first(attempts_df, ["model_name"], ["row_no"]).filter(
        col("closed_open").isin("Open", "Closed")
    )
    scores_df = melt(
        models_df,
        ["row_no", "closed_open", "model_name", "family", "size"],
        [
            {"level": lit(level), "score": col(f"{level}_total")}
            for level in EXAM_LEVELS
        ],
    ).filter(isnotnull("score"))
    top_df = top_n_per_group(
        scores_df, ["level", "closed_open"], [desc("score"), "row_no"], top_n, "place"
    )
    return top_df.select(
        "level", "closed_open", "place", "model_name", "family", "size", "score"
    )


def fit_total_weights(leaderboard_df: DataFrame) -> DataFrame:
    """Fit least-squares weights per level that predict the total from the four skill scores.

    The first pass sums the cross products, giving a 4x4 system per level. RMSE needs a second
    pass, since deriving it from those sums would lose precision when the residuals are small.
    Weights and RMSE are null if the system has no unique solution.
    """
    level_columns = [
        {
            "level": lit(level),
            **{term: finite_or_null(col(f"{level}_{term}")) for term in _TERMS},
        }
        for level in EXAM_LEVELS
    ]
    training_df = melt(leaderboard_df, [], level_columns).dropna()
    products = array(
        *[F.sum(col(_TERMS[i]) * col(_TERMS[j])) for i, j in _CROSS_PRODUCT_PAIRS]
    )
    sums_df = training_df.groupBy("level").agg(
        count("*").alias("rows_used"), products.alias("products")
    )

    fits = {level: {"level": level, "rows_used": 0} for level in EXAM_LEVELS}
    for row in sums_df.collect():
        fits[row.level].update(rows_used=row.rows_used, **_solve_least_squares(row))
    weights_ddl = ", ".join(f"w_{skill} double" for skill in EXAM_SKILLS)
    weights_df = create_literal_df(
        leaderboard_df.sparkSession,
        fits.values(),
        f"level string, rows_used bigint, {weights_ddl}",
    )

    residual = col("total") - sum(
        col(f"w_{skill}") * col(skill) for skill in EXAM_SKILLS
    )
    rmse_df = (
        training_df.join(broadcast(weights_df), "level")
        .groupBy("level")
        .agg(sqrt(avg(residual * residual)).alias("rmse"))
    )
    return weights_df.join(rmse_df, "level", "left")


def _solve_least_squares(sums: Row) -> dict[str, float]:
    moments = np.zeros((len(_TERMS), len(_TERMS)))
    for (i, j), product in zip(_CROSS_PRODUCT_PAIRS, sums.products):
        moments[i, j] = moments[j, i] = product
    gram, target = moments[:-1, :-1], moments[:-1, -1]
    scale = np.sqrt(gram.diagonal())
    if not (np.isfinite(moments).all() and scale.all()):
        return {}
    scaled_gram = gram / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled_gram)[0] < _COLLINEARITY_TOLERANCE:
        return {}
    weights = np.linalg.solve(scaled_gram, target / scale) / scale
    return {f"w_{skill}": float(weight) for skill, weight in zip(EXAM_SKILLS, weights)}
