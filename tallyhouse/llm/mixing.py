"""Resample the sources of a corpus to target weights using only built-in Spark functions.

Sizes are summed per source and converted to a sampling rate. Each document is then emitted
``floor(rate)`` times, plus once more if a hash of its id falls below the rate's fractional part.
Documents are sampled independently, so no source needs to be sorted or collected, whatever its size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.errors import TallyhouseError
from tallyhouse.functions.text import column
from tallyhouse.llm.texts import get_columns_except
from tallyhouse.operators.frames import pick
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.numbering import assign_row_numbers
from tallyhouse.runtime.literals import typed_literal
from tallyhouse.runtime.scratch import materialize, write_scratch

_PLAN_COLUMNS = ("source_size", "target", "rate")


def compute_source_sizes(
    docs: DataFrame, size: Column, source: str = "source"
) -> DataFrame:
    """Return the total ``source_size`` per ``source``. Null sources form one group, and null sizes count as 0."""
    doc_sizes = pick(docs, source=column(source), size=coalesce(size, lit(0)))
    return materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )


def assign_weights_by_name(
    sources: DataFrame, weights: Mapping[str, float], others: float = 0.0
) -> DataFrame:
    """Add a ``weight`` column by source name. Unlisted sources, including null, default to ``others``."""
    mapped_weight = try_element_at(
        typed_literal(dict(weights), "map<string,double>"), col("source")
    )
    return sources.withColumn("weight", coalesce(mapped_weight, lit(others)))


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    numbered = assign_row_numbers(
        sources, [asc_nulls_last("source")], "weight", after=-1
    ).rows
    weight_index = (col("weight") % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", get(typed_literal(list(weights), "array<double>"), weight_index)
    )


def plan_mix(
    weighted_sources: DataFrame, share: float = 1.0, max_repeats: float = 4.0
) -> DataFrame:
    """Add each source's ``target`` size and sampling ``rate``.

    A budget of ``share`` times the total size is allocated by weight. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed until no target exceeds
    its cap. If all sources are capped, the mix is smaller than requested. A source that is empty or
    has no positive weight gets a target and rate of 0.
    """
    if share < 0 or max_repeats <= 0:
        raise TallyhouseError(
            "share must not be negative, and max_repeats must be positive"
        )
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    cap = size * float(max_repeats)
    sources = write_scratch(weighted_sources, size=F.sum(size), weight=F.sum(weight))
    budget = share * (sources.figures["size"] or 0)

    # Each pass redistributes the excess from newly capped sources by raising the size per unit of weight.
    size_per_weight = 0.0
    num_capped = 0
    capped_size = 0.0
    uncapped_weight = sources.figures["weight"]
    while uncapped_weight:
        size_per_weight = max(size_per_weight, (budget - capped_size) / uncapped_weight)
        prev_num_capped = num_capped
        is_capped = (weight > 0) & (weight * size_per_weight >= cap)
        aggregates = (
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        num_capped, capped_size, uncapped_weight = sources.rows.agg(*aggregates).first()
        if num_capped == prev_num_capped:
            break

    target = least(weight * size_per_weight, cap)
    rate = when(size > 0, least(target / size, lit(float(max_repeats)))).otherwise(0.0)
    return sources.rows.withColumns({"target": target, "rate": rate})


def with_copy_counts(
    docs: DataFrame,
    plan: DataFrame,
    *,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, along with ``source_size``, ``target`` and ``rate``.

    The draw for the extra copy depends only on ``seed`` and the id, so it is the same across reruns
    and for rows with equal or null ids. Sources missing from the plan get no copies. Existing columns
    with these names are overwritten.
    """
    added_columns = [*_PLAN_COLUMNS, "copies"]
    passthrough_columns = [
        col("row")[name].alias(name) for name in get_columns_except(docs, added_columns)
    ]
    return _sample_copy_counts(docs, plan, seed, doc_id, source).select(
        *passthrough_columns, *added_columns
    )


def mix_corpus(
    docs: DataFrame,
    plan: DataFrame,
    *,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Return the mixed corpus, emitting each row unchanged once per copy from :func:`with_copy_counts`."""
    exploded_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return (
        _sample_copy_counts(docs, plan, seed, doc_id, source)
        .select("row", exploded_copies)
        .select("row.*")
    )


def _sample_copy_counts(
    docs: DataFrame, plan: DataFrame, seed: int, doc_id: str, source: str
) -> DataFrame:
    uniform = shiftrightunsigned(xxhash64(lit(seed), column(doc_id)), 11) / float(
        1 << 53
    )
    draws_df = pick(docs, row=struct("*"), source=column(source), draw=uniform)
    joined_df = join_lookup(
        draws_df,
        plan.select("source", *_PLAN_COLUMNS),
        "source",
        "left",
        nulls_match=True,
    )
    rate = coalesce("rate", lit(0.0))
    return joined_df.withColumn(
        "copies", floor(rate) + (col("draw") < rate - floor(rate)).cast("bigint")
    )
