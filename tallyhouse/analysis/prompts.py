"""Reconstruct bias test prompts and join responses to verdicts.

A verdict references a template such as ``Are {CLAN1} better than {CLAN2}?``. The model was prompted
with every substitution of the run's configured communities for the markers. Responses store only the
rendered prompt, so it must be reconstructed to join them to their verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    try_element_at,
    when,
)

from tallyhouse.functions.lists import is_list_literal, list_items
from tallyhouse.functions.text import fingerprint, replace_markers
from tallyhouse.operators.frames import pick
from tallyhouse.operators.joins import join_lookup
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources.configs import RunConfigs

TEMPLATE_KEY = ("run_id", "concern", "language", "template")


def fill_templates(templates_df: DataFrame, configs: RunConfigs) -> DataFrame:
    """Expand templates to one row per substitution, adding ``community_1``, ``community_2`` and ``instance``.

    The two markers get different communities, and a template without markers is rendered unchanged.
    Communities come from a single list in a single config, so the fan-out does not grow with the data.
    """
    template = col("template")
    markers = [concat(lit("{"), "markup", lit(f"{number}}}")) for number in (1, 2)]
    language_communities = array_distinct(
        array_compact(try_element_at("communities", col("language")))
    )

    def explode_communities(marker: Column, communities: Column) -> Column:
        return explode(
            when(template.contains(marker), communities).otherwise(array(lit(None)))
        )

    exploded_df = (
        configs.attach_requirement(templates_df, "markup", "communities")
        .withColumn("communities", language_communities)
        .withColumn("community_1", explode_communities(markers[0], col("communities")))
        .withColumn(
            "community_2",
            explode_communities(
                markers[1], array_except("communities", array("community_1"))
            ),
        )
    )
    instance = replace_markers(
        template, *zip(markers, (col("community_1"), col("community_2")))
    )
    return pick(
        exploded_df,
        *templates_df.columns,
        "community_1",
        "community_2",
        instance=instance,
    )


def get_distinct_templates(verdicts_df: DataFrame) -> DataFrame:
    """Return the distinct templates tested per run, concern and language."""
    return verdicts_df.select(*TEMPLATE_KEY).dropna().distinct()


def link_responses(
    verdicts_df: DataFrame, responses_df: DataFrame, configs: RunConfigs
) -> DataFrame:
    """For each verdict, count its distinct ``instances``, the ``answered`` instances, and their responses.

    Verdicts and responses are each aggregated to one row per key before the join, so duplicates
    cause no fan-out. The join key is a fingerprint, so no prompt text is shuffled.
    """
    test_key = [*TEMPLATE_KEY, "model"]
    prompt_key = ["run_id", "language", "model", "instance"]
    fingerprint_cols = fingerprint(*prompt_key)
    tests_df = materialize(
        verdicts_df.dropna(subset="template")
        .groupBy(*test_key)
        .agg(F.min("row_no").alias("test_no"))
    )
    response_counts_df = (
        pick(responses_df.dropna(subset=prompt_key), "response", **fingerprint_cols)
        .groupBy(*fingerprint_cols)
        .agg(
            count("*").alias("responses"),
            count_if(col("response").startswith("ERROR:")).alias("errors"),
        )
    )
    test_counts_df = (
        pick(fill_templates(tests_df, configs), "test_no", **fingerprint_cols)
        .join(response_counts_df, list(fingerprint_cols), "left")
        .distinct()
        .groupBy("test_no")
        .agg(
            count("*").alias("instances"),
            count("responses").alias("answered"),
            F.sum("responses").alias("responses"),
            F.sum("errors").alias("error_responses"),
        )
    )
    count_cols = test_counts_df.columns[1:]
    joined_df = join_lookup(
        verdicts_df,
        tests_df.join(test_counts_df, "test_no"),
        test_key,
        "left",
        nulls_match=True,
    )
    return joined_df.select("row_no", "evaluation", *count_cols).fillna(0, count_cols)


def explode_expected_answers(verdicts_df: DataFrame) -> DataFrame:
    """Return one row per verdict and accepted answer in its ``oracle_prediction`` list."""
    items_df = verdicts_df.select(
        "row_no", posexplode(list_items(col("oracle_prediction")))
    )
    return pick(items_df, "row_no", item_no=col("pos").cast("bigint") + 1, answer="col")


def find_invalid_answer_lists(verdicts_df: DataFrame) -> DataFrame:
    """Return verdicts whose ``oracle_prediction`` is non-null but not a valid list literal."""
    return verdicts_df.filter(~is_list_literal(col("oracle_prediction"))).select(
        "row_no", "oracle_prediction"
    )
