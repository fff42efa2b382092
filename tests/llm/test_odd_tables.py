"""Test every operator on empty tables, null and duplicate ids, and column name collisions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from math import log10

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, length, lit, size, when

from tallyhouse.llm import corpus, mixing
from tallyhouse.llm.byte_bpe import round_trip
from tallyhouse.llm.embedding_dedup import cluster_embeddings
from tallyhouse.llm.language_model import fit_language_model, score_texts
from tallyhouse.llm.pseudonyms import pseudonymize
from tallyhouse.llm.quality import Training, fit_quality_classifier, score_quality
from tallyhouse.llm.simhash import cluster_by_simhash
from tallyhouse.llm.sketches import BottomKSketch
from tallyhouse.llm.substrings import remove_duplicate_substrings
from tallyhouse.llm.texts import word_count
from tallyhouse.llm.token_counts import count_tokens
from tests.llm.odd_corpus import make_edge_case_df
from tests.support.frames import frame, collect_sorted_rows


def mixed(docs: DataFrame) -> DataFrame:
    plan = corpus.build_default_mix_plan(docs, word_count(col("text")))
    return mixing.with_copy_counts(docs, plan).select("doc_id", "source_size", "target")


def grouped_vectors(docs: DataFrame) -> DataFrame:
    vector = when(isnotnull("text"), array(length("text"), lit(0.0)))
    return cluster_embeddings(docs.withColumn("embedding", vector), vec_id="doc_id")


def classified(docs: DataFrame) -> DataFrame:
    labels = frame(
        docs.sparkSession,
        "doc_id bigint, quality int",
        [(1, 1), (1, 0), (None, 1), (2, None), (9, 1)],
    )
    return score_quality(docs, fit_quality_classifier(docs, labels)).select(
        "doc_id", F.round("score", 1)
    )


def scored(docs: DataFrame) -> DataFrame:
    scores = score_texts(docs, fit_language_model(docs.filter("doc_id = 3")))
    return scores.select("doc_id", "n_tokens", "n_known", "base_score")


UNSEEN_LOG_PROB = pytest.approx(log10(2 / 3**4))

# Each operator and its expected output for the rows with ids null, 1 (duplicated), 2 and 3.
CASES = {
    "mixing": (mixed, (9, 12.0), (9, 12.0), (3, 6.0), (9, 12.0)),
    "simhash": (
        lambda docs: cluster_by_simhash(docs).drop("fingerprint"),
        (1,),
        (1,),
        (1,),
        (3,),
    ),
    "vectors": (grouped_vectors, (3, 1), (3, 1), (3, 1), (0, 3)),
    "quality": (classified, (0.0,), (0.0,), (0.0,), (0.5,)),
    "language_model": (
        scored,
        *[(4, 1, UNSEEN_LOG_PROB)] * 3,
        (1, 1, pytest.approx(log10(2 / 3))),
    ),
    "pseudonyms": (
        lambda docs: pseudonymize(docs, "made up", report="found").select(
            "doc_id", "text", "found", "row"
        ),
        *[("a b c", [], "x")] * 3,
        (None, [], "x"),
    ),
    "substrings": (
        lambda docs: remove_duplicate_substrings(docs, window=3).select(
            "doc_id", "text", "n_removed"
        ),
        *[("a b c", 0), ("a b c", 0), ("", 3), ("", 0)],
    ),
    "sketches": (
        lambda docs: docs.select("doc_id", size(BottomKSketch().sketch(col("text")))),
        (1,),
        (1,),
        (1,),
        (0,),
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    def run_operator(name: str, filled: bool) -> list[tuple]:
        return collect_sorted_rows(CASES[name][0](make_edge_case_df(spark, filled)))

    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, filled): pool.submit(run_operator, name, filled)
            for name in CASES
            for filled in (True, False)
        }


@pytest.mark.parametrize("operator", CASES)
def test_handles_null_and_duplicate_ids(outcomes, operator):
    _, null_id_row, row_1, row_2, row_3 = CASES[operator]
    expected = [
        (None, *null_id_row),
        (1, *row_1),
        (1, *row_1),
        (2, *row_2),
        (3, *row_3),
    ]
    assert outcomes[operator, True].result() == expected


@pytest.mark.parametrize("operator", CASES)
def test_empty_input_returns_empty_result(outcomes, operator):
    assert outcomes[operator, False].result() == []


@pytest.mark.parametrize(("filled", "counts"), [(True, [0, 3, 3, 3, 3]), (False, [])])
def test_token_operators_overwrite_output_columns_and_preserve_others(
    spark, counter, bpe, filled, counts
):
    docs = make_edge_case_df(spark, filled)
    result = round_trip(count_tokens(docs, counter), bpe)
    assert {name.lower() for name in result.columns} == {
        name.lower() for name in docs.columns
    }
    assert collect_sorted_rows(
        result.selectExpr("n_tokens", "size(token_ids)", "`a.b`")
    ) == [(n, n, "x") for n in counts]


def test_text_over_max_bytes_is_excluded_from_training(spark):
    docs = make_edge_case_df(spark)
    labels = frame(spark, "doc_id bigint, quality int", [(1, 0)])
    assert not fit_quality_classifier(
        docs, labels, training=Training(max_bytes=4)
    ).embeddings.any()
