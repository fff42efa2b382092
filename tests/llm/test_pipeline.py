"""Tests for each stage of the corpus pipeline."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import PIPELINE_STAGES, run
from tests.llm import brute_force
from tests.llm.odd_corpus import (
    make_edge_case_documents,
    make_edge_case_df,
    write_edge_case_corpus,
)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_corpus(tmp_path_factory.mktemp("corpus"))


def test_each_stage_processes_full_output_of_previous_stage(
    spark, odd_dir, tokenizer_dir, tmp_path
):
    run(spark, odd_dir, str(tmp_path))
    tables = [pq.read_table(tmp_path / name) for name, _ in PIPELINE_STAGES]
    assert all(
        table.column_names == ["doc_id", "text", "lang", "source", "n_chars"]
        for table in tables[:-1]
    )
    filtered, deduped, masked = (
        {row["doc_id"]: row["text"] for row in table.to_pylist()}
        for table in tables[:3]
    )

    long_docs = [
        row
        for row in make_edge_case_documents()
        if len(set(brute_force.words(row["text"]))) > 30
    ]
    assert [
        row["doc_id"]
        for row in long_docs
        if (row["doc_id"] in filtered) != row["quality"]
    ] == []

    roots = brute_force.simhash_components(
        {key: brute_force.simhash(text) for key, text in filtered.items()}
    )
    assert (
        sorted(tables[1]["doc_id"].to_pylist())
        == sorted(set(roots.values()))
        != sorted(filtered)
    )

    changed = {key for key in deduped if masked[key] != deduped[key]}
    assert masked.keys() == deduped.keys() and changed == {
        key for key, text in deduped.items() if "@" in (text or "")
    }

    copy_counts = Counter(tables[3]["doc_id"].to_pylist())
    assert max(copy_counts.values()) == 2 and all(
        row["text"] == masked[row["doc_id"]] for row in tables[3].to_pylist()
    )

    reference = brute_force.byte_library(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")
    assert Counter(tables[4]["doc_id"].to_pylist()) == copy_counts
    for row in tables[4].to_pylist():
        assert row["token_ids"] == reference.encode_ordinary(
            masked[row["doc_id"]] or ""
        )


def test_each_stage_handles_empty_tables_duplicate_rows_and_extra_columns(
    spark, odd_dir, tokenizer_dir
):
    def count_ids(stage, filled: bool) -> Counter:
        docs = make_edge_case_df(spark, filled)
        result = stage(spark, docs, odd_dir).toArrow()
        assert stage is PIPELINE_STAGES[-1][1] or result.column_names == docs.columns
        return Counter(result["doc_id"].to_pylist())

    stages = [stage for _, stage in PIPELINE_STAGES]
    with ThreadPoolExecutor(6) as pool:
        filtered, deduped, masked, mixed, encoded, *empty = pool.map(
            count_ids, stages * 2, [True] * 5 + [False] * 5
        )
    assert not any(empty)
    assert filtered[3] == 1 and deduped == {1: 1, 3: 1} and mixed[2] == 2
    assert masked == encoded == {None: 1, 1: 2, 2: 1, 3: 1}
