"""Test each corpus query against brute force and any SQL equivalent, on edge-case rows and the test tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries, sql
from tests.llm import brute_force
from tests.llm.brute_force import read_column_by_id, sha256, words

PII_PATTERN = re.compile(
    r"[\w.]{1,64}@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|\"[0-9a-f]{40}\""
)


@pytest.fixture(scope="module")
def running(request, spark, corpus_dir):
    """Run the queries for all selected tests concurrently. Each test must be named after its query."""
    names = {
        item.originalname.removeprefix("test_")
        for item in request.session.items
        if item.path == request.path
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                lambda n: getattr(queries, n)(spark, corpus_dir).toArrow(), name
            )
            for name in names
        }


@pytest.fixture
def result(request, running) -> dict[int, dict]:
    return rows_by_id(running[request.node.originalname.removeprefix("test_")].result())


def rows_by_id(table) -> dict[int, dict]:
    by_id = {row.pop(table.column_names[0]): row for row in table.to_pylist()}
    assert len(by_id) == table.num_rows
    return by_id


def run_sql(statement: str, corpus_dir: str, table_name: str) -> dict[int, dict]:
    connection = duckdb.connect().register(
        table_name, pq.read_table(f"{corpus_dir}/{table_name}.parquet")
    )
    return rows_by_id(connection.sql(statement).to_arrow_table())


@pytest.fixture
def texts(corpus_dir) -> dict[int, str]:
    return {
        doc_id: text or ""
        for doc_id, text in read_column_by_id(corpus_dir, "documents", "text").items()
    }


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_token_counts(tokenizer_dir, result, texts):
    def expected_row(text: str) -> dict:
        n_tokens = len(
            brute_force.word_library(tokenizer_dir).encode(
                text, add_special_tokens=False
            )
        )
        return {
            "n_bytes": len(text.encode()),
            "n_tokens": n_tokens,
            "over_limit": n_tokens > 2048,
        }

    assert result == {doc_id: expected_row(text) for doc_id, text in texts.items()}


def test_source_mix(result, texts, corpus_dir):
    sources = read_column_by_id(corpus_dir, "documents", "source")
    sizes = Counter()
    for doc_id, text in texts.items():
        sizes[sources[doc_id]] += len(words(text))
    targets = brute_force.compute_mix_targets(sizes)

    assert result.keys() == texts.keys()
    for doc_id, row in result.items():
        source = sources[doc_id]
        assert (row["size"], row["source_size"]) == (
            len(words(texts[doc_id])),
            sizes[source],
        )
        assert row["target"] == pytest.approx(targets[source])
        assert row["taken"] == row["copies"] * row["size"] and row["copies"] <= 2
        assert abs(row["copies"] - targets[source] / max(sizes[source], 1)) < 1


def test_near_duplicate_texts(result, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    roots = brute_force.simhash_components(fingerprints)
    assert result == {
        key: {"fingerprint": f"{fingerprints[key]:016x}", "component_id": roots[key]}
        for key in texts
    }


def test_near_duplicate_vectors(result, corpus_dir):
    vectors = read_column_by_id(corpus_dir, "embeddings", "embedding")
    links = brute_force.cosine_links(vectors, 0.95)
    roots = brute_force.min_id_components(vectors, links)
    degrees = Counter(node for link in links for node in link)
    assert result == {
        key: {
            "n_links": degrees[key],
            "component_id": roots[key],
            "kept": key == roots[key],
        }
        for key in vectors
    }
    assert result == run_sql(sql.NEAR_DUPLICATE_VECTORS_SQL, corpus_dir, "embeddings")


def test_quality_scores(result, texts, corpus_dir):
    assert result.keys() == texts.keys()
    for doc_id, row in result.items():
        assert row["held_out"] == (assign_fold(doc_id, 3) == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    labels = read_column_by_id(corpus_dir, "labels", "quality")
    is_correct = [
        result[key]["predicted"] == label
        for key, label in labels.items()
        if result[key]["held_out"]
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct)


def test_pseudonymized_texts(result, corpus_dir):
    def to_format_mask(text: str) -> str:
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))

    texts = read_column_by_id(corpus_dir, "documents", "text")
    assert result.keys() == texts.keys() and any(
        row["pseudonyms"] for row in result.values()
    )
    for doc_id, row in result.items():
        text, new_text = texts[doc_id], row["text"]
        assert (
            to_format_mask(new_text) == to_format_mask(text)
            if row["pseudonyms"]
            else new_text == text
        )
        assert all(entry["pseudonym"] in new_text for entry in row["pseudonyms"])
        assert [
            value for value in PII_PATTERN.findall(text or "") if value in new_text
        ] == []


def test_language_model_scores(result, texts):
    model = brute_force.NgramModel(
        text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2
    )

    def expected_row(doc_id: int, text: str) -> dict:
        n_tokens = len(words(text)) + 1
        return {
            "held_out": assign_fold(doc_id, 7) == 2,
            "n_tokens": n_tokens,
            "n_known": model.known(text),
            "train_tokens": model.totals[()],
            "base_score": pytest.approx(model.score(text, order=1), rel=1e-9),
            "score": pytest.approx(model.score(text), abs=0.025 * n_tokens),
        }

    assert result == {
        doc_id: expected_row(doc_id, text) for doc_id, text in texts.items()
    }


def test_byte_pair_round_trip(tokenizer_dir, result, texts):
    def expected_row(text: str) -> dict:
        ids = brute_force.byte_library(
            f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
        ).encode_ordinary(text)
        return {
            "n_tokens": len(ids),
            "ids_sha256": sha256(",".join(map(str, ids))),
            "decoded_sha256": sha256(text),
        }

    assert result == {doc_id: expected_row(text) for doc_id, text in texts.items()}


def test_repeated_passages(result, texts, corpus_dir):
    def expected_row(doc_words: list[str], removed: set[int]) -> dict:
        starts, ends = (
            sorted(i for i in removed if i + step not in removed) for step in (-1, 1)
        )
        return {
            "n_words": len(doc_words),
            "n_removed": len(removed),
            "kept_sha256": sha256(
                " ".join(word for i, word in enumerate(doc_words) if i not in removed)
            ),
            "removed": [
                {"start": start, "stop": end + 1}
                for start, end in zip(starts, ends, strict=True)
            ],
        }

    removed_by_doc = brute_force.removed_positions(texts, 50)
    assert any(removed_by_doc.values())
    assert result == {
        doc_id: expected_row(words(text), removed_by_doc[doc_id])
        for doc_id, text in texts.items()
    }
    assert result == run_sql(sql.REPEATED_PASSAGES_SQL, corpus_dir, "documents")
