"""Tests for Elias-Fano sequences, the n-gram trie built on them, and the end-to-end language model."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.errors import TallyhouseError
from tallyhouse.llm.arrays import unique_with_inverse
from tallyhouse.llm.elias_fano import EliasFano
from tallyhouse.llm.language_model import (
    _count_block_ngrams,
    fit_language_model,
    load_language_model,
    score_texts,
)
from tallyhouse.llm.ngram_trie import CERTAIN, IMPOSSIBLE, NgramTrie, Smoothing
from tallyhouse.llm.parcels import pack_varints, unpack_varints
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.vocabulary import TokenBlock
from tallyhouse.runtime.session import settings_of
from tests.llm.brute_force import NgramModel
from tests.support.frames import frame

INTEGER_LISTS = st.lists(st.integers(0, 40) | st.integers(0, 1 << 62))


@settings(deadline=None)
@given(INTEGER_LISTS, INTEGER_LISTS)
def test_elias_fano_returns_values_and_successors(numbers, extra_targets):
    values = np.array(sorted(numbers), np.int64)
    targets = np.array(numbers + extra_targets, np.int64)
    sequence = EliasFano.encode(values)
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    assert (
        sequence.successor(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_elias_fano_overhead_is_about_two_bits_per_value():
    sequence = EliasFano.encode(np.arange(10_000) * 1024 + 1024)
    assert 8 * (len(sequence.low) + len(sequence.high)) < 12.1 * 10_000


@settings(deadline=None)
@given(INTEGER_LISTS)
def test_varints_round_trip(numbers):
    assert (
        unpack_varints(pack_varints(np.array(numbers, np.int64)).to_binary()).tolist()
        == numbers
    )


def test_mixed_width_varints_encode_correctly_across_chunks(monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.arrays.CHUNK_ITEMS", 2)
    numbers = [300, 0, (1 << 63) - 1, 127, 128, 1 << 14, 1]
    packed = pack_varints(np.array(numbers)).to_binary()
    assert [item.hex() for item in packed.to_pylist()] == [
        "ac02",
        "00",
        "ff" * 8 + "7f",
        "7f",
        "8001",
        "808001",
        "01",
    ]
    assert unpack_varints(packed).tolist() == numbers


@settings(deadline=None)
@given(INTEGER_LISTS)
def test_unique_with_inverse_is_sorted_and_reconstructs_input(numbers):
    distinct, inverse = unique_with_inverse(np.array(numbers, np.int64))
    assert distinct.tolist() == sorted(set(numbers))
    assert distinct[inverse].tolist() == numbers


@pytest.mark.parametrize("order", [2, 3, 7, 8])
def test_counts_block_ngrams_whether_or_not_they_fit_in_one_integer(order):
    rng = random.Random(4)
    ids = np.arange(300, 0, -1) << 32
    texts = [[*rng.choices([1, 2, 299], k=rng.randint(0, 12)), 0] for _ in range(50)]
    block = TokenBlock(
        RaggedArray.of_lengths(np.concatenate(texts), [len(text) for text in texts]),
        ids,
        ids,
        ids,
    )
    padded = [ids[[0, *text]].tolist() + [0] * order for text in texts]
    ngrams = [
        tuple(row[i : i + order])
        for row, text in zip(padded, texts)
        for i in range(len(text))
    ]
    counts = _count_block_ngrams(block, np.arange(len(ngrams)) % 2 == 0, order)
    assert sorted(counts.tolist()) == sorted(
        [*ngram, n] for ngram, n in Counter(ngrams[::2]).items()
    )


def test_trie_searches_each_distinct_prefix_once_in_sorted_order(monkeypatch):
    ngrams = np.array([[4, 2, 3], [1, 7, 5], [1, 2, 9], [1, 2, 3]])
    trie = NgramTrie.build(ngrams, np.array([1, 2, 3, 4]), Smoothing(0.5, 20))
    expected = [trie.look_up(ngram[None])[0].tolist() for ngram in ngrams]
    calls = []
    original_successor = EliasFano.successor

    def spy_successor(sequence, targets):
        calls.append(targets.tolist())
        return original_successor(sequence, targets)

    monkeypatch.setattr(EliasFano, "successor", spy_successor)
    assert trie.look_up(np.tile(ngrams, (500, 1))).tolist() == expected * 500
    assert [len(targets) for targets in calls] == [2, 3, 4]
    assert all(targets == sorted(targets) for targets in calls)


def test_memory_mapped_trie_returns_discounted_probabilities_and_backoffs(tmp_path):
    smoothing = Smoothing(0.5, 20)
    path = f"file:{tmp_path}/with space 5%/trie"
    ngrams = np.array([[1, 2, 3], [1, 2, 9], [1, 2, 3], [1, 7, 0], [4, 2, 3]])
    NgramTrie.build(ngrams, np.array([1, 1, 2, 6, 1]), smoothing).save(path)
    codes = NgramTrie.open(path).look_up(
        np.array([[1, 2, 3], [1, 2, 4], [1, 7, 3], [4, 7, 3], [2, 2, 3], [0, 0, 0]])
    )
    expected = [[3.5 / 20, 0.25, 2.5 / 4], [3.5 / 20, 0.25, 0], [5.5 / 20, 1, 0]]
    assert smoothing.probabilities(codes[:3]) == pytest.approx(
        np.array(expected), rel=0.01
    )
    assert codes[3:].tolist() == [[IMPOSSIBLE, CERTAIN, IMPOSSIBLE]] * 3


def test_saved_model_with_skewed_bigram_matches_brute_force(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhouse.llm.texts.SLICE_BYTES", 4000)
    rng = random.Random(3)
    model_dir = str(tmp_path / "model")
    texts = [
        " ".join(f"of the w{rng.randint(0, 150)}" for _ in range(rng.randint(1, 40)))
        for _ in range(200)
    ]
    texts.append(" ".join(reversed(texts[-1].split())))
    docs = frame(spark, "doc_id int, text string", enumerate(texts))
    with settings_of(spark, {"spark.sql.shuffle.partitions": "16"}):
        fit_language_model(docs.filter("doc_id < 150"), model_dir, order=4)
    scores = {
        row.doc_id: row
        for row in score_texts(docs, load_language_model(spark, model_dir)).collect()
    }

    reference = NgramModel(texts[:150], order=4)
    for doc_id, text in enumerate(texts):
        assert scores[doc_id].base_score == pytest.approx(
            reference.score(text, order=1)
        )
        assert scores[doc_id].score == pytest.approx(
            reference.score(text), abs=0.02 * scores[doc_id].n_tokens
        )
    assert scores[199].score > scores[199].base_score > scores[200].score
    with pytest.raises(TallyhouseError, match="new folder"):
        fit_language_model(docs, model_dir)
