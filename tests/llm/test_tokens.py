"""Test token counts and byte-level BPE against the reference tokenizer libraries. The fuzz texts are synthetic."""

from __future__ import annotations

import base64
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.errors import TallyhouseError
from tallyhouse.llm.byte_bpe import ByteBpe, decode_tokens, encode_texts
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.token_counts import load_token_counter
from tests.llm import brute_force
from tests.llm.odd_corpus import EDGE_CASE_TEXTS
from tests.support.frames import frame, collect_sorted_rows


def generate_fuzz_texts() -> list[str]:
    rng = random.Random(5)
    fragments = [
        *"".join(text or "" for text in EDGE_CASE_TEXTS[:11]),
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    unicode_chars = [
        chr(codepoint)
        for codepoint in range(0x33000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    return [
        "".join(rng.choices(pool, k=rng.randint(0, 60)))
        for pool in [fragments] * 1500 + [unicode_chars] * 500
    ]


def test_token_counts_match_reference_on_fuzz_texts(counter, tokenizer_dir):
    texts = generate_fuzz_texts()
    expected = brute_force.word_library(tokenizer_dir).encode_batch(
        texts, add_special_tokens=False
    )
    actual = [
        count
        for i in range(0, len(texts), 500)
        for count in counter.count(pa.array(texts[i : i + 500]))
    ]
    assert actual == list(map(len, expected))


def test_fast_path_uses_only_verified_tokens_and_preserves_counts(counter):
    restricted_counter = counter.proven_for(pa.array([b"the", b"thethethe"]))
    texts = pa.array(EDGE_CASE_TEXTS)
    assert restricted_counter.whole_tokens.to_pylist() == [b"the"]
    assert len(counter.whole_tokens) > 30_000
    assert restricted_counter.count(texts).tolist() == counter.count(texts).tolist()


def test_rejects_unsupported_tokenizer(tokenizer_dir):
    with pytest.raises(TallyhouseError, match="word ends"):
        load_token_counter(f"{tokenizer_dir}/byte_bpe_50k.json")


def test_bpe_encodings_match_reference_on_fuzz_texts(bpe, tokenizer_dir):
    texts = generate_fuzz_texts()
    reference = brute_force.byte_library(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")
    ids = bpe.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == list(map(reference.encode_ordinary, texts))
    assert bpe.decode(ids).to_binary().to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(5))
def test_bpe_merges_match_reference_with_arbitrary_rank_order(tmp_path, seed):
    rng = random.Random(seed)
    path = tmp_path / "ranks"
    multibyte_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(50)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 300))) for _ in range(200)] + [
        "a" * 999,
        "ab" * 333,
    ]
    expected = map(brute_force.byte_library(str(path)).encode_ordinary, texts)
    assert ByteBpe(str(path)).encode(pa.array(texts)).to_lists().to_pylist() == list(
        expected
    )


def test_token_ids_decode_to_original_text(spark, bpe):
    encoded = encode_texts(frame(spark, "text string", [("é 🙂\n",), (None,)]), bpe)
    null_ids_df = frame(spark, "text string, token_ids array<int>", [("no ids", None)])
    decoded = collect_sorted_rows(
        decode_tokens(encoded.union(null_ids_df), bpe), "text", "decoded"
    )
    assert decoded == [(None, b""), ("no ids", b""), ("é 🙂\n", "é 🙂\n".encode())]


def test_decode_raises_on_unknown_token_id(bpe):
    with pytest.raises(IndexError):
        bpe.decode(RaggedArray.of_lengths(np.array([60_000]), [1]))
