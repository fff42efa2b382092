"""Exact token counting that skips BPE merges where possible.

Most pre-tokens are vocabulary entries, but the merge order means an entry does not always encode to
a single token. Every entry is therefore encoded once before the job to find those that do. Tasks
count these pre-tokens with a set lookup and run the merges only for the rest, once per distinct
pre-token in each slice of text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer

from tallyhouse.errors import TallyhouseError
from tallyhouse.llm.merges import MergeRules
from tallyhouse.llm.pre_tokens import PreTokenizer
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.texts import EncodedWords, encode_utf8, with_derived_columns

# The supported normalizer sequence, which is safe to apply to each word independently.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise the next unused code point from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    ]


@dataclass(frozen=True)
class TokenCounter:
    """A BPE token counter built by :func:`load_token_counter`. Its size depends only on the vocabulary.

    ``whole_tokens`` holds the pre-tokens verified to encode as a single token. ``final_ids`` maps the
    last byte of a pre-token to its token id, and ``inner_ids`` maps all other bytes.
    """

    special: str
    normalizer: Normalizer
    splitter: PreTokenizer
    inner_ids: np.ndarray
    final_ids: np.ndarray
    rules: MergeRules
    whole_tokens: pa.Array

    def proven_for(self, candidates: pa.Array) -> TokenCounter:
        """Return a copy with a fast path for the ``candidates`` that encode to a single token."""
        return replace(
            self, whole_tokens=candidates.filter(self._merged_lengths(candidates) == 1)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text. A special token counts as one and acts as a word boundary."""
        special_counts = 0
        if self.special:
            special_counts = (
                pc.count_substring_regex(texts, self.special).fill_null(0).to_numpy()
            )
            texts = pc.replace_substring_regex(texts, self.special, " ")
        words = EncodedWords.of(texts)
        return (
            words.texts.holding(
                self._count_words(words.spellings)[words.texts.values]
            ).sums()
            + special_counts
        )

    def _count_words(self, words: pa.Array) -> np.ndarray:
        """Count tokens per word. Pre-tokens never span whitespace, so all words are split at once, one per line."""
        pre_tokens = pa.array(
            self.splitter.split(self._normalized_lines(words)), pa.string()
        ).cast(pa.binary())
        is_newline = pc.equal(pre_tokens, b"\n").to_numpy(zero_copy_only=False)
        is_single_token = pc.is_in(pre_tokens, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        counts = is_single_token.astype(np.int64)
        needs_merge = ~(is_single_token | is_newline)
        merge_inputs = pre_tokens.filter(needs_merge).dictionary_encode()
        counts[needs_merge] = self._merged_lengths(merge_inputs.dictionary)[
            merge_inputs.indices.to_numpy()
        ]
        counts[is_newline] = 0
        return RaggedArray(counts, np.append(0, np.flatnonzero(is_newline) + 1)).sums()

    def _normalized_lines(self, words: pa.Array) -> str:
        # Latin-1 text is already in NFC and lowercases the same way in every Unicode version.
        is_non_latin1 = pc.invert(pc.match_substring_regex(words, r"^[\x00-\xff]*$"))
        non_latin1_words = [
            word.decode(errors="replace")
            for word in encode_utf8(words.filter(is_non_latin1))
        ]
        lowercased = pc.utf8_lower(pc.if_else(is_non_latin1, "", words))
        normalized = pa.array(
            map(self.normalizer.normalize_str, non_latin1_words), lowercased.type
        )
        return b"\n".join(
            [
                *encode_utf8(
                    pc.replace_with_mask(lowercased, is_non_latin1, normalized)
                ),
                b"",
            ]
        ).decode()

    def _merged_lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        token_bytes = RaggedArray.of_bytes(pre_tokens)
        ids = self.inner_ids[token_bytes.values]
        ids[token_bytes.ends - 1] = self.final_ids[
            token_bytes.values[token_bytes.ends - 1]
        ]
        return self.rules.apply(token_bytes.holding(ids)).lengths


def load_token_counter(path: str) -> TokenCounter:
    """Load a counter from ``path`` that matches the ``tokenizers`` library with ``add_special_tokens=False``.

    The file must define a lowercasing byte-level BPE tokenizer that has an end-of-word suffix and drops whitespace.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    word_suffix = model.get("end_of_word_suffix")
    vocabulary = model["vocab"]
    if (
        not word_suffix
        or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
    ):
        raise TallyhouseError(
            f"{path} is not a lower-casing BPE tokenizer with word ends"
        )

    alphabet = _build_byte_alphabet()
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    counter = TokenCounter(
        special="|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        ),
        normalizer=Tokenizer.from_file(path).normalizer,
        splitter=PreTokenizer(
            r"\n|" + config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        ),
        inner_ids=np.array([vocabulary[char] for char in alphabet], np.int32),
        final_ids=np.array(
            [vocabulary[char + word_suffix] for char in alphabet], np.int32
        ),
        rules=MergeRules(
            {
                (vocabulary[left], vocabulary[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            [vocabulary[left + right] for left, right in merges],
        ),
        whole_tokens=pa.array([], pa.binary()),
    )
    byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
    word_final_tokens = [
        entry.removesuffix(word_suffix)
        for entry in vocabulary
        if entry.endswith(word_suffix)
    ]
    return counter.proven_for(
        pa.array(
            [
                entry.translate(byte_decoder).encode("latin-1")
                for entry in word_final_tokens
                if entry
            ]
        )
    )


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each full text, without a shuffle.

    Null, empty and blank texts count as 0. Rows are counted independently, including duplicates. The
    ``keep`` columns (all by default) pass through; an existing ``n_tokens`` column is replaced.
    """
    return with_derived_columns(
        docs, text, "n_tokens bigint", lambda texts: [counter.count(texts)], keep
    )
