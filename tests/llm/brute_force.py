"""Brute-force reference implementations of the corpus operators, for small inputs."""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from itertools import combinations, cycle
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tallyhouse.llm.byte_bpe import SPLIT_PATTERN


def read_column_by_id(folder: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@cache
def word_library(folder: str) -> Tokenizer:
    return Tokenizer.from_file(f"{folder}/word_bpe_49k.json")


@cache
def byte_library(path: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def min_id_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def simhash(text: str | None) -> int:
    tokens = lowercase_words(text)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def simhash_components(fingerprints: Mapping[int, int]) -> dict[int, int]:
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return min_id_components(fingerprints, similar_pairs)


def cosine_links(
    vectors: Mapping[int, Sequence | None], threshold: float
) -> list[tuple[int, int]]:
    arrays = {
        key: np.array(vector, float)
        for key, vector in vectors.items()
        if vector is not None
    }
    unit_vectors = {
        key: arr / np.linalg.norm(arr)
        for key, arr in arrays.items()
        if np.isfinite(arr).all() and arr.any()
    }
    pairs = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
    ]
    return [(a, b) for a, b in pairs if unit_vectors[a] @ unit_vectors[b] >= threshold]


def compute_mix_targets(sizes: Mapping[str | None, int]) -> dict[str | None, float]:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((3, 1, 2)))
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in allocations if allocations[name] > 2 * sizes[name]]
        if not over_cap:
            return targets | allocations
        for name in over_cap:
            targets[name] = 2.0 * sizes[name]
            budget -= targets[name]
            del weights[name]


def removed_positions(
    texts: Mapping[int, str | None], window_size: int
) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        windows = [
            tuple(tokens[start : start + window_size])
            for start in range(len(tokens) - window_size + 1)
        ]
        removed[doc_id] = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        seen.update(windows)
    return removed


class NgramModel:
    """In-memory n-gram model with interpolated absolute discounting over add-one unigrams. None marks text boundaries."""

    def __init__(
        self, texts: Iterable[str | None], order: int = 3, discount: float = 0.75
    ):
        self.order, self.discount = order, discount
        self.counts = Counter()
        self.totals = Counter()
        self.successors = Counter()
        for text in texts:
            self.counts.update(
                ngram[start:]
                for ngram in self.grams(text)
                for start in range(len(ngram))
            )
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.successors[ngram[:-1]] += 1

    def grams(self, text: str | None) -> list[tuple]:
        tokens = (None, *lowercase_words(text), None)
        return [
            tokens[max(stop - self.order, 0) : stop]
            for stop in range(2, len(tokens) + 1)
        ]

    def chance(self, ngram: tuple) -> float:
        total = self.totals[ngram[:-1]]
        successors = self.successors[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (total + successors + 1)
        if not total:
            return self.chance(ngram[1:])
        return (
            max(self.counts[ngram] - self.discount, 0)
            + self.discount * successors * self.chance(ngram[1:])
        ) / total

    def score(self, text: str | None, order: int | None = None) -> float:
        return sum(
            math.log10(self.chance(ngram[-(order or self.order) :]))
            for ngram in self.grams(text)
        )

    def known(self, text: str | None) -> int:
        return sum(ngram[-1:] in self.counts for ngram in self.grams(text))
