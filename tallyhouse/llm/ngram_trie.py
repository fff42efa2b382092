"""Store one shard of an n-gram model as an Elias-Fano trie (Pibiri and Venturini, 2017).

Level ``n`` lists the n-grams, grouped by context and sorted by their last word. It has two monotone
sequences: the pointers, which mark where each context's successors begin, and the word ids, which
are offset by the last value of the previous context. Looking up a word therefore takes one successor
search, for that offset plus its id. Probabilities are quantised to one byte each.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tallyhouse.llm.arrays import iter_chunk_slices, unique_with_inverse
from tallyhouse.llm.elias_fano import EliasFano
from tallyhouse.llm.ragged import RaggedArray

# Quantised codes for probabilities 1 and 0.
CERTAIN, IMPOSSIBLE = 0, 255


@dataclass(frozen=True)
class Smoothing:
    """Absolute discounting over ``tokens`` training tokens, quantised uniformly in log space."""

    discount: float
    tokens: int

    @property
    def _step(self) -> float:
        return math.log(min(self.discount, 1 - self.discount) / max(self.tokens, 1)) / (
            IMPOSSIBLE - 1
        )

    def codes(self, probabilities: np.ndarray) -> np.ndarray:
        return np.rint(np.log(probabilities) / self._step).astype(np.uint8)

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return np.append(np.exp(self._step * np.arange(IMPOSSIBLE)), 0.0).take(codes)


@dataclass(frozen=True)
class TrieLevel:
    """One trie level. ``shares`` encodes discounted n-gram probabilities and ``backoffs`` context backoff weights."""

    pointers: EliasFano
    words: EliasFano
    shares: np.ndarray
    backoffs: np.ndarray

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the position of each (context, word) pair in this level, or -1 if it is missing.

        Pairs are deduplicated and searched in the level's storage order.
        """
        distinct_contexts, distinct_words, inverse = _unique_pairs_with_inverse(
            contexts, words
        )
        positions = np.empty_like(distinct_words)
        for chunk in iter_chunk_slices(len(positions)):
            positions[chunk] = self._search(
                distinct_contexts[chunk], distinct_words[chunk]
            )
        return positions.take(inverse)

    def _search(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        starts = self.pointers[contexts]
        stops = self.pointers[contexts + 1]
        targets = self.words[starts] + words
        positions = self.words.successor(targets)
        is_match = (starts < positions) & (
            self.words[np.minimum(positions, stops)] == targets
        )
        return np.where(is_match, positions - 1, -1)


@dataclass(frozen=True)
class NgramTrie:
    """A trie of all n-grams whose leading bigram belongs to one shard.

    A shard has complete counts for its contexts of two or more words, but only partial counts for
    single words. Unigram counts and backoff weights are therefore stored with the vocabulary. Bigram
    probabilities are normalized by the total token count, so callers must divide them by the relative
    frequency of the first word.
    """

    levels: list[TrieLevel]

    @classmethod
    def build(
        cls, ngrams: np.ndarray, counts: np.ndarray, smoothing: Smoothing
    ) -> NgramTrie:
        """Build a trie from rows of word ids, which may be duplicated and are padded with 0 at the end of a text."""
        empty_codes = np.empty(0, np.uint8)
        nodes = np.zeros(len(ngrams), np.int64)
        context_counts = np.ones(1)
        levels = []
        for depth in range(ngrams.shape[1]):
            has_word = ngrams[:, depth] > 0
            if not has_word.all():
                ngrams = ngrams.compress(has_word, axis=0)
                counts = counts[has_word]
                nodes = nodes[has_word]
            contexts, words, nodes = _unique_pairs_with_inverse(nodes, ngrams[:, depth])
            successors = RaggedArray.of_lengths(
                words, np.bincount(contexts, minlength=len(context_counts))
            )
            ngram_counts = np.bincount(nodes, counts)

            last_words = np.append(0, words)[successors.ends] * (successors.lengths > 0)
            offset_ids = np.append(
                0, words + successors.spread(np.cumsum(last_words) - last_words)
            )
            prob_codes = backoff_codes = empty_codes
            if depth > 0:
                denominator = (
                    context_counts[contexts] if depth > 1 else smoothing.tokens
                )
                prob_codes = smoothing.codes(
                    (ngram_counts - smoothing.discount) / denominator
                )
            if depth > 1:
                backoff_weights = (
                    smoothing.discount * successors.lengths / context_counts
                )
                backoff_codes = smoothing.codes(
                    np.where(successors.lengths > 0, backoff_weights, 1.0)
                )
            levels.append(
                TrieLevel(
                    EliasFano.encode(successors.offsets),
                    EliasFano.encode(offset_ids),
                    prob_codes,
                    backoff_codes,
                )
            )
            context_counts = ngram_counts
        return cls(levels)

    def first_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first-level word ids and their distinct successor counts in this shard."""
        positions = np.arange(len(self.levels[0].words))
        return self.levels[0].words[positions[1:]], np.diff(
            self.levels[1].pointers[positions]
        )

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each row's leading bigram probability code, then a backoff and a probability code for
        each further word. Missing n-grams have probability 0, and missing contexts have backoff weight 1.
        """
        codes = np.full((len(ngrams), 2 * len(self.levels) - 3), IMPOSSIBLE, np.uint8)
        codes[:, 1::2] = CERTAIN
        row_indices = np.arange(len(ngrams))
        nodes = np.zeros(len(ngrams), np.int64)
        for depth, level in enumerate(self.levels):
            if depth > 1:
                codes[:, 2 * depth - 3][row_indices] = level.backoffs.take(nodes)
            nodes = level.find(nodes, ngrams[:, depth][row_indices])
            matches = np.flatnonzero(nodes >= 0)
            row_indices = row_indices.take(matches)
            nodes = nodes.take(matches)
            if depth > 0:
                codes[:, 2 * depth - 2][row_indices] = level.shares.take(nodes)
        return codes

    def save(self, uri: str) -> None:
        """Write an Arrow file with one row per level. The write is idempotent, so task retries are safe."""
        columns = {}
        for name in ("pointers", "words"):
            sequences = [getattr(level, name) for level in self.levels]
            columns[f"{name}_low_bits"] = [sequence.low_bits for sequence in sequences]
            columns[f"{name}_low"] = [sequence.low.tobytes() for sequence in sequences]
            columns[f"{name}_high"] = [
                sequence.high.tobytes() for sequence in sequences
            ]
        for name in ("shares", "backoffs"):
            columns[name] = [getattr(level, name).tobytes() for level in self.levels]

        table, (filesystem, path) = pa.table(columns), _resolve_filesystem(uri)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, table.schema
        ) as writer:
            writer.write_table(table)
        filesystem.move(temp_path, path)

    @classmethod
    def open(cls, uri: str) -> NgramTrie:
        """Memory-map a trie file. Files in object stores cannot be mapped and are read in full."""
        filesystem, path = _resolve_filesystem(uri)
        source = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        batch = pa.ipc.open_file(source).get_batch(0)

        def read_array(name: str, depth: int) -> np.ndarray:
            _, offsets, data = batch[name].buffers()
            start, stop = np.frombuffer(offsets, np.int32)[depth : depth + 2]
            return np.frombuffer(data or b"", np.uint8)[start:stop]

        def read_sequence(name: str, depth: int) -> EliasFano:
            low_bits = batch[f"{name}_low_bits"][depth].as_py()
            return EliasFano(
                low_bits,
                read_array(f"{name}_low", depth),
                read_array(f"{name}_high", depth),
            )

        def read_level(depth: int) -> TrieLevel:
            codes = read_array("shares", depth), read_array("backoffs", depth)
            return TrieLevel(
                read_sequence("pointers", depth), read_sequence("words", depth), *codes
            )

        return cls([read_level(depth) for depth in range(batch.num_rows)])


def _unique_pairs_with_inverse(
    contexts: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the contexts and words of the sorted distinct pairs, plus each input pair's index among them."""
    word_bits = int(words.max(initial=0)).bit_length()
    pairs, inverse = unique_with_inverse(contexts << word_bits | words)
    return pairs >> word_bits, pairs & (1 << word_bits) - 1, inverse


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI (unescaped, with ``s3a`` for S3)."""
    return fs.FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))
