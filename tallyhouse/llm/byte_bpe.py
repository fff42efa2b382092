"""Byte-level BPE as a tree reduction.

Encodings form a monoid: :meth:`ByteBpe.join` combines the encodings of two strings into the encoding
of their concatenation. A string is encoded by recursively halving it into short leaves and joining
their encodings bottom-up. The nodes of each tree level are deduplicated and processed as one batch.

The join relies on this invariant: a token sequence is the encoding of its bytes if and only if every
adjacent pair of tokens is the encoding of that pair's bytes. (Consider the first merge that would cross
a token boundary. All earlier merges within those two tokens had the highest priority there, so it would
also occur if the pair were encoded alone.) Therefore, if re-encoding a window around the join boundary
preserves its first and last tokens, every adjacent pair is valid and nothing outside the window can change.
Merges never cross from one match of the split pattern to the next, so the window is empty there.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.merges import MergeRules
from tallyhouse.llm.pre_tokens import PreTokenizer
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.texts import encode_utf8, with_derived_columns

# The split pattern that the GPT-2 family of vocabularies was trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LEAF_BYTES = 8


class ByteBpe:
    """A ``tiktoken``-compatible tokenizer for the rank file at ``path``, without special tokens."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        ids = range(max(tokens_by_rank) + 1)
        merges = {
            (ranks[token[:split_at]], ranks[token[split_at:]]): rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._splitter = PreTokenizer(pattern)
        self._spellings = pa.array(map(tokens_by_rank.get, ids), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._rules = MergeRules(merges, ids)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A pre-token found in the vocabulary maps directly to its id."""
        split_texts = [
            pa.array(self._splitter.split(text.decode(errors="replace")), pa.binary())
            for text in encode_utf8(texts)
        ]
        pre_tokens = (
            pa.chunked_array(split_texts, pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        vocab_ids = (
            pc.index_in(pre_tokens.dictionary, self._spellings).fill_null(-1).to_numpy()
        )
        in_vocab = np.flatnonzero(vocab_ids >= 0)
        out_of_vocab = np.flatnonzero(vocab_ids < 0)
        encoded = RaggedArray.reunite(
            [
                (
                    in_vocab,
                    RaggedArray(vocab_ids[in_vocab], np.arange(len(in_vocab) + 1)),
                ),
                (
                    out_of_vocab,
                    self.reduce(
                        RaggedArray.of_bytes(pre_tokens.dictionary.take(out_of_vocab))
                    ),
                ),
            ]
        )
        return encoded.take(pre_tokens.indices.to_numpy()).concatenated(
            np.cumsum([0, *map(len, split_texts)])
        )

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of token ids to bytes.

        A node's bytes are the concatenation of its children's bytes. The leaves are stored
        contiguously, so the tree reduction only has to drop the token boundaries within each row.
        """
        token_bytes = self._spellings.take(ids.values)
        if token_bytes.null_count:
            raise IndexError("a token id is not in the vocabulary")
        return RaggedArray.of_bytes(token_bytes).concatenated(ids.offsets)

    def reduce(self, strings: RaggedArray) -> RaggedArray:
        """Encode non-empty byte strings by recursively encoding their halves and joining the results."""
        is_leaf = strings.lengths <= _LEAF_BYTES
        leaf_indices = np.flatnonzero(is_leaf)
        internal_indices = np.flatnonzero(~is_leaf)
        parts = [(leaf_indices, self._merge(strings.take(leaf_indices)))]
        if len(internal_indices):
            nodes = strings.take(internal_indices)
            lengths = np.column_stack(
                [nodes.lengths // 2, (nodes.lengths + 1) // 2]
            ).ravel()
            halves, inverse = RaggedArray.of_lengths(nodes.values, lengths).distinct()
            parts.append(
                (internal_indices, self.join(self.reduce(halves).take(inverse)))
            )
        return RaggedArray.reunite(parts)

    def join(self, halves: RaggedArray) -> RaggedArray:
        """Combine the non-empty encodings in rows ``2i`` and ``2i + 1`` into the encoding of their concatenation."""
        ids, pending_pairs, radius, parts = (
            halves.values,
            np.arange(len(halves) // 2),
            2,
            [],
        )
        while len(pending_pairs):
            pair_start, boundary, pair_end = (
                halves.offsets[2 * pending_pairs + step] for step in range(3)
            )
            start = np.maximum(boundary - radius, pair_start)
            stop = np.minimum(boundary + radius, pair_end)
            window = self._merge(
                self.decode(RaggedArray.gather(ids, start, stop - start))
            )
            is_stable = (start == pair_start) | (
                window.values[window.starts] == ids[start]
            )
            is_stable &= (stop == pair_end) | (
                window.values[window.ends - 1] == ids[stop - 1]
            )

            starts = np.column_stack([pair_start, len(ids) + window.starts, stop])[
                is_stable
            ].ravel()
            lengths = np.column_stack(
                [start - pair_start, window.lengths, pair_end - stop]
            )[is_stable].ravel()
            spliced = RaggedArray.gather(
                np.concatenate([ids, window.values]), starts, lengths
            )
            parts.append(
                (pending_pairs[is_stable], spliced.concatenated(slice(None, None, 3)))
            )
            pending_pairs, radius = pending_pairs[~is_stable], 2 * radius
        return RaggedArray.reunite(parts)

    def _merge(self, strings: RaggedArray) -> RaggedArray:
        return self._rules.apply(strings.holding(self._byte_ids[strings.values]))


def encode_texts(
    docs: DataFrame,
    bpe: ByteBpe,
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of each full text, without a shuffle.

    Null or empty texts produce no ids. Rows are encoded independently, including duplicates. The columns
    in ``keep`` (all by default) pass through; any with the same name as an output column is replaced.
    """
    return with_derived_columns(
        docs,
        text,
        "token_ids array<int>",
        lambda texts: [bpe.encode(texts).to_lists()],
        keep,
    )


def decode_tokens(
    df: DataFrame,
    bpe: ByteBpe,
    *,
    ids: str = "token_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``decoded`` column with the bytes of each id list. See :func:`encode_texts` for column handling.

    A null list decodes to empty bytes. A null or out-of-vocabulary id fails the job.
    """

    def decode(id_lists: pa.Array) -> list[pa.Array]:
        return [bpe.decode(RaggedArray.of_lists(id_lists)).to_binary()]

    return with_derived_columns(df, ids, "decoded binary", decode, keep)


def round_trip(
    docs: DataFrame,
    bpe: ByteBpe,
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens` in a single pass."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = bpe.encode(texts)
        return [ids.to_lists(), bpe.decode(ids).to_binary()]

    return with_derived_columns(
        docs, text, "token_ids array<int>, decoded binary", encode_and_decode, keep
    )
