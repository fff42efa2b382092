"""Build a sharded vocabulary of any size and encode texts as token ids.

Texts are packed into dictionary-encoded *blocks* of a few megabytes. Only the distinct words of a
block are sent to the shards, so even a frequent word needs just one lookup per block.
Frequent words get small ids, which encode as short varints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.llm.parcels import (
    ShardPacker,
    group_by_shard,
    pack_varints,
    unpack_varints,
    write_large_intermediate,
)
from tallyhouse.llm.ragged import RaggedArray, combine_chunks
from tallyhouse.llm.texts import EncodedWords, hash_strings, slice_batches
from tallyhouse.runtime.scratch import WriteResult

# The id assigned to out-of-vocabulary words.
UNKNOWN_TOKEN_ID = 0
# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""

_BLOCK_SCHEMA = "lengths array<bigint>, tokens binary, words array<string>, counts array<bigint>, n_tokens bigint"
_SHARD_REQUEST_SCHEMA = "shard int, block bigint, words array<string>, numbers binary"
_WORD_COUNTS_SCHEMA = "shard int, words array<string>, counts array<bigint>"
VOCABULARY_SCHEMA = f"{_WORD_COUNTS_SCHEMA}, successors array<bigint>"


@dataclass(frozen=True)
class TokenBlock:
    """A block of ``texts`` stored as rows of block-local word indices, each ending in 0 (the end token).

    ``ids``, ``counts`` and ``successors`` hold the vocabulary entry for each local index.
    """

    texts: RaggedArray
    ids: np.ndarray
    counts: np.ndarray
    successors: np.ndarray

    @classmethod
    def of_row(cls, row: pa.RecordBatch) -> TokenBlock:
        lookup_results = unpack_varints(row["entries"].flatten()).reshape(-1, 4)
        entries = np.empty((3, len(lookup_results)), np.int64)
        entries[:, lookup_results[:, 0]] = lookup_results[:, 1:].T
        return cls(
            RaggedArray.of_lengths(
                unpack_varints(row["tokens"]), row["lengths"].flatten().to_numpy()
            ),
            *entries,
        )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))


def write_blocks(texts_df: DataFrame) -> WriteResult:
    """Write rows of ``key`` and ``text`` as blocks with unique ids, reporting the token total as ``tokens``.

    Each text is tokenized into its words, with ASCII letters lowercased, followed by one end token.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = EncodedWords.of(pc.ascii_lower(batch["text"]))
            tokens = np.insert(words.texts.values + 1, words.texts.ends, 0)
            block_words = pa.concat_arrays(
                [pa.array([_END_TOKEN], words.spellings.type), words.spellings]
            )
            yield pa.record_batch(
                {
                    "lengths": _to_single_list_array(words.texts.lengths + 1),
                    "tokens": [pack_varints(tokens).values.tobytes()],
                    "words": _to_single_list_array(block_words),
                    "counts": _to_single_list_array(np.bincount(tokens)),
                    "n_tokens": [len(tokens)],
                    "keys": _to_single_list_array(batch["key"]),
                }
            )

    schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
        "keys", ArrayType(texts_df.schema["key"].dataType)
    )
    blocks_df = texts_df.mapInArrow(pack_blocks, schema).withColumn(
        "block", monotonically_increasing_id()
    )
    return write_large_intermediate(
        blocks_df, tokens=coalesce(F.sum("n_tokens"), lit(0))
    )


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return RaggedArray.of_lengths(values, [len(values)]).to_lists()


def _build_shard_requests(
    blocks_df: DataFrame, value_col: str | None, num_shards: int
) -> DataFrame:
    """Partition each block's words by shard, pairing each with its ``value_col`` value or else its local index."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            words = row["words"].flatten()
            values = (
                row[value_col].flatten().to_numpy()
                if value_col
                else np.arange(len(words))
            )
            packer = ShardPacker(hash_strings(words) % num_shards)
            yield pa.record_batch(
                {
                    "shard": packer.shards,
                    "block": pa.repeat(row["block"][0], len(packer)),
                    "words": packer.lists(words),
                    "numbers": packer.varints(values[:, None]),
                }
            )

    return blocks_df.select(
        "block", "words", *[value_col] if value_col else []
    ).mapInArrow(build_requests, _SHARD_REQUEST_SCHEMA)


def count_words(blocks_df: DataFrame, num_shards: int) -> DataFrame:
    """Return one row per shard, with its ``words`` and their exact ``counts``, most frequent first."""

    def aggregate_counts(payloads: pa.Table) -> pa.Table:
        partial_counts = pa.table(
            {
                "word": combine_chunks(payloads["words"]).flatten(),
                "n": unpack_varints(payloads["numbers"]),
            }
        )
        totals = partial_counts.group_by("word", use_threads=False).aggregate(
            [("n", "sum")]
        )
        ranked = totals.sort_by([("n_sum", "descending"), ("word", "ascending")])
        list_columns = {
            "words": _to_single_list_array(combine_chunks(ranked["word"])),
            "counts": _to_single_list_array(combine_chunks(ranked["n_sum"])),
        }
        return pa.table({"shard": payloads["shard"][:1], **list_columns})

    return group_by_shard(
        _build_shard_requests(blocks_df, "counts", num_shards)
    ).applyInArrow(aggregate_counts, _WORD_COUNTS_SCHEMA)


def get_shard_for_id(ids: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each id. The word of rank ``r`` in shard ``s`` has id ``1 + r * num_shards + s``."""
    return (ids - 1) % num_shards


def with_successor_counts(
    word_counts_df: DataFrame, partial_counts_df: DataFrame, num_shards: int
) -> DataFrame:
    """Add each word's number of distinct successors, summed from per-shard (id, count) ``pairs``."""

    def add_successor_counts(vocab_shard: pa.Table, payloads: pa.Table) -> pa.Table:
        ids, counts = unpack_varints(payloads["pairs"]).reshape(-1, 2).T
        totals = np.bincount(
            (ids - 1) // num_shards, counts, len(vocab_shard["words"][0])
        )
        return vocab_shard.append_column(
            "successors", _to_single_list_array(totals.astype(np.int64))
        )

    return (
        group_by_shard(word_counts_df)
        .cogroup(group_by_shard(partial_counts_df))
        .applyInArrow(add_successor_counts, VOCABULARY_SCHEMA)
    )


def look_up(blocks_df: DataFrame, vocab_df: DataFrame, num_shards: int) -> DataFrame:
    """Return the vocabulary ``entries`` for the distinct words of each ``block``."""

    def resolve_requests(requests: pa.Table, vocab_shard: pa.Table) -> pa.Table:
        requested_words = combine_chunks(requests["words"])
        vocab_words = combine_chunks(vocab_shard["words"]).flatten()
        lookup_table = np.full((len(vocab_words) + 1, 4), UNKNOWN_TOKEN_ID, np.int64)
        if vocab_shard.num_rows:
            lookup_table[:-1, 1] = (
                1
                + np.arange(len(vocab_words)) * num_shards
                + vocab_shard["shard"][0].as_py()
            )
            for col_idx, name in enumerate(("counts", "successors"), 2):
                lookup_table[:-1, col_idx] = (
                    RaggedArray.of_lists(vocab_shard[name]).values
                    if name in vocab_shard.column_names
                    else 0
                )
        results = lookup_table.take(
            pc.index_in(requested_words.flatten(), vocab_words)
            .fill_null(-1)
            .to_numpy(),
            axis=0,
        )
        results[:, 0] = unpack_varints(requests["numbers"])
        offsets = 4 * np.append(
            0, np.cumsum(pc.list_value_length(requested_words).to_numpy())
        )
        entries = pack_varints(results.ravel()).concatenated(offsets).to_binary()
        return pa.table({"block": requests["block"], "entries": entries})

    requests_by_shard = group_by_shard(
        _build_shard_requests(blocks_df, None, num_shards)
    )
    results_df = requests_by_shard.cogroup(group_by_shard(vocab_df)).applyInArrow(
        resolve_requests, "block bigint, entries binary"
    )
    return results_df.groupBy("block").agg(collect_list("entries").alias("entries"))


def drop_word_strings(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.select("block", "keys", "lengths", "tokens")


def with_vocabulary_entries(blocks_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Replace each block's word strings with its entries from :func:`look_up`, producing :class:`TokenBlock` rows."""
    return drop_word_strings(blocks_df).join(entries_df.hint("merge"), "block")
