"""Exact substring deduplication across documents.

Each sliding window of words is hashed with a Rabin-Karp rolling hash. Equal hashes are shuffled to
the same shard, which marks them as duplicates in every document except the first. Duplicate windows
are then merged into maximal intervals and removed. The text itself is shuffled only once, at the end.

Each task deduplicates locally and emits each distinct window once, so even a passage that appears in
a third of all documents does not skew its shard. Two windows match if they have the same 64-bit hash
and the same shard, which is chosen by a second hash. Shard size is bounded, so the false positive
probability per window stays near 1e-13 regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, octet_length

from tallyhouse.errors import TallyhouseError
from tallyhouse.functions.text import column
from tallyhouse.llm.parcels import (
    ShardPacker,
    group_by_shard,
    compute_shard_count,
    write_large_intermediate,
)
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.texts import (
    EncodedWords,
    hash_strings,
    slice_batches,
    mix_bits,
    split_words_arrow,
)
from tallyhouse.operators.frames import pick

# Must be odd to be invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_BYTES_PER_WORD = 6

_SHARD_PAYLOAD_SCHEMA = (
    "shard int, settled boolean, hashes array<bigint>, doc_ids array<bigint>"
)
_INTERVALS_TYPE = "array<struct<start: bigint, stop: bigint>>"
_RESULT_SCHEMA = f"doc_id bigint, text string, n_words bigint, n_removed bigint, removed {_INTERVALS_TYPE}"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, *, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every span of ``window`` words that also appears in a document with a smaller integer id.

    Returns one row per input row, with ``doc_id``, ``text`` (the remaining words joined by single
    spaces), ``n_words``, ``n_removed`` and ``removed`` (half-open ``[start, stop)`` intervals of word
    positions). Duplicates are detected on the original text, before any removal.

    Null or blank texts have no words, and nothing is removed from texts shorter than a window.
    Duplicates within a document, or among rows with the same id, are kept. Rows with a null id are
    excluded from matching and keep all their words. Other columns are ignored.
    """
    if window < 1:
        raise TallyhouseError("a window holds at least one word")
    texts_df = pick(docs, doc_id=column(doc_id).cast("bigint"), text=column(text))
    duplicates_df = _find_duplicate_windows(texts_df.where(isnotnull("doc_id")), window)

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _remove_duplicate_spans(batch, window)
            for batch in slice_batches(batches, "text")
        )

    return texts_df.join(duplicates_df, "doc_id", "left").mapInArrow(
        remove_spans, _RESULT_SCHEMA
    )


def compute_rolling_hashes(symbols: np.ndarray, window: int) -> np.ndarray:
    """Return the sum of ``symbols[position + j] * BASE ** j`` over the window at each position, modulo 2 ** 64.

    Windows that extend past the end are truncated.
    """
    powers, inverses = (
        np.cumprod(np.full(len(symbols), pow(_HASH_BASE, sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )
    suffix_sums = np.pad(np.cumsum((symbols * powers)[::-1])[::-1], (0, window))
    return (suffix_sums[:-window] - suffix_sums[window:]) * inverses


def _count(hashes: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of one occurrence per hash in its first document, and of all occurrences in later ones."""
    codes, unique_hashes = pd.factorize(hashes, size_hint=len(hashes))
    min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[codes]
    first_idx = np.empty(len(unique_hashes), np.int64)
    first_idx[codes[~is_duplicate]] = np.flatnonzero(~is_duplicate)
    return first_idx, np.flatnonzero(is_duplicate)


def _find_duplicate_windows(texts_df: DataFrame, window: int) -> DataFrame:
    """Return each ``doc_id`` that shares windows with a smaller id, along with the ``hashes`` of those windows."""
    text_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = compute_shard_count(
        texts_df.sparkSession, text_bytes // _BYTES_PER_WORD
    )

    def emit_window_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = EncodedWords.of(batch["text"])
            word_hashes = hash_strings(words.spellings)
            is_window_start = words.texts.remaining() >= window - 1
            hashes = compute_rolling_hashes(word_hashes[words.texts.values], window)[
                is_window_start
            ].view(np.int64)
            shard_hashes = (
                compute_rolling_hashes(
                    mix_bits(word_hashes)[words.texts.values], window
                )[is_window_start]
                >> 16
            )
            doc_ids = words.texts.spread(batch["doc_id"].to_numpy())[is_window_start]
            first_idx, duplicate_idx = _count(hashes, doc_ids)
            yield _pack_windows_by_shard(
                hashes[first_idx],
                doc_ids[first_idx],
                shard_hashes[first_idx] % num_shards,
                settled=False,
            )
            yield _pack_windows_by_shard(
                hashes[duplicate_idx],
                doc_ids[duplicate_idx],
                mix_bits(doc_ids[duplicate_idx]) % num_shards,
                settled=True,
            )

    def find_shard_duplicates(payloads: pa.Table) -> pa.Table:
        hashes = RaggedArray.of_lists(payloads["hashes"])
        doc_ids = RaggedArray.of_lists(payloads["doc_ids"]).values
        is_duplicate = hashes.spread(payloads["settled"].to_numpy())
        is_duplicate[_count(hashes.values, doc_ids)[1]] = True
        return pa.table(
            _pack_windows_by_shard(
                hashes.values[is_duplicate],
                doc_ids[is_duplicate],
                mix_bits(doc_ids[is_duplicate]) % num_shards,
                settled=True,
            )
        )

    def group_by_document(payloads: pa.Table) -> pa.Table:
        # Each list is bounded, since a document cannot have more duplicate windows than words.
        duplicates = pa.table(
            {
                "doc_id": pc.list_flatten(payloads["doc_ids"]),
                "hash": pc.list_flatten(payloads["hashes"]),
            }
        )
        grouped = duplicates.group_by("doc_id", use_threads=False).aggregate(
            [("hash", "list")]
        )
        return grouped.rename_columns({"hash_list": "hashes"})

    duplicates_df = group_by_shard(
        texts_df.mapInArrow(emit_window_hashes, _SHARD_PAYLOAD_SCHEMA)
    ).applyInArrow(find_shard_duplicates, _SHARD_PAYLOAD_SCHEMA)
    return write_large_intermediate(
        group_by_shard(duplicates_df).applyInArrow(
            group_by_document, "doc_id bigint, hashes array<bigint>"
        )
    ).rows


def _pack_windows_by_shard(
    hashes: np.ndarray, doc_ids: np.ndarray, shard_ids: np.ndarray, settled: bool
) -> pa.RecordBatch:
    """Pack windows into per-shard payloads. ``settled`` marks them as confirmed duplicates."""
    packer = ShardPacker(shard_ids)
    list_columns = {"hashes": packer.lists(hashes), "doc_ids": packer.lists(doc_ids)}
    return pa.record_batch(
        {
            "shard": packer.shards,
            "settled": np.full(len(packer), settled),
            **list_columns,
        }
    )


def _build_removal_mask(
    word_lists: pa.Array, duplicate_hashes: RaggedArray, window: int
) -> np.ndarray:
    """Return a mask of the words covered by a window whose hash is in their document's ``duplicate_hashes``."""
    words = EncodedWords.of_lists(word_lists)
    salts = mix_bits(np.arange(len(word_lists)))
    hashes = compute_rolling_hashes(
        hash_strings(words.spellings)[words.texts.values], window
    )
    salted_duplicates = duplicate_hashes.values.view(
        np.uint64
    ) + duplicate_hashes.spread(salts)
    is_duplicate = pc.is_in(
        hashes + words.texts.spread(salts), pa.array(salted_duplicates)
    )
    cumulative_starts = np.cumsum(
        is_duplicate.to_numpy(zero_copy_only=False)
        & (words.texts.remaining() >= window - 1)
    )
    return (
        cumulative_starts
        > np.pad(cumulative_starts, (window, 0))[: len(cumulative_starts)]
    )


def _remove_duplicate_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    word_lists = split_words_arrow(batch["text"])
    has_duplicates = batch["hashes"].is_valid()
    removal_mask = RaggedArray.of_lengths(
        np.zeros(len(word_lists.values), bool),
        pc.list_value_length(word_lists).to_numpy(),
    )
    in_duplicate_span = _build_removal_mask(
        word_lists.filter(has_duplicates),
        RaggedArray.of_lists(batch["hashes"].filter(has_duplicates)),
        window,
    )
    removal_mask.values[
        removal_mask.spread(has_duplicates.to_numpy(zero_copy_only=False))
    ] = in_duplicate_span

    n_removed = removal_mask.sums()
    remaining_words = RaggedArray.of_lengths(
        word_lists.values.filter(~removal_mask.values), removal_mask.lengths - n_removed
    ).to_lists()
    text = pc.binary_join(remaining_words, pa.scalar(" ", word_lists.type.value_type))
    columns = [
        batch["doc_id"],
        text,
        removal_mask.lengths,
        n_removed,
        _mask_to_intervals(removal_mask),
    ]
    return pa.record_batch(
        columns, names=["doc_id", "text", "n_words", "n_removed", "removed"]
    )


def _mask_to_intervals(mask: RaggedArray) -> pa.Array:
    """Convert a removal mask to maximal ``[start, stop)`` intervals for each text."""
    continues_run = np.append(mask.values, False) & np.append(False, mask.values)
    continues_run[mask.offsets] = False
    first_idx = np.flatnonzero(mask.values & ~continues_run[:-1])
    last_idx = np.flatnonzero(mask.values & ~continues_run[1:])
    runs = RaggedArray(first_idx, np.searchsorted(first_idx, mask.offsets))
    text_offsets = runs.spread(mask.starts)
    intervals = pa.StructArray.from_arrays(
        [first_idx - text_offsets, last_idx + 1 - text_offsets], ["start", "stop"]
    )
    return runs.holding(intervals).to_lists()
