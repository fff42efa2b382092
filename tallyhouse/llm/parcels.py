"""Shuffle large numbers of small items, such as one hash per word of a corpus.

With one row per item, row overhead would dominate. Instead, each task packs its items for a shard
into a single row (a *parcel*), and Spark shuffles and groups the packed rows by ``shard``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession

from tallyhouse.llm.arrays import iter_chunk_slices
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.runtime.scratch import WriteResult, new_scratch_path, write_table
from tallyhouse.runtime.session import settings_of, task_count

ITEMS_PER_SHARD = 1 << 20

_LARGE_WRITE_CONF = {
    # Once a step's output is in shared storage, retries no longer need its upstream shuffle files.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Multi-megabyte rows would otherwise be buffered, and later read, 100 at a time.
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(8 << 20),
}


def compute_shard_count(spark: SparkSession, num_items: int) -> int:
    """Return a shard count large enough that each shard fits in task memory and every task gets one."""
    return max(task_count(spark), -(-num_items // ITEMS_PER_SHARD))


def group_by_shard(packed_df: DataFrame) -> GroupedData:
    """Group packed rows by shard. Shards are partitioned round-robin, since hashing so few keys causes skew."""
    return packed_df.repartitionById(
        task_count(packed_df.sparkSession), "shard"
    ).groupBy("shard")


def write_large_intermediate(
    df: DataFrame, path: str | None = None, **metrics: Column
) -> WriteResult:
    """Write an intermediate result with corpus-sized output and shuffles, and clean up its shuffle files."""
    with settings_of(df.sparkSession, _LARGE_WRITE_CONF):
        return write_table(
            df, path or new_scratch_path(df.sparkSession, "step"), **metrics
        )


class ShardPacker:
    """Packs items into one row per shard, given each item's shard id. Order is preserved within a shard."""

    def __init__(self, shard_ids: np.ndarray):
        downcast_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
        self.order = np.argsort(downcast_ids, kind="stable")
        sorted_ids = downcast_ids[self.order].astype(np.int32)
        starts = np.flatnonzero(np.diff(sorted_ids, prepend=-1))
        self.shards = sorted_ids[starts]
        self.offsets = np.append(starts, len(sorted_ids))

    def __len__(self) -> int:
        return len(self.shards)

    def lists(self, values: np.ndarray | pa.Array) -> pa.Array:
        """Pack ``values``, one per item, into one list per shard."""
        return RaggedArray(values.take(self.order), self.offsets).to_lists()

    def varints(self, records: np.ndarray) -> pa.Array:
        """Encode rows of small integers, one per item, into one :func:`pack_varints` byte string per shard."""
        packed = pack_varints(records.take(self.order, axis=0).ravel())
        return packed.concatenated(self.offsets * records.shape[1]).to_binary()


def pack_varints(values: np.ndarray) -> RaggedArray:
    """Encode non-negative integers as LEB128: 7 bits per byte, with a continuation bit on all but the last byte."""
    max_value = int(values.max(initial=0))
    values = values.astype(np.min_scalar_type(max_value))
    max_width = max(-(-max_value.bit_length() // 7), 1)
    widths = np.ones(len(values), np.uint8)
    for byte_index in range(1, max_width):
        widths += (values >= 1 << 7 * byte_index).view(np.uint8)
    offsets = np.zeros(len(values) + 1, np.int64)
    offsets[1:] = widths
    np.cumsum(offsets, out=offsets)
    data = np.empty(offsets[-1] + max_width, np.uint8)
    for chunk in iter_chunk_slices(len(values)):
        # Write the last bytes first, so anything written past a short value's end is overwritten by later values.
        for byte_index in reversed(range(max_width)):
            has_more = (widths[chunk] > byte_index + 1).view(np.uint8)
            data[byte_index:][offsets[:-1][chunk]] = (
                values[chunk] >> 7 * byte_index
            ).astype(np.uint8) | has_more * 128
    return RaggedArray(data[: offsets[-1]], offsets)


def unpack_varints(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column of :func:`pack_varints` bytes into a flat integer array."""
    data = RaggedArray.of_bytes(packed).values
    # This array holds each varint's start offset until it is overwritten in place with the decoded value.
    values = np.flatnonzero(np.append(True, data < 128))[:-1]
    for chunk in iter_chunk_slices(len(values)):
        starts = values[chunk]
        byte, byte_index = data.take(starts), 0
        unpacked = (byte & 127).astype(np.int64)
        while (has_more := byte > 127).any():
            byte_index += 1
            byte = data[byte_index:].take(starts, mode="clip") * has_more.view(np.uint8)
            unpacked |= (byte & 127).astype(np.int64) << 7 * byte_index
        values[chunk] = unpacked
    return values
