"""Word splitting and helpers for processing text columns in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size
from pyspark.sql.types import StructType

from tallyhouse.functions.text import column
from tallyhouse.llm.ragged import RaggedArray

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text that a task processes at a time, regardless of Spark's Arrow batch size.
SLICE_BYTES = 4 << 20


def split_words(text: Column) -> Column:
    """Split a text into an array of words. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return size(split_words(text)).cast("bigint")


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded texts: ``spellings`` holds the distinct words and each row of ``texts`` indexes into it."""

    spellings: pa.Array
    texts: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        return cls.of_lists(split_words_arrow(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> EncodedWords:
        encoded = word_lists.flatten().dictionary_encode()
        lengths = pc.list_value_length(word_lists).to_numpy()
        return cls(
            encoded.dictionary,
            RaggedArray.of_lengths(encoded.indices.to_numpy(), lengths),
        )


def split_words_arrow(texts: pa.Array) -> pa.Array:
    """Split each text into words. Arrow equivalent of :func:`split_words`."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return pa.ListArray.from_arrays(word_lists.offsets, word_lists.values)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode each text as UTF-8. Nulls become empty byte strings."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encode_utf8(strings)), np.uint64, len(strings)
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every input bit affects every output bit."""
    # The shifts and multipliers of the SplitMix64 finalizer.
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ mixed >> 31


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_col: str | int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of data in ``text_col``."""
    for batch in batches:
        if batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch[text_col]).fill_null(0).to_numpy(),
                dtype=np.int64,
            )
            split_points = np.linspace(
                0, cumulative_bytes[-1], cumulative_bytes[-1] // SLICE_BYTES + 2
            )[1:-1]
            for start, stop in pairwise(
                np.unique(
                    [
                        0,
                        *np.searchsorted(cumulative_bytes, split_points),
                        batch.num_rows,
                    ]
                )
            ):
                yield batch.slice(start, stop - start)


def get_columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case as Spark does."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def with_derived_columns(
    df: DataFrame,
    source_col: str,
    derived_schema: str,
    derive: Callable[[pa.Array], Sequence],
    keep: Sequence[str] | None,
) -> DataFrame:
    """Add the columns in ``derived_schema`` (DDL) by applying ``derive`` to slices of ``source_col``.

    Does not shuffle. The ``keep`` columns (all by default) pass through unless a derived column replaces them.
    """
    derived_schema = StructType.fromDDL(derived_schema)
    passthrough_cols = [
        column(name)
        for name in get_columns_except(df, derived_schema.names)
        if keep is None or name in keep
    ]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, -1) if is_text else batches:
            yield pa.record_batch(
                [*batch.columns[:-1], *derive(batch[-1])], names=output_schema.names
            )

    is_text = df.select(column(source_col)).dtypes[0][1] == "string"
    output_schema = StructType([*df.select(*passthrough_cols).schema, *derived_schema])
    input_cols = [
        col.alias(f"_{i}")
        for i, col in enumerate([*passthrough_cols, column(source_col)])
    ]
    return df.select(*input_cols).mapInArrow(append_columns, output_schema.toNullable())
