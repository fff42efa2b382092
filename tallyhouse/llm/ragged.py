"""Variable-length rows stored in a flat array, so NumPy operations can be vectorized over a batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


@dataclass(frozen=True)
class RaggedArray:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        offsets = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
        return cls(values, offsets)

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from Arrow lists of numbers. Null lists become empty rows."""
        lists = combine_chunks(lists)
        return cls.of_lengths(
            lists.flatten().to_numpy(),
            pc.list_value_length(lists).fill_null(0).to_numpy(),
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from Arrow string or binary values. Nulls become empty rows."""
        strings = combine_chunks(strings).cast(pa.large_binary()).fill_null(b"")
        if not len(strings):
            return cls.of_lengths(np.empty(0, np.uint8), [])
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def gather(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> RaggedArray:
        """Build one row from each slice of ``values`` defined by ``starts`` and ``lengths``."""
        rows = cls.of_lengths(values, lengths)
        indices = np.repeat(starts - rows.starts, lengths)
        indices += np.arange(len(indices))
        return rows.holding(values[indices])

    @classmethod
    def reunite(cls, parts: Sequence[tuple[np.ndarray, RaggedArray]]) -> RaggedArray:
        """Merge ``(row indices, rows)`` pairs into one array, restoring the original row order."""
        row_indices = np.concatenate([indices for indices, _ in parts])
        values = np.concatenate([rows.values for _, rows in parts])
        order = np.empty_like(row_indices)
        order[row_indices] = np.arange(len(row_indices))
        return cls.of_lengths(
            values, np.concatenate([rows.lengths for _, rows in parts])
        ).take(order)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``row_values`` once per element of the corresponding row."""
        return np.repeat(row_values, self.lengths)

    def remaining(self) -> np.ndarray:
        """Return the number of elements that follow each element in its row."""
        return self.spread(self.ends) - np.arange(1, self.offsets[-1] + 1)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the given ``values`` and the same row offsets."""
        return RaggedArray(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.starts[row_indices]
        return RaggedArray.gather(self.values, starts, self.ends[row_indices] - starts)

    def concatenated(self, bounds: np.ndarray | slice) -> RaggedArray:
        """Concatenate adjacent rows, so output row ``i`` spans input rows ``bounds[i]:bounds[i + 1]``."""
        return RaggedArray(self.values, self.offsets[bounds])

    def sums(self) -> np.ndarray:
        dtype = np.float64 if self.values.dtype.kind == "f" else np.int64
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.starts[non_empty], dtype=dtype
        )
        return totals

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Dictionary-encode rows of bytes, returning the distinct rows and each row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return RaggedArray.of_bytes(encoded.dictionary), encoded.indices.to_numpy()

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            *(
                pa.py_buffer(np.ascontiguousarray(array))
                for array in (self.offsets, self.values)
            ),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
