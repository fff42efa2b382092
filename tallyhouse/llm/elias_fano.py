"""Elias-Fano encoding of non-decreasing integers, using about ``2 + log2(max_value / count)`` bits each.

The low bits of each value are packed contiguously. The high bits are unary-coded: value ``i``
sets bit ``high + i``, so the zeros delimit buckets of values that share the same high bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence with vectorized lookups. The ``low`` and ``high`` byte arrays may be memory-mapped."""

    low_bits: int
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        count = len(values)
        max_value = int(values.max(initial=0))
        # Capped at 56 so that one unaligned 64-bit read fetches the low bits of any value.
        low_bits = min(max((max_value // max(count, 1)).bit_length() - 1, 0), 56)
        value_bytes = values.astype("<u8").view(np.uint8).reshape(count, 8)
        low = np.packbits(
            np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little"),
            bitorder="little",
        )
        unary = np.zeros(count + (max_value >> low_bits) + 1, bool)
        unary[(values >> low_bits) + np.arange(count)] = True
        return cls(low_bits, np.pad(low, (0, 8)), np.packbits(unary, bitorder="little"))

    @cached_property
    def _select(self) -> tuple[np.ndarray, np.ndarray]:
        """Lazily built select index over the unary bits: each value's bucket and each bucket's start position."""
        unary = np.unpackbits(self.high, bitorder="little").view(bool)
        ones = np.flatnonzero(unary)
        zeros = np.flatnonzero(~unary)
        bucket_starts = np.append(0, zeros - np.arange(len(zeros)))
        return (ones - np.arange(len(ones))).astype(np.int32), bucket_starts.astype(
            np.int32
        )

    def __len__(self) -> int:
        return len(self._select[0])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._select[0][positions].astype(
            np.int64
        ) << self.low_bits | self._low_part(positions)

    def _low_part(self, positions: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(len(self.low) - 7, "<i8", self.low, strides=(1,))
        bit_offsets = positions.astype(np.int64, copy=False) * self.low_bits
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.low_bits) - 1
        )

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of the first value >= each target, or the sequence length if there is none."""
        buckets = targets >> self.low_bits
        bucket_starts = self._select[1]
        positions = bucket_starts.take(buckets, mode="clip")
        stops = bucket_starts.take(buckets + 1, mode="clip")
        active = np.flatnonzero(positions < stops)
        start = positions[active]
        stop = stops[active]
        target_low = targets[active] & (1 << self.low_bits) - 1
        while len(active):
            mid = (start + stop) >> 1
            below_target = self._low_part(mid) < target_low
            start = np.where(below_target, mid + 1, start)
            stop = np.where(below_target, stop, mid)
            positions[active] = start
            remaining = np.flatnonzero(start < stop)
            active = active[remaining]
            start = start[remaining]
            stop = stop[remaining]
            target_low = target_low[remaining]
        return positions.astype(np.int64)
