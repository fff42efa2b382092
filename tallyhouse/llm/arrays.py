"""Cache-efficient sorting and iteration for large numeric arrays within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Sized so that a chunk and its temporary arrays fit in a single core's CPU cache.
CHUNK_ITEMS = 1 << 15


def iter_chunk_slices(count: int) -> Iterator[slice]:
    """Yield cache-sized slices over ``count`` items, for computations that make multiple passes."""
    return (slice(start, start + CHUNK_ITEMS) for start in range(0, count, CHUNK_ITEMS))


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of an array of non-negative 64-bit integers.

    Sorting values with their indices packed into the low bits is several times faster than ``argsort``.
    Values too wide to pack with an index are sorted in multiple passes, least significant bits first.
    """
    index_bits = len(values).bit_length()
    order = indices = np.arange(len(values))
    for shift in range(0, int(values.max(initial=0)).bit_length(), 64 - index_bits):
        permutation = values >> shift << index_bits | indices
        permutation.view(np.uint64).sort()
        permutation &= (1 << index_bits) - 1
        values = values.take(permutation)
        order = order.take(permutation) if shift else permutation
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    inverse = np.empty_like(indices)
    inverse[order] = np.cumsum(is_first) - 1
    return values.compress(is_first), inverse
