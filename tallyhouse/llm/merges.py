"""Apply byte-pair encoding (BPE) merges: merge the lowest-rank pair, leftmost first, until none remain."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from tallyhouse.llm.ragged import RaggedArray

_NO_MERGE_RANK = 1 << 30
# Vectorized merging is quadratic in row length, so longer rows use a heap instead.
_MAX_VECTORIZED_LENGTH = 96


class MergeRules:
    """BPE merge rules. ``ranks`` maps mergeable token id pairs to ranks, and ``merged_ids[rank]`` is the new id."""

    def __init__(self, ranks: Mapping[tuple[int, int], int], merged_ids: Sequence[int]):
        self._pairs = pd.Index(
            [left << 32 | right for left, right in ranks], dtype=np.int64
        )
        self._ranks = np.array([*ranks.values(), _NO_MERGE_RANK], np.int64)
        self._results = np.array(merged_ids, np.int32)

    def apply(self, rows: RaggedArray) -> RaggedArray:
        """Merge each row of token ids until no rule applies. Rows must be non-empty."""
        is_long = rows.lengths > _MAX_VECTORIZED_LENGTH
        short_indices = np.flatnonzero(~is_long)
        long_indices = np.flatnonzero(is_long)
        merged = [self._merge_from_heap(rows[i]) for i in long_indices]
        tokens = np.array([token for row in merged for token in row], np.int32)
        long_rows = RaggedArray.of_lengths(tokens, [len(row) for row in merged])
        return RaggedArray.reunite(
            [
                *self._merge_in_lockstep(short_indices, rows.take(short_indices)),
                (long_indices, long_rows),
            ]
        )

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left.astype(np.int64) << 32 | right)]

    def _merge_in_lockstep(
        self, row_indices: np.ndarray, rows: RaggedArray
    ) -> list[tuple[np.ndarray, RaggedArray]]:
        """Apply one merge per row in each vectorized pass, collecting rows as they finish."""
        tokens = rows.values.astype(np.int32)
        lengths = rows.lengths
        ranks = self._ranks_of(tokens, np.roll(tokens, -1))
        finished = []
        while len(row_indices):
            ends = np.cumsum(lengths)
            ranks[ends - 1] = _NO_MERGE_RANK
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), ends - lengths
            )
            can_merge = best_pairs >> 32 < _NO_MERGE_RANK
            keep_mask = np.repeat(can_merge, lengths)
            finished.append(
                (
                    row_indices[~can_merge],
                    RaggedArray.of_lengths(tokens[~keep_mask], lengths[~can_merge]),
                )
            )

            best_pairs, offsets_from_end = (
                best_pairs[can_merge],
                ((best_pairs & 0xFFFFFFFF) - ends)[can_merge],
            )
            keep_mask[(best_pairs & 0xFFFFFFFF) + 1] = False
            tokens = tokens[keep_mask]
            ranks = ranks[keep_mask]
            row_indices = row_indices[can_merge]
            lengths = lengths[can_merge] - 1
            merged_pos = np.cumsum(lengths) + 1 + offsets_from_end
            tokens[merged_pos] = self._results[best_pairs >> 32]
            stale_pos = np.concatenate([merged_pos - 1, merged_pos])
            ranks[stale_pos] = self._ranks_of(
                tokens[stale_pos], tokens.take(stale_pos + 1, mode="clip")
            )
        return finished

    def _merge_from_heap(self, row: np.ndarray) -> list[int]:
        tokens, end = row.tolist(), len(row)
        ranks = [*self._ranks_of(row[:-1], row[1:]).tolist(), _NO_MERGE_RANK]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank < _NO_MERGE_RANK
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], ranks[right] = (
                int(self._results[rank]),
                None,
                _NO_MERGE_RANK,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (pos, prev_pos[pos]) if pos else (pos,):
                ranks[left] = _NO_MERGE_RANK
                if (
                    next_pos[left] < end
                    and (pair := tokens[left] << 32 | tokens[next_pos[left]])
                    in self._pairs
                ):
                    ranks[left] = int(self._ranks[self._pairs.get_loc(pair)])
                    heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]
