"""Apply byte-pair encoding (BPE) merges (Sennrich, Haddow and Birch, ACL 2016) to words of token ids.

The lowest-ranked pair is merged first, breaking ties to the left, until no mergeable pair remains.
"""

import heapq
from collections.abc import Sequence

import numpy as np

# Words of up to this many symbols use the vectorized merge, whose cost is quadratic in word length.
SHORT_WORD_LENGTH = 48
NO_SYMBOL = -1


class MergeTable:
    """BPE merge rules, built from (left, right, merged) token ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._ranks = {
            (left << 32) + right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = np.array([merged for _, _, merged in merges], np.int64)
        pair_keys = sorted(self._ranks)
        self._pairs = np.array([*pair_keys, np.iinfo(np.int64).max])
        self._pair_ranks = np.array(
            [*map(self._ranks.get, pair_keys), len(merges)], np.int32
        )

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to concatenated words of the given `lengths`. Return the new symbols and lengths."""
        result = np.full(len(symbols), NO_SYMBOL)
        starts = np.cumsum(lengths) - lengths
        for start, length in zip(
            starts[lengths > SHORT_WORD_LENGTH], lengths[lengths > SHORT_WORD_LENGTH]
        ):
            result[start : start + length] = self._merge_by_heap(
                symbols[start : start + length].tolist()
            )
        # Batch words by length, longest first. Each merge removes one symbol, so unfinished words join the next batch.
        active_starts = np.empty(0, np.int64)
        matrix = np.empty((0, SHORT_WORD_LENGTH), np.int64)
        ranks = np.empty((0, SHORT_WORD_LENGTH - 1), np.int32)
        for width in range(SHORT_WORD_LENGTH, 0, -1):
            new_words = symbols[starts[lengths == width, None] + np.arange(width)]
            active_starts = np.append(active_starts, starts[lengths == width])
            matrix = np.vstack([matrix, new_words])
            ranks = np.vstack([ranks, self._rank(new_words[:, :-1], new_words[:, 1:])])
            done = ranks.min(axis=1, initial=len(self._merged)) == len(self._merged)
            result[active_starts[done, None] + np.arange(width)] = matrix[done]
            if width > 1:
                active_starts, (matrix, ranks) = active_starts[~done], self._merge_once(
                    matrix[~done], ranks[~done]
                )
        has_symbol = result != NO_SYMBOL
        return result[has_symbol], np.diff(
            np.append(0, np.cumsum(has_symbol))[np.append(starts, len(symbols))]
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = (left.astype(np.int64) << 32) + right
        indices = np.searchsorted(self._pairs, pair_keys)
        return self._pair_ranks[
            np.where(self._pairs[indices] == pair_keys, indices, -1)
        ]

    def _merge_once(
        self, matrix: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each row. Only the ranks of the adjacent pairs need recomputing."""
        merge_pos = ranks.argmin(axis=1)
        rows = np.arange(len(matrix))
        is_before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
        matrix = np.where(is_before_merge, matrix[:, :-1], matrix[:, 1:])
        matrix[rows, merge_pos] = self._merged[ranks[rows, merge_pos]]
        ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for pos in (merge_pos - 1, merge_pos):
            valid_rows = np.flatnonzero((pos >= 0) & (pos < ranks.shape[1]))
            ranks[valid_rows, pos[valid_rows]] = self._rank(
                matrix[valid_rows, pos[valid_rows]],
                matrix[valid_rows, pos[valid_rows] + 1],
            )
        return matrix, ranks

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Apply the merges to one word of any length in O(n log n), replacing consumed symbols with `NO_SYMBOL`."""
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        heap = []

        def get_rank(pos: int) -> int | None:
            if pos < 0 or next_pos[pos] == len(symbols):
                return None
            return self._ranks.get((symbols[pos] << 32) + symbols[next_pos[pos]])

        def push_candidates(*positions: int) -> None:
            for pos in positions:
                if (rank := get_rank(pos)) is not None:
                    heapq.heappush(heap, rank * len(symbols) + pos)

        push_candidates(*range(len(symbols)))
        while heap:
            rank, pos = divmod(heapq.heappop(heap), len(symbols))
            if get_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = (
                    int(self._merged[rank]),
                    NO_SYMBOL,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidates(prev_pos[pos], pos)
        return symbols
