"""Array routines for substring deduplication: minimizers for partitioning suffixes, and longest previous factors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from pedalcast.llm.batches import find_run_starts

BLOCK_WINDOWS = 2**16
# Any odd number has an inverse modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


class MinimizerSelector:
    """Selects the anchor (minimizer) of each `length`-byte window: its lowest-hash substring of `anchor_length` bytes.

    The choice depends only on the window's bytes, so equal windows have equal anchors regardless of position
    (Roberts et al., Bioinformatics 2004). Adjacent windows usually share an anchor.
    """

    def __init__(self, length: int, anchor_length: int):
        self.length = length
        self.anchor_length = anchor_length
        size = BLOCK_WINDOWS + length
        self.powers = np.cumprod(np.full(size, HASH_BASE, np.uint64))
        self.inverses = np.cumprod(
            np.full(size, pow(HASH_BASE, -1, 2**64), np.uint64)
        ) * np.uint64(HASH_BASE)
        self.positions = np.arange(size, dtype=np.uint64)
        self.position_mask = np.uint64(2 ** size.bit_length() - 1)

    def runs(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield runs of windows that share an anchor, in blocks with rows `start`, `windows`, `anchor` and `hits`.

        In periodic text the same anchor is selected at several successive positions; `hits` counts them.
        """
        for offset in range(0, len(text) - self.length + 1, BLOCK_WINDOWS):
            hashes = self._hashes(
                np.frombuffer(text, np.uint8)[
                    offset : offset + BLOCK_WINDOWS + self.length - 1
                ]
            )
            minima = (hashes & ~self.position_mask) | self.positions[: len(hashes)]
            covered = 1
            num_candidates = self.length - self.anchor_length + 1
            while covered < num_candidates:
                step = min(covered, num_candidates - covered)
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            change_points = find_run_starts(minima)
            anchors = hashes[minima[change_points] & self.position_mask].view(np.int64)
            bounds = np.append(
                find_run_starts(anchors, change_points // self.length),
                len(change_points),
            )
            edges = np.append(change_points, len(minima))[bounds]
            yield np.array(
                [
                    edges[:-1] + offset,
                    np.diff(edges),
                    anchors[bounds[:-1]],
                    np.diff(bounds),
                ]
            )

    def _hashes(self, block: np.ndarray) -> np.ndarray:
        """Compute the polynomial rolling hash of every substring of `anchor_length` bytes."""
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * self.powers[: len(block)], out=prefix_sums[1:])
        substring_sums = (
            prefix_sums[self.anchor_length :] - prefix_sums[: -self.anchor_length]
        )
        return substring_sums * self.inverses[: len(substring_sums)]


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes, and return the sort order and LCP array.

    LCP entry i is the length of the longest common prefix of sorted suffixes i and i - 1, capped at `depth`.
    """
    prefixes = sliding_window_view(text, depth)[starts]
    order = pc.sort_indices(
        pa.Array.from_buffers(
            pa.binary(depth), len(prefixes), [None, pa.py_buffer(prefixes)]
        )
    ).to_numpy()
    lcp = np.zeros(len(order), np.int64)
    for offset in range(0, len(order) - 1, 1024):
        chunk = prefixes[order[offset : offset + 1025]]
        mismatches = np.ones((len(chunk) - 1, depth + 1), bool)
        np.not_equal(chunk[1:], chunk[:-1], out=mismatches[:, :depth])
        lcp[offset + 1 : offset + 1025] = mismatches.argmax(axis=1)
    return order, lcp


def longest_previous_factors(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """For each suffix in a suffix array, return the length of its longest common prefix with any that starts earlier.

    The best match is the nearest preceding or following suffix in sort order with a smaller position (Crochemore and
    Ilie, Information Processing Letters 2008).
    """
    previous = _match_previous_smaller(positions, lcp)
    following = _match_previous_smaller(positions[::-1], np.roll(lcp, -1)[::-1])[::-1]
    return np.maximum(previous, following)


def _match_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Find each entry's previous smaller position by pointer jumping, and return the minimum LCP along the path."""
    pointers = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths)
    while len(
        active := active[
            (match_lengths[active] > 0)
            & (positions[pointers[active]] > positions[active])
        ]
    ):
        targets = pointers[active]
        match_lengths[active], pointers[active] = (
            np.minimum(match_lengths[active], match_lengths[targets]),
            pointers[targets],
        )
    return match_lengths
