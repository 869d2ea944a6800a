"""Shared tree model utilities for computing split thresholds and scoring complete binary trees."""

from collections.abc import Sequence
from functools import reduce
from operator import iand

import numpy as np

# Rows per batch, sized so that their masks fit in the CPU cache.
MASK_BATCH_SIZE = 384


def midpoint(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the split threshold between two adjacent values, however close. Values at or below it go left.

    A value exactly halfway must go left regardless of its low-order bits, which differ between runs for a
    standardized feature. The threshold is therefore shifted above the midpoint by about a millionth of the gap.
    """
    threshold = lower + (upper - lower) * (0.5 + 2**-20)
    return np.where(threshold < upper, threshold, lower)


class QuickScorer:
    """Sum leaf values over complete binary trees without traversing them (Lucchese et al., SIGIR 2015).

    The arrays have one row per tree. The root is node 1, node n has children 2n and 2n + 1, and a value above the
    threshold goes right. Each reachable leaf is assigned a bit. Each bin between two thresholds of a feature has a
    bitmask of the leaves its values can reach. The bitwise AND of a row's masks has exactly one bit set per tree.
    """

    def __init__(
        self,
        feature_at: np.ndarray,
        threshold_at: np.ndarray,
        leaves: np.ndarray,
        num_features: int,
    ):
        (num_trees, num_leaves), unbounded = leaves.shape, np.full(
            (len(leaves), num_features), np.inf
        )
        tree = np.arange(num_trees)
        node = np.ones(num_trees, np.intp)
        low = -unbounded
        high = unbounded
        for _ in range(num_leaves.bit_length() - 1):
            split = np.arange(num_features) == feature_at[tree, node, None]
            threshold = threshold_at[tree, node, None]
            low = np.vstack([low, np.where(split, np.maximum(low, threshold), low)])
            high = np.vstack([np.where(split, np.minimum(high, threshold), high), high])
            children = np.tile(tree, 2), np.append(2 * node, 2 * node + 1), low, high
            is_reachable = (low < high).all(axis=1)
            tree, node, low, high = (array[is_reachable] for array in children)

        # Each 64-bit word belongs to one tree. A 65th value of 0 is used when the tree's exit leaf is in another word.
        order = np.argsort(tree, kind="stable")
        counts = np.bincount(tree)
        words = -(-counts // 64)
        bit = np.arange(len(tree)) + np.repeat(
            64 * (np.cumsum(words) - words) - (np.cumsum(counts) - counts), counts
        )
        self._values = np.zeros((words.sum(), 65))
        self._cuts = []
        self._masks = []
        self._values[bit // 64, bit % 64] = leaves[tree, node - num_leaves][order]
        for lower, upper in zip(low[order].T, high[order].T):
            thresholds = np.unique(upper[upper < np.inf])
            toggles = np.zeros((len(thresholds) + 2, words.sum()), np.uint64)
            for bin_idx in (
                np.searchsorted(thresholds, lower, "right"),
                np.searchsorted(thresholds, upper) + 1,
            ):
                np.bitwise_xor.at(
                    toggles, (bin_idx, bit // 64), 1 << (bit % 64).astype(np.uint64)
                )
            self._cuts.append(thresholds)
            self._masks.append(np.bitwise_xor.accumulate(toggles))

    def __call__(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return the sum of leaf values for each row, given one column per feature."""
        bins = np.array(
            [np.searchsorted(*feature) for feature in zip(self._cuts, columns)]
        )
        word_offsets = np.arange(0, self._values.size, 65)
        sums = []
        for batch in np.split(
            bins, range(MASK_BATCH_SIZE, bins.shape[1], MASK_BATCH_SIZE), axis=1
        ):
            leaf_mask = reduce(
                iand,
                (
                    masks.take(bin_idx, axis=0)
                    for masks, bin_idx in zip(self._masks, batch)
                ),
            )
            leaf_mask -= 1
            sums.append(
                self._values.take(np.bitwise_count(leaf_mask) + word_offsets).sum(
                    axis=1
                )
            )
        return np.concatenate(sums)
