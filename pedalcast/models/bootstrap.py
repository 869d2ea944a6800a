"""Deterministic random sampling that any task or task retry can reproduce independently."""

import numpy as np

DRAWN_TOGETHER = 2**14


def bootstrap_draws(
    seed: int, tree_id: int, num_rows: int, start: int, stop: int
) -> np.ndarray:
    """Return how often each row in `[start, stop)` appears in a tree's bootstrap sample of all `num_rows` rows.

    Each range's draws are split between its halves by a binomial sample seeded with the range bounds. This yields the
    exact multinomial distribution, and a task only visits the ranges that overlap its own rows.
    """
    counts = [np.empty(0, np.int64)]
    stack = [(0, num_rows, num_rows)]
    while stack:
        low, high, num_draws = stack.pop()
        if max(low, start) >= min(high, stop):
            continue
        rng = np.random.default_rng([seed, tree_id, low, high])
        mid = (low + high) // 2
        if high - low <= DRAWN_TOGETHER:
            range_counts = np.bincount(
                rng.integers(high - low, size=num_draws), minlength=high - low
            )
            counts.append(range_counts[max(start - low, 0) : stop - low])
        else:
            left_draws = rng.binomial(num_draws, (mid - low) / (high - low))
            stack += [(mid, high, num_draws - left_draws), (low, mid, left_draws)]
    return np.concatenate(counts)


def uniform(seeds: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 output at position `index` for each seed, as a float in (0, 1)."""
    bits = seeds.view(np.uint64) + (index.astype(np.uint64) + 1) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (((bits ^ (bits >> 31)) >> 12) + 0.5) / 2**52
