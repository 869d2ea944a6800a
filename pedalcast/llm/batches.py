"""Array helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal keys begins."""
    changes = np.zeros(len(keys[0]), bool)
    changes[:1] = True
    for key in keys:
        changes[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changes)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges `start`, ..., `start + length - 1`, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def chunk_by_budget(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence into `(start, stop)` portions, each of which exceeds `budget` by less than its last cost."""
    return pairwise(
        [*find_run_starts((np.cumsum(costs) - costs) // budget).tolist(), len(costs)]
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by `keys` so that none ends within a group.

    Each batch comes with the bounds of its groups: their first rows, followed by the batch's length.
    """
    held = None
    for batch in filter(len, batches):
        rows = batch if held is None else pa.concat_batches([held, batch])
        bounds = find_run_starts(*(rows[key].to_numpy() for key in keys))
        held = rows.slice(bounds[-1])
        if len(bounds) > 1:
            yield rows.slice(0, bounds[-1]), bounds
    if held is not None:
        yield held, np.array([0, len(held)])


def each_value(column: pa.Array) -> Iterator:
    """The values as Python objects, made one at a time so that a batch of texts is never held twice."""
    return (value.as_py() for value in column)
