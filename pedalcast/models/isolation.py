"""Isolation forest (Liu, Ting and Zhou, ICDM 2008).

The algorithm fits each tree on only 256 rows, so the forest has a fixed size of about 600 kB and is serialized
with the scoring tasks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalcast.models.trees import QuickScorer
from pedalcast.operators.sampling import SEED

NUM_TREES = 100
ROWS_PER_TREE = 256


def average_path_length(size: np.ndarray | int) -> np.ndarray:
    """Return the expected depth at which random splits isolate one of `size` rows."""
    n = np.maximum(size, 3)
    return np.where(
        size > 2,
        2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n,
        np.maximum(size - 1, 0),
    )


@dataclass(frozen=True)
class IsolationForest:
    """A forest of complete binary trees, stored one per array row. A node without a split sends all rows left.

    `path_at` holds each leaf's path length, normalized by the average path length for the subsample size.
    """

    feature_at: np.ndarray
    threshold_at: np.ndarray
    path_at: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_trees: int = NUM_TREES, seed: int = SEED
    ) -> "IsolationForest":
        """Fit each tree on an independent subsample of `sample`, a uniform sample of the table."""
        rng = np.random.default_rng(seed)
        subsample_size = min(ROWS_PER_TREE, len(sample))
        if subsample_size < 2:
            return cls(
                np.zeros((num_trees, 1)),
                np.zeros((num_trees, 1)),
                np.ones((num_trees, 1)),
            )
        points = np.vstack(
            [
                sample[rng.choice(len(sample), subsample_size, replace=False)]
                for _ in range(num_trees)
            ]
        )
        depth = (subsample_size - 1).bit_length()
        num_leaves = 2**depth
        feature_at = np.zeros(num_trees * num_leaves, np.intp)
        threshold_at = np.full(num_trees * num_leaves, np.inf)
        tree_offset = np.repeat(np.arange(num_trees) * num_leaves, subsample_size)
        node = np.ones(len(points), np.intp)
        split_counts = np.zeros(len(points))

        for _ in range(depth):
            order = np.argsort(tree_offset + node, kind="stable")
            active_nodes, starts = np.unique(
                (tree_offset + node)[order], return_index=True
            )
            low, high = np.minimum.reduceat(points[order], starts), np.maximum.reduceat(
                points[order], starts
            )
            feature = ((1 + rng.random(low.shape)) * (high > low)).argmax(axis=1)
            low, high = (
                bound[np.arange(len(feature)), feature] for bound in (low, high)
            )
            feature_at[active_nodes] = feature
            threshold_at[active_nodes] = np.where(
                high > low, rng.uniform(low, high), np.inf
            )

            threshold = threshold_at[tree_offset + node]
            split_counts += np.isfinite(threshold)
            node = 2 * node + (
                points[np.arange(len(points)), feature_at[tree_offset + node]]
                > threshold
            )

        leaf = tree_offset + node - num_leaves
        path_at = np.full(num_trees * num_leaves, float(depth))
        path_at[leaf] = split_counts + average_path_length(np.bincount(leaf)[leaf])
        path_at /= average_path_length(subsample_size)
        return cls(
            *(
                array.reshape(num_trees, num_leaves)
                for array in (feature_at, threshold_at, path_at)
            )
        )

    def score(self, columns: Sequence[str]) -> Column:
        """Score the standardized `columns` in (0, 1], where higher is more anomalous. Null inputs return null."""

        @F.arrow_udf("double")
        def isolation_score(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            scorer = QuickScorer(
                self.feature_at, self.threshold_at, self.path_at, len(columns)
            )
            for batch in batches:
                features = batch if isinstance(batch, tuple) else (batch,)
                yield pa.array(
                    scorer([col.to_numpy(zero_copy_only=False) for col in features])
                    / len(self.path_at)
                )

        return F.when(F.isnotnull(columns[0]), F.pow(2.0, -isolation_score(*columns)))
