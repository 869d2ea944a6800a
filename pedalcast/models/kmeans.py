"""k-means with multiple restarts that share each pass over the data.

Initialization uses k-means|| (Bahmani et al., VLDB 2012): a few passes sample candidates from all rows, weighted by
squared distance from the existing candidates, and one more weights each candidate by the number of rows nearest to
it. Each restart reclusters the candidates from its own k-means++ initialization, then runs Lloyd's algorithm on all
rows until convergence. The lowest-cost solution is selected. Rows are packed into blocks once to avoid per-row
conversion on every pass.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.functions.parsing import prevent_inlining
from pedalcast.models.bootstrap import uniform
from pedalcast.models.packed import iter_rows, serialize, deserialize
from pedalcast.models.vectors import sql_double, sum_partials, to_matrix, to_vectors
from pedalcast.operators.sampling import SEED
from pedalcast.session import cached

NUM_CLUSTERS = 3
NUM_RESTARTS = 10
SAMPLING_ROUNDS = 2
CANDIDATES_PER_ROUND = 400
MAX_ITERATIONS = 300
# A restart has converged when the sum of its squared centre shifts is within this tolerance.
CONVERGENCE_TOLERANCE = 1e-4
# Distances per batch, sized to fit in the CPU cache.
DISTANCE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class Clusters:
    """Cluster centres in standardized space, numbered in ascending order of the first feature."""

    centres: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        num_features: int,
        k: int = NUM_CLUSTERS,
        num_restarts: int = NUM_RESTARTS,
        seed: int = SEED,
    ) -> "Clusters":
        """Fit `k` clusters to the standardized vectors in `z`. The hash column `lot` seeds each row's sampling."""
        with cached(df.mapInArrow(_pack_blocks, "z binary, lot binary")) as blocks_df:
            return cls._fit_blocks(blocks_df, num_features, k, num_restarts, seed)

    @classmethod
    def _fit_blocks(
        cls,
        blocks_df: DataFrame,
        num_features: int,
        k: int,
        num_restarts: int,
        seed: int,
    ) -> "Clusters":
        candidates = np.zeros((1, num_features))
        for i in range(SAMPLING_ROUNDS):
            candidates = np.vstack(
                [
                    candidates,
                    _sample_candidates(
                        blocks_df, candidates, seed * SAMPLING_ROUNDS + i
                    ),
                ]
            )
        if len(candidates) == 1:
            return cls(np.zeros((k, num_features)))
        cells = _sum_over_blocks(
            blocks_df, lambda batch: _cell_sums(batch, candidates)
        ).reshape(-1, num_features + 1)
        weights, totals = np.split(cells[cells[:, 0] > 0], [1], axis=1)
        points, weights, rng = (
            totals / weights,
            weights.ravel(),
            np.random.default_rng(seed),
        )
        sampled_centres = np.array(
            [_init_centres(points, weights, k, rng) for _ in range(num_restarts)]
        )
        initial_centres, _ = _run_lloyd(
            sampled_centres, lambda solutions: _cluster_sums(points, weights, solutions)
        )

        def aggregate_cluster_sums(solutions: np.ndarray) -> np.ndarray:
            return _sum_over_blocks(
                blocks_df,
                lambda rows: _cluster_sums(rows, np.ones(len(rows)), solutions),
            )

        final_centres, costs = _run_lloyd(initial_centres, aggregate_cluster_sums)
        # Treat costs that differ only by floating-point summation order as ties, and pick the first.
        return cls(
            _sort_centres(
                final_centres[np.isclose(costs, costs.min(), rtol=1e-10).argmax()]
            )
        )

    def label(self, columns: Sequence[str]) -> Column:
        """Return the index of the centre nearest to the standardized `columns`, or null for null inputs.

        Uses `prevent_inlining`: inlined into a filter with the scaling, the code is too large for the JVM to compile.
        """
        distances = (
            " + ".join(
                f"pow({name} - {sql_double(coord)}, 2)"
                for name, coord in zip(columns, centre)
            )
            for centre in self.centres
        )
        candidates = (
            f"struct({distance} AS distance, {label} AS label)"
            for label, distance in enumerate(distances)
        )
        nearest = F.expr(f"array_min(array({', '.join(candidates)})).label")
        return prevent_inlining(F.when(F.isnotnull(columns[0]), nearest))


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield pa.record_batch(
            {
                "z": [serialize(to_matrix(batch["z"]))],
                "lot": [serialize(batch["lot"].to_numpy())],
            }
        )


def _sum_over_blocks(
    blocks_df: DataFrame, summarise: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(summarise(deserialize(block.z)) for block in iter_rows(batches))
        if np.ndim(total):
            yield pa.record_batch({"partial": to_vectors(total.reshape(1, -1))})

    return sum_partials(
        blocks_df.select("z").mapInArrow(sum_partition, "partial array<double>")
    )


def _sample_candidates(
    blocks_df: DataFrame, candidates: np.ndarray, seed: int
) -> np.ndarray:
    """Sample rows weighted by squared distance from `candidates`, keeping those with the smallest exponential keys."""

    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, reservoir = np.empty(0), candidates[:0]
        for block in iter_rows(batches):
            points = deserialize(block.z)
            sq_distances = (
                (points - candidates[_find_nearest_centres(points, candidates)]) ** 2
            ).sum(axis=1)
            eligible_idx = np.flatnonzero(sq_distances)
            uniform_draws = uniform(
                deserialize(block.lot)[eligible_idx], np.array([seed])
            )
            keys = np.append(keys, -np.log(uniform_draws) / sq_distances[eligible_idx])
            keys, selected_idx = (
                array[:CANDIDATES_PER_ROUND]
                for array in np.unique(keys, return_index=True)
            )
            reservoir = np.vstack([reservoir, points[eligible_idx]])[selected_idx]
        yield pa.record_batch({"time": keys, "z": to_vectors(reservoir)})

    partition_samples_df = blocks_df.mapInArrow(
        sample_partition, "time double, z array<double>"
    ).distinct()
    sampled_rows = (
        partition_samples_df.orderBy("time").limit(CANDIDATES_PER_ROUND).collect()
    )
    return np.array([row.z for row in sampled_rows]).reshape(-1, candidates.shape[1])


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre.

    `[x, 1] @ [-c, |c|^2 / 2]` equals half the squared distance, up to a term that is the same for all centres.
    """
    factors = np.vstack([-centres.T, (centres**2).sum(axis=1) / 2])
    step = DISTANCE_BATCH_SIZE // len(centres) + 1
    chunks = np.split(
        np.column_stack([points, np.ones(len(points))]), range(step, len(points), step)
    )
    return np.concatenate([(chunk @ factors).argmin(axis=1) for chunk in chunks])


def _cell_sums(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the count and coordinate sums of the points nearest to each candidate."""
    nearest = _find_nearest_centres(points, candidates)
    return np.column_stack(
        [
            np.bincount(nearest, term, len(candidates))
            for term in (np.ones(len(points)), *points.T)
        ]
    )


def _init_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centres = []
    sq_distances = np.full(len(points), np.inf)
    for _ in range(k):
        sampling_weights = (
            weights * sq_distances
            if centres and weights @ sq_distances > 0
            else weights
        )
        centres.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        sq_distances = np.minimum(
            sq_distances, ((points - centres[-1]) ** 2).sum(axis=1)
        )
    return np.array(centres)


def _run_lloyd(
    solutions: np.ndarray, cluster_sums: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on each set of centres until convergence, and return the centres and their costs."""
    solutions, costs = solutions.copy(), np.zeros(len(solutions))
    active = np.arange(len(solutions))
    for _ in range(MAX_ITERATIONS):
        previous = solutions[active]
        sums = cluster_sums(previous).reshape(*previous.shape[:2], -1)
        counts = sums[..., :1]
        sum_squares = sums[..., 1]
        totals = sums[..., 2:]
        updated = np.divide(totals, counts, out=previous.copy(), where=counts > 0)
        solutions[active], costs[active] = updated, (
            sum_squares - (totals * updated).sum(axis=2)
        ).sum(axis=1)
        active = active[
            ((updated - previous) ** 2).sum(axis=(1, 2)) > CONVERGENCE_TOLERANCE
        ]
        if not len(active):
            break
    return solutions, costs


def _cluster_sums(
    points: np.ndarray, weights: np.ndarray, solutions: np.ndarray
) -> np.ndarray:
    """Return the weighted count, sum of squared norms and coordinate sums for each solution and cluster."""
    terms = (
        np.column_stack(
            [np.ones(len(points)), np.einsum("ij,ij->i", points, points), points]
        )
        * weights[:, None]
    )
    sums, columns = [], np.ascontiguousarray(points.T)
    for centres in solutions:
        sums.append(
            _argmin_mask(
                (centres**2).sum(axis=1)[:, None] - 2 * centres @ columns
            ).astype(float)
            @ terms
        )
    return np.array(sums)


def _argmin_mask(distances: np.ndarray) -> np.ndarray:
    """Return a mask of each column's first minimum. With few rows, a row-wise scan is much faster than `argmin`."""
    mask = distances == distances.min(axis=0)
    unassigned = np.ones(distances.shape[1], bool)
    for row in mask:
        row &= unassigned
        unassigned ^= row
    return mask


def _sort_centres(centres: np.ndarray) -> np.ndarray:
    return centres[np.lexsort(centres.T[::-1])]
