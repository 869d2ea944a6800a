"""PCA whitening: center embeddings, project them onto their principal components and scale to unit variance.

One pass computes the mean and a second the covariance of the centered vectors, so a large offset causes no precision
loss. Tasks emit only partial sums, which Spark aggregates by matrix row. `spectral` decomposes the covariance, and the
projection is broadcast. All of these scale with the square of the dimension, which is capped, not the vector count.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.frames import carried, restore_columns
from pedalcast.llm.spectral import EPSILON, eigenpairs
from pedalcast.models.vectors import to_matrix, to_vectors

# A covariance matrix of this dimension takes 128 MiB.
MAX_DIMENSION = 4096


@dataclass(frozen=True)
class WhiteningModel:
    """The `mean` of `count` vectors and their unit-norm `components` as columns, ordered by descending `variances`."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null, non-empty and contains only finite values."""
    # Spark sorts NaN above infinity, and array_contains returns null if nothing matches and the array has a null.
    is_finite = (F.array_max(vector) < np.inf) & ~F.array_contains(
        vector.cast("array<double>"), -np.inf
    )
    return F.coalesce(is_finite, F.lit(False))


def moments(
    df: DataFrame, column: str = "embedding", rough_mean: np.ndarray | None = None
) -> tuple[int, np.ndarray, np.ndarray]:
    """Compute the count, mean and population covariance of the valid vectors with the most common dimension.

    Ties go to the largest dimension. If there are no valid vectors, the dimension is 0. Passing a known `rough_mean`
    (e.g. for whitened vectors) reduces the work to a single pass, and its length then determines the dimension.
    """
    vectors_df = df.select(F.col(column).cast("array<double>").alias("vector")).filter(
        is_valid_vector(F.col("vector"))
    )
    approx_mean = _approximate_mean(vectors_df) if rough_mean is None else rough_mean
    dimension = _validate_dimension(len(approx_mean))
    vectors_df = vectors_df.filter(F.size("vector") == dimension)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Append a column of ones so the cross-product matrix also holds the column sums and the count.
        sums = np.zeros((dimension + 1, dimension + 1))
        for batch in filter(len, batches):
            centered = np.column_stack(
                [to_matrix(batch["vector"]) - approx_mean, np.ones(len(batch))]
            )
            sums += centered.T @ centered
        if sums.any():
            yield pa.record_batch(
                {"row": np.arange(dimension + 1), "sums": to_vectors(sums)}
            )

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in filter(len, batches):
            for row, sums in zip(batch["row"].to_pylist(), to_matrix(batch["sums"])):
                totals[row] = totals.get(row, 0) + sums
        if totals:
            yield pa.record_batch(
                {
                    "row": list(totals),
                    "sums": to_vectors(np.array(list(totals.values()))),
                }
            )

    schema = "row long, sums array<double>"
    sums = np.zeros((dimension + 1, dimension + 1))
    totals = (
        vectors_df.mapInArrow(compute_partial_sums, schema)
        .repartition("row")
        .mapInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    if len(totals):
        sums[totals["row"].to_numpy()] = to_matrix(totals["sums"])
    count = int(sums[-1, -1])
    averages = sums[:-1] / max(count, 1)
    # The residual mean of the centered vectors is the error in the approximate mean.
    mean_correction = averages[:, -1]
    return (
        count,
        approx_mean + mean_correction,
        averages[:, :-1] - np.outer(mean_correction, mean_correction),
    )


def fit_whitening(
    df: DataFrame, column: str = "embedding", max_components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model with at most `max_components` on the vectors `moments` selects, including duplicates.

    Components whose variance is within rounding error cannot be scaled and are dropped. The model therefore has no
    components if the input is empty, a single vector, or all identical vectors.
    """
    count, mean, covariance = moments(df, column)
    if not np.isfinite(covariance).all():
        raise OverflowError(f"the entries of {column} are too large to be squared")
    variances, components = eigenpairs(covariance)
    noise_floor = (
        len(mean)
        * EPSILON
        * (variances.max(initial=0) + EPSILON * np.abs(mean).max(initial=0) ** 2)
    )
    selected = np.flatnonzero(variances > 16 * noise_floor)[:max_components]
    return WhiteningModel(
        count,
        mean,
        components[:, selected],
        variances[selected],
        float(np.trace(covariance)),
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a `whitened` column with one coordinate per component, without a shuffle.

    The result is null for vectors that are invalid or do not match the model's dimension. Duplicate rows get identical
    results. Other columns are preserved, but an existing `whitened` column is replaced.
    """
    projection = model.components / np.sqrt(model.variances)
    broadcast_params = df.sparkSession.sparkContext.broadcast((model.mean, projection))

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, matrix = broadcast_params.value
        not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
        centered = (
            vectors.flatten().to_numpy().reshape(not_null.sum(), len(mean)) - mean
        )
        return to_vectors(centered @ matrix).take(
            pa.array(np.cumsum(not_null) - 1, mask=~not_null)
        )

    vector = F.col("carried").getField(column).cast("array<double>")
    valid_vector = F.when(
        is_valid_vector(vector) & (F.size(vector) == len(model.mean)), vector
    )
    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a downstream filter.
    return restore_columns(
        df.select(carried()), whitened=project.asNondeterministic()(valid_vector)
    )


def _approximate_mean(vectors_df: DataFrame) -> np.ndarray:
    """Average the vectors with the most common dimension in one scan, subject to naive summation error."""
    exploded_df = vectors_df.select(
        F.size("vector").alias("dimension"), F.posexplode("vector")
    )
    means_df = exploded_df.groupBy("dimension", "pos").agg(
        F.count("*").alias("vectors"), F.avg("col").alias("mean")
    )
    # The most common dimension sorts first, so the limit only truncates it if it would fail validation anyway.
    top_rows = (
        means_df.orderBy(F.desc("vectors"), F.desc("dimension"), "pos")
        .limit(MAX_DIMENSION)
        .collect()
    )
    return np.array(
        [row.mean for row in top_rows[: _validate_dimension(top_rows[0].dimension)]]
        if top_rows
        else []
    )


def _validate_dimension(dimension: int) -> int:
    if dimension > MAX_DIMENSION:
        raise ValueError(
            f"vectors of {dimension} entries exceed the limit of {MAX_DIMENSION}"
        )
    return dimension
