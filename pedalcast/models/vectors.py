"""Convert vectors between Spark arrays, Arrow and NumPy, and sum them across partitions."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def is_finite(column: str) -> Column:
    """Check that an array column contains no infinity or NaN. Relies on Spark sorting NaN above infinity."""
    return (F.array_min(column) > -np.inf) & (F.array_max(column) < np.inf)


def sum_vectors(
    partials_df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum the arrays in `column` element-wise. No task holds more than one array per group."""
    return (
        _sum_elements(partials_df, column, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("element", "value")))["value"].alias(
                column
            )
        )
    )


def sum_partials(partials_df: DataFrame) -> np.ndarray:
    """Sum the arrays in the `partial` column element-wise and collect the result to the driver."""
    return np.array(
        [
            value
            for _, value in sorted(_sum_elements(partials_df, "partial", ()).collect())
        ]
    )


def sql_double(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"double('{float(value)!r}')"


def _sum_elements(
    partials_df: DataFrame, column: str, group_cols: Sequence[str]
) -> DataFrame:
    exploded_df = partials_df.select(
        *group_cols, F.posexplode(column).alias("element", "value")
    )
    return exploded_df.groupBy(*group_cols, "element").agg(
        F.sum("value").alias("value")
    )
