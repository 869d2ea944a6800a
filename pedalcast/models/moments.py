"""Single-pass column minima, maxima, means and scatter matrix (Chan, Golub and LeVeque, 1983)."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pedalcast.models.packed import serialize, deserialize

# Larger values can overflow a sum of squares, so they are treated as infinite.
MAX_FEATURE_MAGNITUDE = 1e100


class Moments(NamedTuple):
    """Summary statistics over the `rows` in which all columns are finite. `left_out` counts the excluded rows.

    Each mean is stored as an offset (`excess`) from the column minimum (`low`), so that large values, such as serial
    numbers, do not reduce the precision of the variance. `scatter` holds the summed products of deviations from the
    means.
    """

    rows: int
    left_out: int
    low: np.ndarray
    high: np.ndarray
    excess: np.ndarray
    scatter: np.ndarray

    @classmethod
    def measure(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments by merging per-partition summaries, whose size depends only on the column count."""
        empty = cls.of(np.empty((len(columns), 0)))

        def summarise_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matrices = (
                np.array([col.to_numpy(zero_copy_only=False) for col in batch.columns])
                for batch in batches
            )
            yield pa.record_batch(
                {
                    "summary": [
                        serialize(
                            tuple(reduce(cls.merged, map(cls.of, matrices), empty))
                        )
                    ]
                }
            )

        values_df = df.selectExpr(*(f"double({name}) AS {name}" for name in columns))
        summaries = values_df.mapInArrow(
            summarise_partition, "summary binary"
        ).collect()
        return reduce(
            cls.merged, (cls(*deserialize(row.summary)) for row in summaries), empty
        )

    @classmethod
    def of(cls, values: np.ndarray) -> "Moments":
        """Compute the moments of a matrix with shape (features, samples)."""
        finite = values.compress(
            (np.abs(values) < MAX_FEATURE_MAGNITUDE).all(axis=0), axis=1
        )
        count = finite.shape[1]
        low = finite.min(axis=1, initial=np.inf)
        high = finite.max(axis=1, initial=-np.inf)
        finite -= low[:, None]
        mean_offset = finite.sum(axis=1) / (count or 1)
        finite -= mean_offset[:, None]
        return cls(
            count, values.shape[1] - count, low, high, mean_offset, finite @ finite.T
        )

    @property
    def mean(self) -> np.ndarray:
        """Column means, which are exact for constant columns and 0 if there are no rows."""
        return self.low + self.excess if self.rows else self.excess

    def merged(self, other: "Moments") -> "Moments":
        count = self.rows + other.rows
        excluded_count = self.left_out + other.left_out
        if not self.rows or not other.rows:
            return (self if self.rows else other)._replace(left_out=excluded_count)
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        other_weight = other.rows / count
        mean_offset = self.low - low + self.excess
        delta = other.low - low + other.excess - mean_offset
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.rows * other_weight)
        )
        return Moments(
            count,
            excluded_count,
            low,
            high,
            mean_offset + delta * other_weight,
            scatter,
        )
