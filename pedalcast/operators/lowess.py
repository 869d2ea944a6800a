"""Robust LOWESS (Cleveland, JASA 1979): local linear regression, tricube weights and three robustness iterations."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pedalcast.schemas import schema
from pedalcast.session import materialize, empty_dataframe, get_task_count

SPAN = 2 / 3
ROBUSTNESS_ITERATIONS = 3
VARIANCE_TOLERANCE = 1e-12
RESIDUAL_TOLERANCE = 1e-6
MAX_WEIGHTS_PER_BATCH = 50_000

NUM_ANCHORS = 50
# Binning for the approximate fit: a fixed number of x bins, and log-scale y bins about 1% wide.
NUM_X_BINS = 500
Y_BINS_PER_LOG_UNIT = 100


def fit_lowess_by_series(
    points: DataFrame, x: str, y: str, by: Sequence[str], span: float = SPAN
) -> DataFrame:
    """Fit exact LOWESS of `y` on `x` for each series defined by `by`, and add the result as `fitted`.

    Each series is smoothed in a single task. This suits daily data, where the date range bounds the series length
    and Spark parallelizes across series. To fit every row of a large table, use `fit_approximate_lowess`.
    """

    def fit_series(series: pa.Table) -> pa.Table:
        xs, ys = (series[name].to_numpy().astype(float) for name in (x, y))
        knots, knot_idx = np.unique(xs, return_inverse=True)
        fitted = (
            _Smoother(knots, knot_idx, xs, ys, np.ones(len(xs)), span)
            .refit_robustly()
            .at_points()
        )
        return series.append_column("fitted", pa.array(fitted))

    partitioned = (
        points.repartition(get_task_count(points.sparkSession), *by) if by else points
    )
    return partitioned.groupBy(*by).applyInArrow(
        fit_series, schema(points.schema, fitted=DoubleType())
    )


def fit_approximate_lowess(
    df: DataFrame, x: str, y: str, num_anchors: int = NUM_ANCHORS, span: float = SPAN
) -> DataFrame:
    """Fit approximate LOWESS of `y` on `x` over all rows, returning `fitted` at evenly spaced anchor points.

    Spark bins the rows into a fixed grid over x and y, and the curve is fitted to the bin means weighted by
    row count. The x bins are narrowest around the median, so outliers in x do not reduce precision.
    """
    output_schema = f"anchor int, {x} double, fitted double"
    points = materialize(
        df.select(
            F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
        ).dropna()
    )
    x_min, x_max, quartiles = points.agg(
        F.min("x"), F.max("x"), F.percentile_approx("x", [0.25, 0.5, 0.75], 100)
    ).first()
    if x_min == x_max:
        return empty_dataframe(df.sparkSession, output_schema)

    centre = quartiles[1]
    scale = (quartiles[2] - quartiles[0]) or (x_max - x_min) / NUM_X_BINS
    bin_width = (
        float(
            np.arcsinh((x_max - centre) / scale) - np.arcsinh((x_min - centre) / scale)
        )
        / NUM_X_BINS
    )
    grid = points.groupBy(
        F.floor(F.asinh((F.col("x") - centre) / scale) / bin_width + 0.5).alias(
            "column"
        ),
        F.floor(F.asinh("y") * Y_BINS_PER_LOG_UNIT).alias("band"),
    ).agg(
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
        F.count("*").cast("double").alias("size"),
    )

    def fit_bins(bins: pa.Table) -> pa.Table:
        xs, ys, bin_counts = (bins[name].to_numpy() for name in ("x", "y", "size"))
        knot_idx = np.unique(bins["column"].to_numpy(), return_inverse=True)[1]
        knots = np.bincount(knot_idx, bin_counts * xs) / np.bincount(
            knot_idx, bin_counts
        )
        anchors = np.linspace(x_min, x_max, num_anchors)
        fitted = (
            _Smoother(knots, knot_idx, xs, ys, bin_counts, span)
            .refit_robustly()
            .at_anchors(anchors)
        )
        return pa.table(
            {
                "anchor": np.arange(num_anchors, dtype=np.int32),
                x: anchors,
                "fitted": fitted,
            }
        )

    return grid.groupBy().applyInArrow(fit_bins, output_schema)


class _Smoother:
    """LOWESS smoother with frequency weights (`sizes`). Each point's kernel weight is computed at its x-axis knot."""

    def __init__(
        self,
        knots: np.ndarray,
        knot_idx: np.ndarray,
        x: np.ndarray,
        y: np.ndarray,
        sizes: np.ndarray,
        span: float,
    ):
        self.knots = knots
        self.knot_of = knot_idx
        self.x = x
        self.y = y
        self.sizes = sizes
        self.neighbours = max(2, int(span * sizes.sum() + 1e-9))
        self.knot_reach = self._reach(knots)
        self.weights = sizes

    def refit_robustly(self) -> "_Smoother":
        """Downweight outliers using bisquare weights of the residuals, up to `ROBUSTNESS_ITERATIONS` times."""
        for _ in range(ROBUSTNESS_ITERATIONS):
            residuals = np.abs(self.y - self.at_points())
            median = _weighted_median(residuals, self.sizes)
            if median < RESIDUAL_TOLERANCE:
                break
            self.weights = (
                self.sizes * (1 - np.minimum(residuals / (6 * median), 1) ** 2) ** 2
            )
        return self

    def at_points(self) -> np.ndarray:
        """Evaluate the fit at each input point, falling back to the observed y where all local weights are 0."""
        intercept, slope = (
            coef[self.knot_of]
            for coef in self._local_lines(self.knots, self.knot_reach)
        )
        return np.where(
            np.isnan(intercept),
            self.y,
            intercept + slope * (self.x - self.knots[self.knot_of]),
        )

    def at_anchors(self, anchors: np.ndarray) -> np.ndarray:
        """Evaluate the fit at arbitrary x values, interpolating between knot fits where all local weights are 0."""
        fitted = self._local_lines(anchors, self._reach(anchors))[0]
        knot_fits = np.bincount(
            self.knot_of, self.sizes * self.at_points()
        ) / np.bincount(self.knot_of, self.sizes)
        return np.where(
            np.isnan(fitted), np.interp(anchors, self.knots, knot_fits), fitted
        )

    def _reach(self, targets: np.ndarray) -> np.ndarray:
        """Return each target's bandwidth: the smallest radius whose knots cover the required number of neighbours."""
        knot_counts = np.bincount(self.knot_of, self.sizes)
        cum_counts = np.cumsum(knot_counts)
        window_end = np.searchsorted(
            cum_counts, cum_counts - knot_counts + min(self.neighbours, cum_counts[-1])
        )
        left_edges = self.knots[window_end < len(knot_counts)]
        right_edges = self.knots[window_end[window_end < len(knot_counts)]]
        next_window = np.searchsorted((left_edges + right_edges) / 2, targets)
        candidate_windows = np.clip(
            [next_window - 1, next_window], 0, len(left_edges) - 1
        )
        return np.maximum(
            targets - left_edges[candidate_windows],
            right_edges[candidate_windows] - targets,
        ).min(axis=0)

    def _local_lines(
        self, targets: np.ndarray, bandwidths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the value and slope of the weighted least-squares fit at each target, or NaN if all weights are 0."""
        knot_weight = np.bincount(self.knot_of, self.weights)
        knot_sum = np.bincount(self.knot_of, self.weights * self.y)
        intercept = np.empty(len(targets))
        slope = np.empty(len(targets))
        batch_size = MAX_WEIGHTS_PER_BATCH // len(self.knots) + 1
        with np.errstate(divide="ignore", invalid="ignore"):
            for start in range(0, len(targets), batch_size):
                batch = slice(start, start + batch_size)
                offset = self.knots - targets[batch, None]
                scaled_distance = np.where(
                    offset == 0,
                    0,
                    np.minimum(np.abs(offset) / bandwidths[batch, None], 1),
                )
                kernel = 1 - scaled_distance * scaled_distance * scaled_distance
                kernel *= kernel * kernel
                total_weight = kernel @ knot_weight
                mean_offset, mean_y = (
                    kernel * offset
                ) @ knot_weight / total_weight, kernel @ knot_sum / total_weight
                centred = offset - mean_offset[:, None]
                moment = kernel * centred
                variance = (moment * centred) @ knot_weight / total_weight
                covariance = (
                    moment @ knot_sum - mean_y * (moment @ knot_weight)
                ) / total_weight
                slope[batch] = np.where(
                    variance < VARIANCE_TOLERANCE, 0, covariance / variance
                )
                intercept[batch] = mean_y - slope[batch] * mean_offset
        return intercept, slope


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    order = np.argsort(values)
    cum_counts = np.cumsum(counts[order])
    median_idx = np.searchsorted(
        cum_counts, [(cum_counts[-1] - 1) // 2, cum_counts[-1] // 2], side="right"
    )
    return float(values[order[median_idx]].mean())
