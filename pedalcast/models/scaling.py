"""Standardize columns by subtracting the mean and dividing by the population standard deviation (1 if constant)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.models.moments import MAX_FEATURE_MAGNITUDE, Moments
from pedalcast.models.vectors import sql_double


def all_finite(columns: Sequence[str]) -> Column:
    return F.expr(
        " AND ".join(
            f"abs(double({name})) < {MAX_FEATURE_MAGNITUDE}D" for name in columns
        )
    )


def scaling_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build the `mean_<column>` and `scale_<column>` aggregates.

    Constant columns are detected by comparing min and max, which have no floating-point error.
    """
    return [
        F.expr(
            f"IF(min({name}) = max({name}), {if_constant}, {agg_func}({name})) AS {statistic}_{name}"
        )
        for name in columns
        for statistic, if_constant, agg_func in [
            ("mean", f"min({name})", "avg"),
            ("scale", "1D", "stddev_pop"),
        ]
    ]


@dataclass(frozen=True)
class Scaling:
    """Per-column means and scales, fitted on the `row_count` rows in which all columns are finite."""

    columns: list[str]
    mean: np.ndarray
    scale: np.ndarray
    row_count: int

    @classmethod
    def fit(cls, moments: Moments, columns: Sequence[str]) -> "Scaling":
        stddev = np.sqrt(moments.scatter.diagonal() / (moments.rows or 1))
        return cls(
            list(columns), moments.mean, np.where(stddev > 0, stddev, 1.0), moments.rows
        )

    @property
    def z_names(self) -> list[str]:
        return [f"z_{name}" for name in self.columns]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a `z_<column>` for each column. All of a row's z-scores are null if any input is not finite."""
        z_scores = (
            f"IF(is_finite, ({name} - {sql_double(mean)}) / {sql_double(scale)}, NULL) AS z_{name}"
            for name, mean, scale in zip(self.columns, self.mean, self.scale)
        )
        return (
            df.withColumn("is_finite", all_finite(self.columns))
            .selectExpr("*", *z_scores)
            .drop("is_finite")
        )

    def vectors(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Return the finite rows as a standardized array column `z`, followed by `extra_cols`."""
        return self.apply(df.filter(all_finite(self.columns))).select(
            F.array(*self.z_names).alias("z"), *extra_cols
        )
