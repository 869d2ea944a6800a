"""Principal component analysis of standardized rows, with the covariance matrix computed in one distributed pass."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.models.moments import Moments
from pedalcast.models.vectors import sql_double

NUM_COMPONENTS = 2


@dataclass(frozen=True)
class Projection:
    """Unit-length components, each with its largest loading positive, and their percentages of the variance."""

    loadings: np.ndarray
    explained_pct: np.ndarray

    @classmethod
    def fit(
        cls, moments: Moments, scale: np.ndarray, num_components: int = NUM_COMPONENTS
    ) -> "Projection":
        """Compute the leading principal components from `moments`, dividing each feature by its `scale`."""
        scatter = moments.scatter / scale / scale[:, None]
        eigenvalues, eigenvectors = np.linalg.eigh(scatter)
        loadings = eigenvectors.T[::-1][:num_components]
        signs = np.sign(
            np.take_along_axis(
                loadings, np.abs(loadings).argmax(axis=1, keepdims=True), axis=1
            )
        )
        explained_pct = (
            100
            * np.maximum(eigenvalues[::-1][:num_components], 0)
            / (scatter.trace() or 1)
        )
        # Pad with zeros when there are fewer features than components.
        padding = num_components - len(explained_pct)
        return cls(
            np.pad(loadings * signs, [(0, padding), (0, 0)]),
            np.pad(explained_pct, (0, padding)),
        )

    def scores(self, columns: Sequence[str]) -> dict[str, Column]:
        """Project the standardized `columns` onto the components as `pca1`, `pca2`, etc."""
        return {
            f"pca{i}": F.expr(
                " + ".join(
                    f"{name} * {sql_double(coef)}"
                    for name, coef in zip(columns, component)
                )
            )
            for i, component in enumerate(self.loadings, start=1)
        }

    def summary(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """One row per component with its share of the variance and its loadings."""
        columns = {
            "component": np.arange(1, len(self.loadings) + 1, dtype=np.int32),
            "explained_pct": self.explained_pct,
            "cumulative_pct": np.cumsum(self.explained_pct),
            **{
                f"loading_{name}": loading
                for name, loading in zip(features, self.loadings.T)
            },
        }
        return spark.createDataFrame(pa.table(columns))
