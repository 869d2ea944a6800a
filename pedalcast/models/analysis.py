"""Unsupervised analysis that assigns each cleaned row a cluster, two principal component scores and an anomaly flag."""

from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions.labels import ANOMALY_FLAG, NORMAL_FLAG
from pedalcast.models.isolation import ROWS_PER_TREE, NUM_TREES, IsolationForest
from pedalcast.models.kmeans import Clusters
from pedalcast.models.moments import Moments
from pedalcast.models.pca import Projection
from pedalcast.models.scaling import Scaling, all_finite
from pedalcast.notices import report_findings
from pedalcast.operators.profile import compute_exact_quantiles
from pedalcast.operators.sampling import SEED, sample_by_key
from pedalcast.schemas import DAILY_KEY, require_measures
from pedalcast.session import run_concurrently, ensure_parallelism
from pedalcast.sources.folders import store

ANOMALY_CONTAMINATION = 0.02


def anomaly_flag(threshold: float, score_col: str = "score") -> Column:
    """Return -1 if the score strictly exceeds the threshold, 1 if it does not, and null if the score is null."""
    return F.when(F.col(score_col) > threshold, ANOMALY_FLAG).when(
        F.isnotnull(score_col), NORMAL_FLAG
    )


@dataclass(frozen=True)
class AnalysisModel:
    """The fitted models needed to label new rows like the training rows. Its size is independent of the data."""

    scaling: Scaling
    clusters: Clusters
    projection: Projection
    forest: IsolationForest
    threshold: float

    def label(self, df: DataFrame) -> DataFrame:
        """Add `cluster_label`, `pca1`, `pca2`, `score` (unless already present) and `anomaly_flag`."""
        scaled_cols = self.scaling.z_names
        output_cols = {
            "cluster_label": self.clusters.label(scaled_cols),
            **self.projection.scores(scaled_cols),
        }
        if "score" not in df.columns:
            output_cols["score"] = self.forest.score(scaled_cols)
        labelled_df = self.scaling.apply(df).withColumns(output_cols).drop(*scaled_cols)
        return labelled_df.withColumn("anomaly_flag", anomaly_flag(self.threshold))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame with one struct column per stage."""
        stages = {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.name != "threshold"
        }
        serialized = {
            name: {
                key: np.asarray(value).tolist() for key, value in vars(stage).items()
            }
            for name, stage in stages.items()
        }
        return spark.createDataFrame(
            pa.Table.from_pylist([{**serialized, "threshold": self.threshold}])
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "AnalysisModel":
        (record,) = model_df.toArrow().to_pylist()

        def load_arrays(stage: str) -> dict[str, np.ndarray]:
            return {key: np.array(value) for key, value in record[stage].items()}

        scaling_params = {
            **load_arrays("scaling"),
            **{key: record["scaling"][key] for key in ("columns", "row_count")},
        }
        return cls(
            Scaling(**scaling_params),
            Clusters(**load_arrays("clusters")),
            Projection(**load_arrays("projection")),
            IsolationForest(**load_arrays("forest")),
            record["threshold"],
        )


class Analysis:
    """Lazily fits models on the standardized `features` of rows with no missing values.

    The features default to `amount` and the weather measures. Rows with an infinite feature are reported, excluded
    from fitting and given null results. The input is scanned many times, so it should be stored or materialized
    first.
    """

    def __init__(
        self,
        df: DataFrame,
        features: list[str] | None = None,
        contamination: float = ANOMALY_CONTAMINATION,
    ):
        self.rows = df
        self.anomaly_share = contamination
        features = features or ["amount", *require_measures(df)]
        key_cols = [*(name for name in DAILY_KEY if name in df.columns), *features]
        self._lot = F.xxhash64(F.lit(SEED), *key_cols)
        self._moments = Moments.measure(df, features)
        self.scaling = Scaling.fit(self._moments, features)
        if self._moments.left_out:
            report_findings(
                df.filter(~all_finite(features)).select(key_cols),
                "Left rows with infinities unlabelled",
            )

    @cached_property
    def sample(self) -> np.ndarray:
        """A uniform sample of standardized rows, sized to give each isolation tree its own subsample."""
        features = self.scaling.columns
        finite_df = self.rows.filter(all_finite(features))
        sample_df = sample_by_key(
            finite_df, NUM_TREES * ROWS_PER_TREE, self.scaling.row_count, self._lot
        )
        sample_table = sample_df.select(*features, "draw").toArrow().sort_by("draw")
        unscaled = np.column_stack(
            [sample_table[name].to_numpy().astype(float) for name in features]
        )
        return (unscaled - self.scaling.mean) / self.scaling.scale

    @cached_property
    def clusters(self) -> Clusters:
        return Clusters.fit(
            self.scaling.vectors(self.rows, self._lot.alias("lot")),
            len(self.scaling.columns),
        )

    @cached_property
    def projection(self) -> Projection:
        return Projection.fit(self._moments, self.scaling.scale)

    @cached_property
    def forest(self) -> IsolationForest:
        return IsolationForest.fit(self.sample)

    @cached_property
    def scored(self) -> DataFrame:
        """The rows with their anomaly `score`, in columnar storage so the threshold passes read only that column."""
        return store(self._with_score())

    @cached_property
    def threshold(self) -> float:
        """The anomaly score threshold, i.e. the `1 - anomaly_share` quantile of the scores."""
        return self._threshold_of(self.scored)

    def clustered(self) -> DataFrame:
        """Return the rows with `cluster_label` added."""
        return self._with_columns(
            {"cluster_label": self.clusters.label(self.scaling.z_names)}
        )

    def projected(self) -> DataFrame:
        """Return the rows with `pca1` and `pca2` added."""
        return self._with_columns(self.projection.scores(self.scaling.z_names))

    def flagged(self) -> DataFrame:
        """Return the rows with `score` and `anomaly_flag` added."""
        return self.scored.withColumn("anomaly_flag", anomaly_flag(self.threshold))

    def model(self, keep_scored: bool = False) -> AnalysisModel:
        """Fit the models concurrently. Only the scores are stored, unless `keep_scored` retains `scored` for reuse."""

        def fit_threshold() -> float:
            return (
                self.threshold
                if keep_scored
                else self._threshold_of(store(self._with_score().select("score")))
            )

        clusters, threshold = run_concurrently(
            self.rows.sparkSession, [lambda: self.clusters, fit_threshold]
        )
        return AnalysisModel(
            self.scaling, clusters, self.projection, self.forest, threshold
        )

    def labelled(self) -> DataFrame:
        """Return the rows with `cluster_label`, `pca1`, `pca2` and `anomaly_flag` added."""
        return self.model(keep_scored=True).label(self.scored).drop("score")

    def _with_score(self) -> DataFrame:
        scaled_cols = self.scaling.z_names
        return (
            self.scaling.apply(ensure_parallelism(self.rows))
            .withColumn("score", self.forest.score(scaled_cols))
            .drop(*scaled_cols)
        )

    def _threshold_of(self, scores_df: DataFrame) -> float:
        return (
            compute_exact_quantiles(scores_df, ["score"], [1 - self.anomaly_share])[
                "score"
            ][0]
            or 1.0
        )

    def _with_columns(self, columns: dict[str, Column]) -> DataFrame:
        return (
            self.scaling.apply(self.rows)
            .withColumns(columns)
            .drop(*self.scaling.z_names)
        )
