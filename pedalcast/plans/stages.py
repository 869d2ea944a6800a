"""Run individual pipeline stages on a previous run's stored outputs, without reprocessing the raw counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pedalcast.models.evaluation import leaderboard
from pedalcast.operators.analyzed_views import anomaly_counts, cluster_summary
from pedalcast.operators.selection import apply_selections
from pedalcast.periods import STUDY_WINDOW, Holdout, Period
from pedalcast.plans.dashboard import publish_snapshot
from pedalcast.plans.mining import (
    GROUP_KEY,
    publish_analysis,
    get_top_anomalies_by_selection,
    read_analyzed,
)
from pedalcast.plans.regression import publish_metrics, read_metrics
from pedalcast.sources.inputs import open_inputs
from pedalcast.sources.outputs import Outputs


def compare_stored(
    spark: SparkSession, output_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Compare the regression models on the stored gold table."""
    return publish_metrics(Outputs(spark, output_dir), Holdout.last_year_of(window))


def analyze_stored(spark: SparkSession, output_dir: str) -> DataFrame:
    """Run profiling, clustering, PCA and anomaly detection on the stored gold table."""
    return publish_analysis(Outputs(spark, output_dir))


def snapshot_stored(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Compute the dashboard panels for each saved selection from the stored gold table."""
    return publish_snapshot(
        Outputs(spark, output_dir), open_inputs(spark, data_dir).selections()
    )


def rank_stored(
    spark: SparkSession, output_dir: str, districts: Sequence[str] = ()
) -> DataFrame:
    """Rank the models in the stored metrics report by R-squared."""
    return leaderboard(read_metrics(Outputs(spark, output_dir)), districts)


def cluster_summary_stored(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Summarise the clusters in the stored analyzed table for each saved selection."""
    return cluster_summary(
        apply_selections(*_load_analyzed_and_selections(spark, data_dir, output_dir)),
        GROUP_KEY,
    )


def anomaly_counts_stored(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Count the anomalies in the stored analyzed table for each saved selection."""
    return anomaly_counts(
        apply_selections(*_load_analyzed_and_selections(spark, data_dir, output_dir)),
        GROUP_KEY,
    )


def top_anomalies_stored(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Return the highest-traffic anomalies in the stored analyzed table for each saved selection."""
    return get_top_anomalies_by_selection(
        *_load_analyzed_and_selections(spark, data_dir, output_dir)
    )


def _load_analyzed_and_selections(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_analyzed(Outputs(spark, output_dir)),
        open_inputs(spark, data_dir).selections(),
    )
