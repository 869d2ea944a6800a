"""Tables for the dashboard's cluster and anomaly view, built from existing labels without refitting any model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions.labels import ANOMALY_FLAG, NORMAL_FLAG, anomaly_label
from pedalcast.operators.ranking import top_n_per_group
from pedalcast.schemas import require_columns, require_measures

TOP_ANOMALIES = 25
TIE_BREAKERS = ("date", "site_id", "direction", "weather_value", "cluster_label")


def with_display_labels(analyzed_df: DataFrame) -> DataFrame:
    """Cast `cluster_label` to string so that charts treat it as categorical, and add `anomaly_label`."""
    require_columns(analyzed_df, ["cluster_label", "anomaly_flag"])
    return analyzed_df.withColumns(
        {
            "cluster_label": F.col("cluster_label").cast("string"),
            "anomaly_label": anomaly_label(),
        }
    )


def cluster_summary(
    analyzed_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the mean cyclist count and row count per cluster, ranked by descending mean."""
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("avg_cyclists"), "cluster_label"
    )
    return (
        analyzed_df.dropna(subset="cluster_label")
        .groupBy(*group_cols, "cluster_label")
        .agg(F.avg("amount").alias("avg_cyclists"), F.count("*").alias("row_count"))
        .withColumn("rank", F.row_number().over(rank_window))
    )


def anomaly_counts(analyzed_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the total, anomalous and normal rows per group."""
    return analyzed_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("anomaly_flag") == ANOMALY_FLAG).alias("anomalies"),
        F.count_if(F.col("anomaly_flag") == NORMAL_FLAG).alias("normals"),
    )


def top_anomalies(
    analyzed_df: DataFrame, group_cols: Sequence[str] = (), n: int = TOP_ANOMALIES
) -> DataFrame:
    """Return the top `n` anomalous rows per group by cyclist count, with their `rank` and `anomaly_label`."""
    tie_breakers = [name for name in TIE_BREAKERS if name in analyzed_df.columns]
    flagged_df = analyzed_df.filter(F.col("anomaly_flag") == ANOMALY_FLAG)
    return top_n_per_group(
        flagged_df, n, [F.desc("amount"), *tie_breakers], group_cols
    ).withColumn("anomaly_label", anomaly_label())


def summarize_clusters(analyzed_df: DataFrame) -> DataFrame:
    """Profile each cluster by its size and its mean cyclist count and weather measures, in their original units."""
    means = (
        F.avg(name).alias(name) for name in ["amount", *require_measures(analyzed_df)]
    )
    clusters = analyzed_df.dropna(subset="cluster_label").groupBy("cluster_label")
    return clusters.agg(F.count("*").alias("row_count"), *means)


def summarize_anomalies_by_date(analyzed_df: DataFrame) -> DataFrame:
    """Return the anomaly count and rate (`share`) for each date with anomalies.

    A high rate suggests weather or an event, while a low rate suggests an issue with an individual counter.
    """
    counts_df = anomaly_counts(analyzed_df, ["date"]).filter(F.col("anomalies") > 0)
    return counts_df.select(
        "date",
        "row_count",
        "anomalies",
        (F.col("anomalies") / F.col("row_count")).alias("share"),
    )
