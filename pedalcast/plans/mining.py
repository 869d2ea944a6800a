"""Profiling, clustering, PCA and anomaly detection on the clean daily rows, plus views over the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions.calendar import is_weekend
from pedalcast.models.analysis import Analysis
from pedalcast.notices import log
from pedalcast.operators import analyzed_views, profile
from pedalcast.operators.cleaning import (
    filter_clean_rows,
    coerce_types,
    get_numeric_columns,
)
from pedalcast.operators.sampling import stratified_sample
from pedalcast.operators.selection import (
    LOCATION_COLUMNS,
    apply_selections,
    with_selected_measure,
)
from pedalcast.periods import STUDY_WINDOW, Period
from pedalcast.plans.building import (
    current_gold,
    build_gold_for_storage,
    resolve_gold_outputs,
)
from pedalcast.schemas import ANALYZED, DAILY_KEY, MEASURES, quoted, require_measures
from pedalcast.session import materialize, empty_dataframe, run_concurrently
from pedalcast.sources.folders import store
from pedalcast.sources.inputs import open_inputs
from pedalcast.sources.outputs import Outputs

GROUP_KEY = ["selection_id"]
MAX_PLOT_POINTS_PER_GROUP = 1000
MODEL_OUTPUT_COLUMNS = ("cluster_label", "pca1", "pca2", "score", "anomaly_flag")
# Target and identifier columns, which are excluded from feature discovery.
NON_FEATURE_COLUMNS = (
    "amount",
    "date",
    "district",
    "site_id",
    "direction",
    "geometry",
    "type",
)


def descriptive_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
) -> DataFrame:
    """Write summary statistics, including exact quartiles, for cyclist counts, weather and the weekend flag."""
    clean_df = materialize(
        filter_clean_rows(current_gold(spark, data_dir, window)).select(
            "date", "amount", *MEASURES
        )
    )
    return publish_profile(Outputs(spark, output_dir), clean_df)


def approx_profile_quartiles(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Compute approximate quartiles of cyclist counts and weather measures in a single pass."""
    return profile.compute_approximate_quartiles(
        filter_clean_rows(current_gold(spark, data_dir, window)), ["amount", *MEASURES]
    )


def standard_scale(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Standardize cyclist counts and weather measures to z-scores over all clean rows."""
    analysis = analyze_current_gold(spark, data_dir, window)
    return analysis.scaling.apply(analysis.rows).select(
        *DAILY_KEY, *analysis.scaling.z_names
    )


def kmeans_clusters(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Assign each clean row to one of three k-means clusters based on traffic and weather."""
    return analyze_current_gold(spark, data_dir, window).clustered().drop(*MEASURES)


def cluster_profiles(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return the size, mean cyclist count and mean weather of each of the three clusters."""
    return analyzed_views.summarize_clusters(
        analyze_current_gold(spark, data_dir, window).clustered()
    )


def pca_projection(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Project each clean row onto the first two principal components."""
    return analyze_current_gold(spark, data_dir, window).projected().drop(*MEASURES)


def pca_explained_variance(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return the explained variance and loadings of the first two principal components."""
    analysis = analyze_current_gold(spark, data_dir, window)
    return analysis.projection.summary(spark, analysis.scaling.columns)


def isolation_anomalies(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Score each clean row with an isolation forest and flag the most anomalous 2%."""
    return analyze_current_gold(spark, data_dir, window).flagged().drop(*MEASURES)


def anomalous_days(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return the anomaly rate per date, to distinguish unusual days from faulty counters."""
    return analyzed_views.summarize_anomalies_by_date(
        analyze_current_gold(spark, data_dir, window).flagged()
    )


def build_analyzed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
) -> DataFrame:
    """Write the profile and the analyzed table (clusters, PCA scores and anomaly flags) from the stored gold table."""
    return publish_analysis(resolve_gold_outputs(spark, data_dir, output_dir, window))


def analyze_discovered_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
    exclude: Sequence[str] = NON_FEATURE_COLUMNS,
) -> DataFrame:
    """Profile and analyze the stored gold table using `amount` and every numeric column not in `exclude`."""
    outputs = resolve_gold_outputs(spark, data_dir, output_dir, window)
    gold_df = outputs.gold.read()
    feature_columns = get_numeric_columns(gold_df, ["amount", *exclude])
    log.info("Discovered the features %s", ", ".join(feature_columns))
    # The models reference columns in SQL expressions, so give the discovered columns temporary SQL-safe aliases.
    aliases = {f"feature_{index}": name for index, name in enumerate(feature_columns)}
    feature_exprs = (
        F.col(quoted(name)).cast("double").alias(alias)
        for alias, name in aliases.items()
    )
    valid_df = coerce_types(gold_df).filter(
        F.isnotnull("district") & (F.col("amount") >= 0)
    )
    features_df = valid_df.select(*DAILY_KEY, "amount", *feature_exprs).dropna(
        subset=["amount", *aliases]
    )

    def write_profile() -> DataFrame:
        extra_columns = (
            {}
            if "is_weekend" in feature_columns
            else {"is_weekend": is_weekend("date")}
        )
        stats_df = profile.describe(
            features_df.withColumns(extra_columns), ["amount", *aliases, *extra_columns]
        )
        return outputs.discovered_profile.write(
            stats_df.toDF("statistic", "amount", *feature_columns, *extra_columns)
        )

    def write_analyzed() -> DataFrame:
        analysis = Analysis(features_df, ["amount", *aliases])
        labelled_df = analysis.model(keep_scored=True).label(analysis.scored)
        return outputs.discovered_analyzed.write(
            labelled_df.select(*DAILY_KEY, "amount", *MODEL_OUTPUT_COLUMNS)
        )

    return run_concurrently(spark, [write_profile, write_analyzed])[-1]


def filter_analyzed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
) -> DataFrame:
    """Return the labelled points in the stored analyzed table that match each saved selection.

    If `output_dir` is given, it is treated as read-only. Otherwise, the columns the view needs are built first.
    """
    outputs = Outputs(spark, output_dir)
    if output_dir is None:
        outputs.analyzed.write(
            analyze_current_gold(spark, data_dir, window, *LOCATION_COLUMNS)
            .labelled()
            .drop(*MEASURES)
        )
    return load_analyzed_points(outputs, open_inputs(spark, data_dir).selections())


def cluster_summary(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return the size and mean cyclist count of each cluster per saved selection."""
    clustered_df = analyze_current_gold(
        spark, data_dir, window, *LOCATION_COLUMNS
    ).clustered()
    return analyzed_views.cluster_summary(
        apply_selections(clustered_df, open_inputs(spark, data_dir).selections()),
        GROUP_KEY,
    )


def anomaly_counts(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Count anomalous and normal rows per saved selection."""
    flagged_df = analyze_current_gold(
        spark, data_dir, window, *LOCATION_COLUMNS
    ).flagged()
    return analyzed_views.anomaly_counts(
        apply_selections(flagged_df, open_inputs(spark, data_dir).selections()),
        GROUP_KEY,
    )


def top_anomalies(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return the top 25 anomalies by cyclist count per saved selection."""
    labelled_df = analyze_current_gold(
        spark, data_dir, window, *LOCATION_COLUMNS
    ).labelled()
    return get_top_anomalies_by_selection(
        labelled_df, open_inputs(spark, data_dir).selections()
    )


def pca_scatter_sample(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return a weighted sample of the analyzed rows for plotting, stratified to keep rare groups visible."""
    labelled_df = analyze_current_gold(spark, data_dir, window).labelled()
    id_columns = [*DAILY_KEY, "amount", *MEASURES]
    strata_columns = ["cluster_label", "anomaly_flag"]
    sample_df = stratified_sample(
        labelled_df, MAX_PLOT_POINTS_PER_GROUP, strata_columns, id_columns
    )
    return sample_df.select(
        *DAILY_KEY, "amount", "pca1", "pca2", *strata_columns, "weight"
    )


def publish_profile(outputs: Outputs, clean_df: DataFrame) -> DataFrame:
    """Overwrite the profile with summary statistics for the given clean rows."""
    columns = ["amount", *require_measures(clean_df), "is_weekend"]
    return outputs.profile.write(
        profile.describe(clean_df.withColumn("is_weekend", is_weekend("date")), columns)
    )


def publish_analysis(outputs: Outputs) -> DataFrame:
    """Overwrite the profile and the analyzed table concurrently from the stored gold table."""
    clean_df = filter_clean_rows(outputs.gold.read())
    write_tasks = [
        lambda: publish_profile(outputs, clean_df),
        lambda: publish_analyzed(outputs, clean_df, gathered=True),
    ]
    return run_concurrently(outputs.spark, write_tasks)[-1]


def publish_analyzed(
    outputs: Outputs, clean_df: DataFrame, gathered: bool = False
) -> DataFrame:
    """Label the given clean rows, overwrite the analyzed table and log a summary of the model results.

    Set `gathered` if the rows are already partitioned by month, as in the stored gold table. Labelling preserves
    that partitioning, so no shuffle is needed.
    """
    analysis = Analysis(clean_df.withColumn("is_weekend", is_weekend("date")))
    analyzed_df = outputs.analyzed.write(analysis.labelled(), gathered)

    log.info(
        "The two components capture %.1f%% of the variance",
        analysis.projection.explained_pct.sum(),
    )
    labelled_df = analyzed_df.dropna(subset="cluster_label")
    groups = labelled_df.groupingSets(
        [["cluster_label"], ["anomaly_flag"]], "cluster_label", "anomaly_flag"
    )
    for cluster, flag, mean_amount, row_count in groups.agg(
        F.avg("amount"), F.count("*")
    ).collect():
        group_label = f"Cluster {cluster}" if flag is None else f"Anomaly flag {flag}"
        log.info(
            "%s has %d rows with a mean amount of %.1f",
            group_label,
            row_count,
            mean_amount,
        )
    return analyzed_df


def read_analyzed(outputs: Outputs) -> DataFrame:
    """Read the analyzed table and coerce its types, or return an empty DataFrame if it does not exist."""
    if not outputs.analyzed.exists():
        return empty_dataframe(outputs.spark, ANALYZED)
    return coerce_types(outputs.analyzed.read())


def load_analyzed_points(outputs: Outputs, selections_df: DataFrame) -> DataFrame:
    """Load the labelled points that match each selection from the stored analyzed table."""
    selected_df = analyzed_views.with_display_labels(
        apply_selections(read_analyzed(outputs), selections_df)
    )
    return selected_df.select(
        *GROUP_KEY,
        *DAILY_KEY,
        "amount",
        "pca1",
        "pca2",
        "cluster_label",
        "anomaly_label",
    )


def get_top_anomalies_by_selection(
    analyzed_df: DataFrame, selections_df: DataFrame
) -> DataFrame:
    """Return each selection's top anomalies by cyclist count, with the value of its selected weather measure."""
    selected_df = with_selected_measure(
        apply_selections(analyzed_df, selections_df, carry=["weather_measure"])
    )
    output_columns = [
        "amount",
        "name_site",
        "district",
        "council",
        "weather_value",
        "cluster_label",
        "anomaly_label",
    ]
    return analyzed_views.top_anomalies(selected_df, GROUP_KEY).select(
        *GROUP_KEY, "rank", *DAILY_KEY, *output_columns
    )


def analyze_current_gold(
    spark: SparkSession, data_dir: str, window: Period, *extra_columns: str
) -> Analysis:
    """Create an Analysis of the current gold table, keeping only the key, the features and `extra_columns`."""
    clean_df = filter_clean_rows(
        build_gold_for_storage(spark, data_dir, window)
    ).select(*DAILY_KEY, *extra_columns, "amount", *MEASURES)
    return Analysis(store(clean_df))
