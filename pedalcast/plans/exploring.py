"""Read-only dashboard views of the stored tables for an ad-hoc selection. Nothing is rebuilt or refitted."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions.labels import ANOMALY_FLAG
from pedalcast.notices import log
from pedalcast.operators import analyzed_views, panels
from pedalcast.operators.cleaning import coerce_types, prepare_for_views
from pedalcast.operators.lowess import fit_lowess_by_series
from pedalcast.operators.selection import (
    LOCATION_COLUMNS,
    Selection,
    build_cascading_options,
)
from pedalcast.schemas import ANALYZED, DAILY_KEY
from pedalcast.session import materialize, empty_dataframe
from pedalcast.sources.outputs import Outputs
from pedalcast.sources.stored import DatePartitionedTable

EXPLORER_RESULT_SCHEMA = (
    "panel string, level string, value string, position int, site_id bigint, direction string, date date,"
    " amount bigint, weather_value double, fitted double, pca1 double, pca2 double, cluster_label string,"
    " anomaly_label string, anomaly_rank int"
)


class Explorer:
    """Views of the tables in an output directory, filtered by a selection. A date range prunes monthly partitions.

    The gold table is required. If the analyzed table is missing, the views based on it are empty.
    """

    def __init__(self, outputs: Outputs, selection: Selection):
        self.outputs, self.selection = outputs, selection

    def gold(self) -> DataFrame:
        return self.selection.apply(
            prepare_for_views(self._months_of(self.outputs.gold))
        )

    def analyzed(self) -> DataFrame:
        if not self.outputs.analyzed.exists():
            return empty_dataframe(self.outputs.spark, ANALYZED)
        return self.selection.apply(
            coerce_types(self._months_of(self.outputs.analyzed))
        )

    def filter_options(self) -> DataFrame:
        """Return the district, council and station filter options."""
        selection_df = self.selection.as_saved(self.outputs.spark)
        return build_cascading_options(self.outputs.gold.read(), selection_df).drop(
            "selection_id"
        )

    def weather_trend(self) -> DataFrame:
        """Return daily cyclist totals against the selected weather measure, with a LOWESS trend."""
        points = panels.compute_scatter_points(
            self.selection.with_measure(self.gold()),
            "weather_value",
            ["weather_variable"],
        )
        return fit_lowess_by_series(
            points, "weather_value", "amount", ["weather_variable"]
        )

    def cluster_points(self) -> DataFrame:
        """Return the analyzed rows with their cluster and anomaly labels and the selected weather measure."""
        labelled = analyzed_views.with_display_labels(
            self.selection.with_measure(self.analyzed())
        )
        analysis_columns = [
            "pca1",
            "pca2",
            "cluster_label",
            "anomaly_flag",
            "anomaly_label",
        ]
        location_columns = [
            column for column in LOCATION_COLUMNS if column in labelled.columns
        ]
        return labelled.select(
            *DAILY_KEY, "amount", *location_columns, "weather_value", *analysis_columns
        )

    def _months_of(self, table: DatePartitionedTable) -> DataFrame:
        return (
            table.read_partitions(self.selection.period.months())
            if self.selection.period
            else table.read()
        )


def _make_daily_panel(
    panel: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: panel(panels.aggregate_by_date(df))


GOLD_PANELS = {
    "traffic_kpis": panels.kpis,
    "station_totals": panels.station_totals,
    "top_directions": panels.top_directions,
    "preview": panels.preview,
    "daily_traffic": _make_daily_panel(panels.daily_traffic),
    "monthly_totals": _make_daily_panel(panels.monthly_totals),
    "weekday_totals": _make_daily_panel(panels.weekday_totals),
    "day_type_average": _make_daily_panel(panels.day_type_average),
    "daily_weather": _make_daily_panel(panels.daily_weather),
    "weather_impact": _make_daily_panel(panels.weather_points),
    "weather_correlation": _make_daily_panel(panels.weather_correlation),
    "rain_bin_summary": _make_daily_panel(panels.rain_bin_summary),
}
PANELS: dict[str, Callable[[Explorer], DataFrame]] = {
    **{
        name: lambda explorer, panel=panel: panel(explorer.gold())
        for name, panel in GOLD_PANELS.items()
    },
    "filter_options": Explorer.filter_options,
    "weather_trend": Explorer.weather_trend,
    "cluster_points": Explorer.cluster_points,
    "cluster_summary": lambda explorer: analyzed_views.cluster_summary(
        explorer.analyzed()
    ),
    "anomaly_counts": lambda explorer: analyzed_views.anomaly_counts(
        explorer.analyzed()
    ),
    "top_anomalies": lambda explorer: analyzed_views.top_anomalies(
        explorer.cluster_points()
    ),
}


def panel_stored(
    spark: SparkSession, output_dir: str, panel: str, selection: Selection = Selection()
) -> DataFrame:
    """Compute a single panel for a selection from the stored tables."""
    return PANELS[panel](Explorer(Outputs(spark, output_dir), selection))


def explore_stored(
    spark: SparkSession, output_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the union of a selection's filter options, weather trend and cluster points, tagged by `panel`.

    The top 25 anomalies by cyclist count have an `anomaly_rank`. The size and mean of each cluster and
    the number of anomalies are logged; use `panel_stored` to get them as DataFrames.
    """
    explorer = Explorer(Outputs(spark, output_dir), selection)
    if explorer.gold().isEmpty():
        log.warning("%s picks nothing", selection)
    views = {
        "filter_options": explorer.filter_options(),
        "selection_weather_trend": explorer.weather_trend(),
    }
    if explorer.outputs.analyzed.exists():
        views["filter_analyzed"] = _with_anomaly_rank(explorer.cluster_points())
        for label, mean_amount, row_count, _ in PANELS["cluster_summary"](
            explorer
        ).collect():
            log.info(
                "Cluster %s has %d of the selected rows, with a mean amount of %s",
                label,
                row_count,
                mean_amount,
            )
        log.info(
            "%d of the selected rows are anomalies",
            PANELS["anomaly_counts"](explorer).first().anomalies,
        )
    else:
        log.warning(
            "Left out the cluster and anomaly views: %s holds no analyzed table",
            output_dir,
        )
    empty_df = empty_dataframe(spark, EXPLORER_RESULT_SCHEMA)
    tagged_views = (
        view.withColumn("panel", F.lit(name)) for name, view in views.items()
    )
    combined = reduce(
        lambda acc, view: acc.unionByName(view, allowMissingColumns=True),
        tagged_views,
        empty_df,
    )
    return combined.select(empty_df.columns)


def _with_anomaly_rank(points: DataFrame) -> DataFrame:
    """Add `anomaly_rank` to the top anomalies. Points may have duplicates, so `exceptAll` removes one copy per ranked row."""
    ranked = materialize(analyzed_views.top_anomalies(points)).withColumnRenamed(
        "rank", "anomaly_rank"
    )
    is_anomaly = F.col("anomaly_flag").eqNullSafe(ANOMALY_FLAG)
    unranked = points.filter(~is_anomaly).union(
        points.filter(is_anomaly).exceptAll(ranked.select(points.columns))
    )
    return unranked.unionByName(ranked, allowMissingColumns=True)
