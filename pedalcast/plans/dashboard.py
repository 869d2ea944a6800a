"""Compute dashboard panels for the saved selections and write the dashboard tables."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalcast.functions.calendar import day_type
from pedalcast.notices import log, report_findings
from pedalcast.operators import panels
from pedalcast.operators.cleaning import prepare_for_views
from pedalcast.operators.gold import filter_cyclists_with_date, total
from pedalcast.operators.lowess import fit_lowess_by_series
from pedalcast.operators.selection import (
    FILTER_COLUMNS,
    LOCATION_COLUMNS,
    apply_selections,
    build_cascading_options,
    selected_measure,
    with_selected_measure,
)
from pedalcast.periods import STUDY_WINDOW, Period
from pedalcast.plans.building import current_gold, resolve_gold_outputs
from pedalcast.schemas import DAILY_KEY, MissingColumnsError
from pedalcast.session import materialize, run_concurrently
from pedalcast.sources.inputs import open_inputs
from pedalcast.sources.outputs import Outputs
from pedalcast.sources.stored import VersionedTable

GROUP_KEY = ["selection_id"]
KPI_COLUMNS = ["total_cyclists", "stations", "days", *panels.KPI_MEAN_COLUMNS]
SCATTER_COLUMNS = [*GROUP_KEY, "date", "weather_variable", "amount", "weather_value"]


def filter_gold(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return the gold rows that match each saved selection."""
    selected_gold = _load_selected_gold(spark, data_dir, window)
    return selected_gold.select(
        *GROUP_KEY,
        *DAILY_KEY,
        "amount",
        *LOCATION_COLUMNS,
        day_type("date").alias("day_type"),
    )


def filter_options(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return the district, council and station filter options for each saved selection."""
    inputs = open_inputs(spark, data_dir)
    active_site_ids = (
        filter_cyclists_with_date(inputs.monthly_counts(window))
        .select("site_id")
        .distinct()
    )
    return build_cascading_options(
        inputs.sites().join(active_site_ids, "site_id"), inputs.selections()
    )


def selection_kpis(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Compute the KPIs for each saved selection."""
    return panels.kpis(_load_selected_gold(spark, data_dir, window), GROUP_KEY).select(
        *GROUP_KEY, *KPI_COLUMNS
    )


def selection_station_totals(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Compute the station map totals for each saved selection."""
    return panels.station_totals(
        _load_selected_gold(spark, data_dir, window), GROUP_KEY
    )


def selection_weather_trend(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Compute the scatter points and LOWESS trend for each saved selection's weather measure."""
    selected_gold = with_selected_measure(_load_selected_gold(spark, data_dir, window))
    points = panels.compute_scatter_points(
        selected_gold, "weather_value", [*GROUP_KEY, "weather_variable"]
    ).select(SCATTER_COLUMNS)
    return fit_lowess_by_series(points, "weather_value", "amount", GROUP_KEY)


def dashboard_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
) -> DataFrame:
    """Write the monthly KPIs for each drill-down level."""
    monthly_kpis = panels.build_drill_down_rollup(current_gold(spark, data_dir, window))
    return Outputs(spark, output_dir).dashboard_rollup.write(monthly_kpis)


def dashboard_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
) -> DataFrame:
    """Write the panels, station map and scatter points for each saved selection from the stored gold table."""
    outputs = resolve_gold_outputs(spark, data_dir, output_dir, window)
    return publish_snapshot(outputs, open_inputs(spark, data_dir).selections())


def publish_snapshot(outputs: Outputs, selections: DataFrame) -> DataFrame:
    """Write and return each selection's panels as (`panel`, `item`, `value`) rows, built from the stored gold table.

    The station map and scatter points are written to separate tables. Any output that needs columns missing from gold
    is logged and skipped. Selections with identical filters are deduplicated and computed once.
    """
    gold = prepare_for_views(outputs.gold.read())
    canonical_id = F.min("selection_id").over(Window.partitionBy(*FILTER_COLUMNS))
    selection_lookup = materialize(
        selections.withColumns(
            {"saved_id": F.col("selection_id"), "selection_id": canonical_id}
        )
    )
    selected_gold = apply_selections(
        gold, selection_lookup.filter(F.col("saved_id") == F.col("selection_id"))
    )
    station_columns = [
        name
        for name in ("name_site", "latitude", "longitude", "direction_name")
        if name in gold.columns
    ]
    aggregates = [
        panels.kpis(selected_gold, GROUP_KEY),
        panels.aggregate_by_date(selected_gold, GROUP_KEY),
        selected_gold.groupBy(*GROUP_KEY, *station_columns).agg(
            total().alias("amount")
        ),
    ]
    kpis, daily_summary, location_totals = run_concurrently(
        outputs.spark, [partial(materialize, df) for df in aggregates]
    )

    def write_for_all_selections(
        table: VersionedTable, df: DataFrame, condition: Column = F.lit(True)
    ) -> DataFrame:
        expanded = df.join(
            selection_lookup.select(*GROUP_KEY, "saved_id", "weather_measure"),
            GROUP_KEY,
        ).filter(condition)
        return table.write(
            expanded.withColumn("selection_id", F.col("saved_id")).select(df.columns)
        )

    write_tasks = {
        "station map": lambda: write_for_all_selections(
            outputs.dashboard_stations,
            panels.station_totals(location_totals, GROUP_KEY),
        ),
        "weather scatter": lambda: write_for_all_selections(
            outputs.dashboard_scatter,
            panels.weather_points(daily_summary, GROUP_KEY).select(SCATTER_COLUMNS),
            condition=F.col("weather_variable") == selected_measure(gold),
        ),
        "panels": lambda: write_for_all_selections(
            outputs.dashboard_panels,
            _build_panel_items(kpis, daily_summary, location_totals),
        ),
    }
    panel_items = run_concurrently(
        outputs.spark,
        [
            partial(_build_optional_panel, name, task)
            for name, task in write_tasks.items()
        ],
    )[-1]
    report_findings(
        selections.select(GROUP_KEY).subtract(panel_items.select(GROUP_KEY)),
        "Selections that pick nothing",
    )
    return panel_items


def _build_panel_items(
    kpis: DataFrame, daily_summary: DataFrame, location_totals: DataFrame
) -> DataFrame:
    # Panel name -> (DataFrame builder, source column for `item`, source column for `value`).
    panel_specs = {
        "traffic_kpis": (
            lambda: kpis.unpivot(GROUP_KEY, KPI_COLUMNS, "name", "figure"),
            "name",
            "figure",
        ),
        "daily_traffic": (
            lambda: panels.daily_traffic(daily_summary, GROUP_KEY),
            "date",
            "amount",
        ),
        "top_directions": (
            lambda: panels.top_directions(location_totals, GROUP_KEY),
            "direction_name",
            "amount",
        ),
        "monthly_totals": (
            lambda: panels.monthly_totals(daily_summary, GROUP_KEY),
            "month_name",
            "amount",
        ),
        "weekday_totals": (
            lambda: panels.weekday_totals(daily_summary, GROUP_KEY),
            "day_of_week",
            "amount",
        ),
        "day_type_average": (
            lambda: panels.day_type_average(daily_summary, GROUP_KEY),
            "day_type",
            "avg_amount",
        ),
        "weather_correlation": (
            lambda: panels.weather_correlation(daily_summary, GROUP_KEY),
            "weather_variable",
            "correlation_with_cyclists",
        ),
        "rain_bin_summary": (
            lambda: panels.rain_bin_summary(daily_summary, GROUP_KEY),
            "rain_bin",
            "avg_daily_cyclists",
        ),
    }
    panel_dfs = [
        df.selectExpr(
            *GROUP_KEY,
            f"'{panel}' AS panel",
            f"string({item_col}) AS item",
            f"double({value_col}) AS value",
        )
        for panel, (build, item_col, value_col) in panel_specs.items()
        if (df := _build_optional_panel(panel, build)) is not None
    ]
    return reduce(DataFrame.unionByName, panel_dfs).hint("rebalance")


def _build_optional_panel(
    name: str, build: Callable[[], DataFrame]
) -> DataFrame | None:
    try:
        return build()
    except MissingColumnsError as error:
        log.warning("Left out %s: %s", name, error)
        return None


def _load_selected_gold(
    spark: SparkSession, data_dir: str, window: Period
) -> DataFrame:
    selections = open_inputs(spark, data_dir).selections()
    return apply_selections(
        current_gold(spark, data_dir, window), selections, carry=["weather_measure"]
    )
