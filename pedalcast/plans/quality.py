"""Data quality reports on gaps in the input data and their impact on the build."""

from pyspark.sql import DataFrame, SparkSession

from pedalcast.operators import audits
from pedalcast.operators.annual import estimate_annual_means
from pedalcast.operators.cleaning import filter_clean_rows
from pedalcast.operators.gaps import impute_daily_counts
from pedalcast.operators.gold import (
    aggregate_daily_counts,
    enrich_daily_totals,
    build_gold_rows,
    filter_cyclists,
)
from pedalcast.operators.nearest import assign_nearest_cell, find_nearest_cells
from pedalcast.operators.weather_gaps import impute_weather
from pedalcast.periods import STUDY_WINDOW, Period
from pedalcast.plans.building import current_gold, resolve_gold_outputs
from pedalcast.schemas import DAILY_TOTALS, get_available_measures
from pedalcast.session import materialize
from pedalcast.sources.inputs import open_inputs
from pedalcast.sources.weather_files import with_site_id_from_file_name


def nearest_pixel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's nearest weather cells and their distance, flagging the one used in the gold table."""
    inputs = open_inputs(spark, data_dir)
    sites_df = inputs.sites().select("site_id", "longitude", "latitude")
    return find_nearest_cells(sites_df, inputs.pixels()).drop("longitude", "latitude")


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join keys that would cause fan-out or unmatched rows when building the gold table."""
    inputs = open_inputs(spark, data_dir)
    return audits.audit_join_keys(
        inputs.counts(), inputs.directions(), inputs.sites(), inputs.grid_weather()
    )


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving rows for earlier months in each monthly file."""
    return audits.summarize_late_arrivals(open_inputs(spark, data_dir).counts())


def reconcile_stage_totals(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return the row count and total traffic at each pipeline stage, from raw counts to model input."""
    inputs = open_inputs(spark, data_dir)
    window_counts_df = inputs.monthly_counts(window)
    directions_df = inputs.directions()
    sites_df = inputs.sites()
    daily_totals_df = materialize(aggregate_daily_counts(window_counts_df))
    weather_df = inputs.grid_weather().filter(window.covers("day"))
    gold_df = build_gold_rows(
        daily_totals_df,
        directions_df,
        assign_nearest_cell(sites_df, inputs.pixels()),
        weather_df,
    )
    return audits.compute_stage_totals(
        {
            "raw": inputs.counts(),
            "in_window": window_counts_df,
            "cyclists": filter_cyclists(window_counts_df),
            "summed": daily_totals_df,
            "daily": enrich_daily_totals(daily_totals_df, directions_df, sites_df),
            "gold": gold_df,
            "clean": filter_clean_rows(gold_df),
        }
    )


def weather_coverage(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Report the number of days with complete weather data per site, and the reason for any gaps."""
    return audits.audit_weather_coverage(
        current_gold(spark, data_dir, window), open_inputs(spark, data_dir).sites()
    )


def counter_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days with no cyclists, which the daily table shows only as zeros or gaps."""
    return audits.find_counter_outages(open_inputs(spark, data_dir).counts())


def fill_counter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous daily series per site, imputing counts during outages from the working counters."""
    inputs = open_inputs(spark, data_dir)
    return impute_daily_counts(inputs.counts(), inputs.sites())


def fill_weather_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
) -> DataFrame:
    """Write a copy of the stored gold table, imputing missing weather from the nearest cell with a value that day."""
    inputs = open_inputs(spark, data_dir)
    outputs = resolve_gold_outputs(spark, data_dir, output_dir, window)
    imputed_df = impute_weather(
        outputs.gold.read(), inputs.pixels(), inputs.grid_weather(), window
    )
    output_columns = (
        *DAILY_TOTALS.names,
        "pixel_id",
        *get_available_measures(imputed_df),
        "filled_measures",
        "max_distance_m",
    )
    return outputs.repaired_gold.write(imputed_df).select(*output_columns)


def annualize_short_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual average daily cyclists per site, scaling short-term counts by the nearest permanent counter."""
    inputs = open_inputs(spark, data_dir)
    return estimate_annual_means(inputs.counts(), inputs.sites())


def site_vs_grid_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the temperature in each site's weather file with that of its nearest grid cell."""
    inputs = open_inputs(spark, data_dir)
    site_cells_df = assign_nearest_cell(inputs.sites(), inputs.pixels())
    return audits.compare_site_and_grid_weather(
        with_site_id_from_file_name(inputs.site_weather()),
        site_cells_df,
        inputs.grid_weather(),
    )
