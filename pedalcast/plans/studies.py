"""Comparisons between districts, sites and hours of the day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators import hourly, panels, trends
from pedalcast.operators.gold import sum_by_key
from pedalcast.operators.lowess import fit_lowess_by_series
from pedalcast.periods import STUDY_WINDOW, Period
from pedalcast.plans.building import current_gold
from pedalcast.sources.inputs import open_inputs
from pedalcast.sources.weather_files import with_site_id_from_file_name

GROUP_KEY = ["district"]


def district_weather_correlation(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Compute the correlation between daily cyclist counts and each weather measure per district."""
    daily_df = panels.aggregate_by_date(
        _load_district_gold(spark, data_dir, window), GROUP_KEY
    )
    return panels.weather_correlation(daily_df, GROUP_KEY).drop("position")


def district_rain_effect(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Compare mean daily cyclist counts in each rainfall bin with dry days, per district and day type."""
    return panels.compute_rain_effect(
        panels.aggregate_by_date(
            _load_district_gold(spark, data_dir, window), GROUP_KEY
        ),
        GROUP_KEY,
    )


def district_lowess_trend(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Fit a robust LOWESS trend of daily cyclist counts against maximum temperature per district."""
    points_df = panels.compute_scatter_points(
        _load_district_gold(spark, data_dir, window), "temp_max", GROUP_KEY
    )
    return fit_lowess_by_series(points_df, "weather_value", "amount", GROUP_KEY)


def site_year_over_year(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Compare each site's mean daily cyclist count across the window's last two years to show growth and drift."""
    return trends.compute_year_over_year(
        current_gold(spark, data_dir, window), window.end.year - 1, window.end.year
    )


def approx_active_stations(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Estimate the number of active stations per district, by month and across all months."""
    inputs = open_inputs(spark, data_dir)
    return trends.estimate_active_stations(
        inputs.monthly_counts(window), inputs.sites()
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's hourly traffic profile for weekdays and weekends over the full history."""
    inputs = open_inputs(spark, data_dir)
    return hourly.compute_hourly_profile(inputs.counts(), inputs.sites())


def hourly_counts_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each site's hourly cyclist counts with readings from that site's weather file."""
    inputs = open_inputs(spark, data_dir)
    combined_df = hourly.union_hourly_inputs(
        inputs.counts(), with_site_id_from_file_name(inputs.site_weather())
    )
    return hourly.hours_from_sums(sum_by_key(combined_df, hourly.HOUR_KEY))


def _load_district_gold(
    spark: SparkSession, data_dir: str, window: Period
) -> DataFrame:
    return current_gold(spark, data_dir, window).filter(F.isnotnull("district"))
