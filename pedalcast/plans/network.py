"""Network-wide dashboard panels."""

from pyspark.sql import DataFrame, SparkSession

from pedalcast.functions.calendar import calendar_columns
from pedalcast.operators import panels
from pedalcast.operators.cleaning import prepare_for_views
from pedalcast.operators.lowess import fit_approximate_lowess, fit_lowess_by_series
from pedalcast.periods import STUDY_WINDOW, Period
from pedalcast.plans.building import current_gold, resolve_gold_outputs
from pedalcast.schemas import DAILY_KEY


def traffic_kpis(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return total cyclists, station and day counts, the date range, and mean temperature and rainfall."""
    return panels.kpis(current_gold(spark, data_dir, window))


def station_totals(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return total cyclists per station name and location for the map."""
    return panels.station_totals(current_gold(spark, data_dir, window))


def top_directions(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return the top ten direction names by cyclist count."""
    return panels.top_directions(current_gold(spark, data_dir, window))


def preview_gold(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return the first 50 rows of the gold table in key order."""
    output_columns = [
        *DAILY_KEY,
        "amount",
        "direction_name",
        "name_site",
        "district",
        "pixel_id",
    ]
    return panels.preview(current_gold(spark, data_dir, window).select(output_columns))


def calendar_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
) -> DataFrame:
    """Return counts from the stored gold table with validated types and the six calendar columns."""
    gold_df = resolve_gold_outputs(spark, data_dir, output_dir, window).gold.read()
    return prepare_for_views(gold_df).select(*DAILY_KEY, "amount", *calendar_columns())


def daily_traffic(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return total cyclists per date."""
    return panels.daily_traffic(_load_daily_summary(spark, data_dir, window))


def monthly_totals(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return total cyclists per month of the year."""
    return panels.monthly_totals(_load_daily_summary(spark, data_dir, window))


def weekday_totals(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return total cyclists per day of the week."""
    return panels.weekday_totals(_load_daily_summary(spark, data_dir, window))


def day_type_average(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return the mean cyclist count per site, direction and day, for weekdays and for weekends."""
    return panels.day_type_average(_load_daily_summary(spark, data_dir, window))


def daily_weather(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return total cyclists and the mean of each weather measure per date."""
    return panels.daily_weather(_load_daily_summary(spark, data_dir, window))


def weather_impact(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return scatter plot points of daily cyclist counts against each weather measure."""
    return panels.weather_points(_load_daily_summary(spark, data_dir, window))


def weather_correlation(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Compute the correlation between daily cyclist counts and each weather measure."""
    return panels.weather_correlation(_load_daily_summary(spark, data_dir, window))


def rain_bin_summary(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return the mean daily cyclist count per rainfall bin."""
    return panels.rain_bin_summary(_load_daily_summary(spark, data_dir, window))


def lowess_trend(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return each weather measure's scatter plot points with their robust LOWESS trend."""
    return fit_lowess_by_series(
        weather_impact(spark, data_dir, window),
        "weather_value",
        "amount",
        by=["weather_variable"],
    )


def approx_row_trend(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Fit an approximate robust LOWESS trend of cyclist counts on maximum temperature over all site-day rows."""
    return fit_approximate_lowess(
        current_gold(spark, data_dir, window), "temp_max", "amount"
    )


def _load_daily_summary(
    spark: SparkSession, data_dir: str, window: Period
) -> DataFrame:
    return panels.aggregate_by_date(current_gold(spark, data_dir, window))
