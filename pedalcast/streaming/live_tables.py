"""Tables updated incrementally from streaming counts. After every micro-batch, each matches a full rebuild."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.functions.file_names import (
    SITE_WEATHER_FILE_PATTERN,
    source_file_in_period,
    file_matches,
)
from pedalcast.models.analysis import AnalysisModel
from pedalcast.operators import hourly
from pedalcast.operators.cleaning import filter_clean_rows
from pedalcast.operators.gold import filter_cyclists_with_date, make_gold_builder, total
from pedalcast.periods import STUDY_WINDOW, Period
from pedalcast.schemas import DAILY_KEY, MEASURES
from pedalcast.sources.inputs import Inputs
from pedalcast.sources.weather_files import with_site_id_from_file_name
from pedalcast.streaming.feeds import CountStream
from pedalcast.streaming.running_totals import LiveTable

DAILY_INPUT_COLUMNS = [*DAILY_KEY, "file_name", "amount"]


def build_daily_counts(counts: CountStream) -> LiveTable:
    """Build the live table of cyclist, interval and null-amount interval counts per site, direction and day."""
    interval_cols = F.lit(1).alias("intervals"), F.isnull("amount").cast("int").alias(
        "missing_intervals"
    )
    increments = filter_cyclists_with_date(counts.rows).select(
        *DAILY_INPUT_COLUMNS, *interval_cols
    )
    return LiveTable(increments, counts.unreadable, DAILY_KEY, "date")


def gold(
    counts: CountStream, inputs: Inputs, window: Period = STUDY_WINDOW
) -> LiveTable:
    """Build the live gold table from streaming counts and the static reference and weather data in `inputs`."""
    increments = filter_cyclists_with_date(
        counts.rows.filter(source_file_in_period(window))
    ).select(DAILY_INPUT_COLUMNS)
    build_gold = _make_gold_transform(
        inputs, inputs.grid_weather().filter(window.covers("day"))
    )
    return LiveTable(increments, counts.unreadable, DAILY_KEY, "date", build_gold)


def build_district_traffic(counts: CountStream, sites: DataFrame) -> LiveTable:
    """Build the live table of cyclist totals and exact active station counts per district and day."""
    site_districts = sites.filter(F.isnotnull("district")).select(
        "site_id", "district", "name_site"
    )

    def aggregate_by_district(totals: DataFrame) -> DataFrame:
        agg_exprs = total().alias("total_cyclists"), F.count_distinct(
            "name_site"
        ).alias("stations")
        return (
            totals.join(site_districts, "site_id")
            .groupBy("district", "date")
            .agg(*agg_exprs)
        )

    key_cols = ["site_id", "date"]
    increments = filter_cyclists_with_date(counts.rows).select(
        *key_cols, "file_name", "amount"
    )
    return LiveTable(
        increments, counts.unreadable, key_cols, "date", aggregate_by_district
    )


def build_hourly_weather(counts: CountStream, site_weather: DataFrame) -> LiveTable:
    """Build the live table of hourly cyclist totals and weather per site. Either stream's data may arrive first."""
    weather = with_site_id_from_file_name(
        site_weather.filter(file_matches(SITE_WEATHER_FILE_PATTERN))
    )
    increments = hourly.union_hourly_inputs(counts.rows, weather, carry=["file_name"])
    return LiveTable(
        increments,
        counts.unreadable,
        hourly.HOUR_KEY,
        "hour_ts",
        hourly.hours_from_sums,
    )


def build_anomaly_flags(
    counts: CountStream,
    inputs: Inputs,
    model: AnalysisModel,
    window: Period = STUDY_WINDOW,
) -> LiveTable:
    """Build the live table of clean daily rows after `window`, labelled by a model fitted on that window.

    A late-arriving row causes its day to be relabelled.
    """
    increments = (
        filter_cyclists_with_date(counts.rows)
        .filter(F.col("date") > window.end)
        .select(DAILY_INPUT_COLUMNS)
    )
    build_gold = _make_gold_transform(
        inputs, inputs.grid_weather().filter(F.col("day") > window.end)
    )

    def label_anomalies(totals: DataFrame) -> DataFrame:
        clean_df = filter_clean_rows(build_gold(totals))
        return model.label(clean_df.select(*DAILY_KEY, "amount", *MEASURES)).drop(
            *MEASURES
        )

    return LiveTable(increments, counts.unreadable, DAILY_KEY, "date", label_anomalies)


def _make_gold_transform(
    inputs: Inputs, weather: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    return make_gold_builder(
        inputs.directions(), inputs.sites(), inputs.pixels(), weather
    )
