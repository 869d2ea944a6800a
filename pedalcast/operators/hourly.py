"""Hourly cyclist aggregations, using only intervals of at most one hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions.calendar import to_wall_clock_date, day_type, truncate_to_hour
from pedalcast.operators.gold import filter_cyclists, total
from pedalcast.schemas import SITE_MEASURES

HOUR_KEY = ("site_id", "hour_ts")


def filter_short_intervals(counts: DataFrame) -> DataFrame:
    """Keep cyclist rows with a non-null site and a positive duration of at most one hour."""
    return filter_cyclists(counts).filter(
        "site_id IS NOT NULL AND end_ts > start_ts AND end_ts <= start_ts + INTERVAL 60 MINUTES"
    )


def compute_hourly_profile(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Sum cyclist counts by district, day type and hour, and add each hour's `share` of the daily total."""
    daily_total = F.sum("amount").over(Window.partitionBy("district", "day_type"))
    return (
        filter_short_intervals(counts)
        .groupBy(
            "site_id",
            day_type(to_wall_clock_date("start_ts")).alias("day_type"),
            F.hour("start_ts").alias("hour"),
        )
        .agg(total().alias("amount"), F.count("amount").alias("intervals"))
        .join(
            sites.filter(F.isnotnull("district")).select("site_id", "district"),
            "site_id",
        )
        .groupBy("district", "day_type", "hour")
        .agg(total().alias("amount"), total("intervals").alias("intervals"))
        .withColumn("share", F.try_divide("amount", daily_total))
    )


def union_hourly_inputs(
    counts: DataFrame, site_weather: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Union counts, including their `carry` columns, with weather readings for aggregation by site and hour.

    Summing the union replaces two aggregations and a join with a single shuffle, and gives the same
    result regardless of which input arrives first.
    """
    count_rows = filter_short_intervals(counts).select(
        "site_id",
        truncate_to_hour("start_ts").alias("hour_ts"),
        "amount",
        F.lit(1).alias("intervals"),
        *carry,
    )
    weather_rows = site_weather.filter(F.isnotnull("time")).select(
        "site_id",
        truncate_to_hour("time").alias("hour_ts"),
        *SITE_MEASURES,
        *(
            F.isnotnull(name).cast("int").alias(f"readings_{name}")
            for name in SITE_MEASURES
        ),
    )
    return count_rows.unionByName(weather_rows, allowMissingColumns=True)


def hours_from_sums(sums: DataFrame) -> DataFrame:
    """Return cyclist totals and mean weather for hours with counts, given summed `union_hourly_inputs` output."""
    means = (
        F.try_divide(name, f"readings_{name}").alias(name) for name in SITE_MEASURES
    )
    return sums.filter(F.col("intervals") > 0).select(*HOUR_KEY, "amount", *means)
