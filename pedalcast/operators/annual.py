"""Estimate annual average daily cyclists, scaling short-term counts by the nearest permanent counter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.functions.calendar import to_wall_clock_date
from pedalcast.functions.geo import is_projectable, projected
from pedalcast.operators.donors import find_nearest_donors
from pedalcast.operators.gold import filter_cyclists
from pedalcast.sources.folders import store

MIN_PERMANENT_DAYS = 300
# Each year is searched in spans of this many days, encoded as bitmasks with one bit per day.
SPAN_DAYS = 61
SITE_YEAR_KEY = ["site_id", "year"]


def estimate_annual_means(
    df: DataFrame, sites_df: DataFrame, permanent_days: int = MIN_PERMANENT_DAYS
) -> DataFrame:
    """Estimate `annual_mean` per site and year, with `live_days` (days with positive counts) and their `counted_mean`.

    A site with at least `permanent_days` active days is permanent for that year and uses its observed mean. For any
    other site, `control_site_id` is the nearest permanent site that shares an active day, with ties broken by lowest
    id. The estimate is the control site's mean times the ratio of their totals over the `shared_days`, or null if
    the site has no location or no control site.
    """
    daily_df = store(
        filter_cyclists(df)
        .filter("amount > 0 AND site_id IS NOT NULL AND start_ts IS NOT NULL")
        .groupBy("site_id", to_wall_clock_date("start_ts").alias("date"))
        .agg(F.sum("amount").alias("counted"))
        .withColumn("year", F.year("date"))
    )
    yearly_df = store(
        daily_df.groupBy(SITE_YEAR_KEY).agg(
            F.count("*").alias("live_days"), F.avg("counted").alias("counted_mean")
        )
    )
    is_permanent = F.col("live_days") >= permanent_days
    controls_df = _find_control_sites(
        daily_df,
        yearly_df.select(*SITE_YEAR_KEY, is_permanent.alias("permanent")),
        sites_df,
    )

    control_daily_df = daily_df.selectExpr(
        "site_id AS control_site_id", "date", "counted AS control_counted"
    )
    control_yearly_df = yearly_df.selectExpr(
        "site_id AS control_site_id", "year", "counted_mean AS control_mean"
    )
    ratios_df = (
        daily_df.join(controls_df, SITE_YEAR_KEY)
        .join(control_daily_df, ["control_site_id", "date"])
        .groupBy(*SITE_YEAR_KEY, "control_site_id")
        .agg(
            F.count("*").alias("shared_days"),
            (F.sum("counted") / F.sum("control_counted")).alias("ratio"),
        )
        .join(control_yearly_df, ["control_site_id", "year"])
    )
    annual_mean = F.when(is_permanent, F.col("counted_mean")).otherwise(
        F.col("control_mean") * F.col("ratio")
    )
    joined_df = yearly_df.join(ratios_df, SITE_YEAR_KEY, "left")
    return joined_df.select(
        *yearly_df.columns,
        "control_site_id",
        "shared_days",
        annual_mean.alias("annual_mean"),
    )


def _find_control_sites(
    daily_df: DataFrame, yearly_df: DataFrame, sites_df: DataFrame
) -> DataFrame:
    """Find the `control_site_id` for each non-permanent site and year, taking the nearest match across its spans."""
    coords = "longitude", "latitude"
    located_df = yearly_df.join(
        sites_df.filter(is_projectable(*coords)).select("site_id", *projected(*coords)),
        "site_id",
    )
    span = f"(dayofyear(date) - 1) DIV {SPAN_DAYS}"
    bit = f"shiftleft(1L, (dayofyear(date) - 1) % {SPAN_DAYS})"
    active_days_df = daily_df.join(located_df, SITE_YEAR_KEY).selectExpr(
        "*", f"{span} AS span", f"{bit} AS bit"
    )
    keys = ["year", "span", "x", "y"]
    recipients_df = (
        active_days_df.filter("NOT permanent")
        .groupBy(*keys, "site_id")
        .agg(F.bit_or("bit").alias("wanted"))
    )
    # Only the lowest id per location and day can be selected, so deduplicate co-located counters to bound the search.
    deduped_df = (
        active_days_df.filter("permanent")
        .groupBy(*keys, "bit")
        .agg(F.min("site_id").alias("donor"))
    )
    donors_df = deduped_df.groupBy(*keys, "donor").agg(F.bit_or("bit").alias("offered"))
    nearest_donor = F.min(F.struct("squared", "donor"))["donor"].alias(
        "control_site_id"
    )
    return (
        find_nearest_donors(recipients_df, donors_df, ["year", "span"])
        .groupBy(SITE_YEAR_KEY)
        .agg(nearest_donor)
    )
