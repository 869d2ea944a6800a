"""Data quality reports for the input tables and the pipeline stages."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions.calendar import to_wall_clock_date, year_month
from pedalcast.functions.file_names import source_month
from pedalcast.operators.gold import CYCLIST_TYPE, filter_cyclists, total
from pedalcast.schemas import require_measures


def audit_join_keys(
    counts: DataFrame, directions: DataFrame, sites: DataFrame, weather: DataFrame
) -> DataFrame:
    """Report duplicate and unmatched join keys, with the row count for each."""

    def count_by_key(df: DataFrame, *key: str) -> DataFrame:
        key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key)
        return (
            df.filter(key_not_null).groupBy(*key).agg(F.count("*").alias("row_count"))
        )

    def flag_distinct_keys(lookup_df: DataFrame, flag_col: str, *key: str) -> DataFrame:
        return lookup_df.select(*key).distinct().withColumn(flag_col, F.lit(True))

    # Scan the counts only once: check each key against both lookup tables and emit one row per problem.
    problems_sql = """inline(array_compact(array(
        IF(site_known IS NULL, struct('unknown_site' AS problem, site_id, string(NULL) AS direction), NULL),
        IF(direction_known IS NULL AND direction IS NOT NULL,
           struct('unknown_direction' AS problem, site_id, direction), NULL))))"""
    unmatched_keys = (
        counts.filter(F.isnotnull("site_id"))
        .groupBy("site_id", "direction")
        .count()
        .join(flag_distinct_keys(sites, "site_known", "site_id"), "site_id", "left")
        .join(
            flag_distinct_keys(directions, "direction_known", "site_id", "direction"),
            ["site_id", "direction"],
            "left",
        )
        .selectExpr(problems_sql, "count")
        .groupBy("problem", "site_id", "direction")
        .agg(F.sum("count").alias("row_count"))
    )
    duplicate_checks = {
        "repeated_direction": count_by_key(directions, "site_id", "direction"),
        "repeated_weather": count_by_key(weather, "pixel_id", "day"),
    }
    findings = unmatched_keys
    for problem, key_counts in duplicate_checks.items():
        duplicate_keys = key_counts.filter(F.col("row_count") > 1).withColumn(
            "problem", F.lit(problem)
        )
        findings = findings.unionByName(duplicate_keys, allowMissingColumns=True)
    return findings.select(
        "problem", "site_id", "direction", "pixel_id", "day", "row_count"
    )


def summarize_late_arrivals(counts: DataFrame) -> DataFrame:
    """Count rows, sites and cyclists by delivery month and event month, with the lag in months."""
    file_totals = (
        counts.filter(F.isnotnull("start_ts"))
        .groupBy(
            "file_name", F.trunc(to_wall_clock_date("start_ts"), "month").alias("month")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("site_id").alias("sites"),
            total(F.when(F.col("type") == CYCLIST_TYPE, F.col("amount"))).alias(
                "cyclists"
            ),
        )
    )
    # The explode stops the optimizer from pushing the file name pattern match down to every input row.
    with_source_month = file_totals.withColumn(
        "source_month", F.explode(F.array_compact(F.array(source_month())))
    )
    delivery_date = F.col("source_month").cast("date")
    lag = (
        12 * (F.year(delivery_date) - F.year("month"))
        + F.month(delivery_date)
        - F.month("month")
    )
    month_cols = [
        "source_month",
        year_month("month").alias("event_month"),
        lag.alias("lag_months"),
    ]
    return with_source_month.select(*month_cols, "row_count", "sites", "cyclists")


def compute_stage_totals(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` and total `amount` of each stage, numbered in input order."""
    totals = (
        df.select(
            F.lit(name).alias("stage"),
            F.lit(position).alias("position"),
            F.count("*").alias("row_count"),
            total().alias("amount"),
        )
        for position, (name, df) in enumerate(stages.items(), start=1)
    )
    return reduce(DataFrame.unionByName, totals)


def audit_weather_coverage(gold: DataFrame, sites: DataFrame) -> DataFrame:
    """Count the days with complete weather data per site, with a `status` explaining any missing coverage."""
    is_complete = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in require_measures(gold))
    )
    status = (
        F.when(F.isnull("registered"), "unknown_site")
        .when(F.isnull("pixel_id"), "no_cell")
        .when(F.col("complete_days") == 0, "no_weather")
        .when(F.col("complete_days") < F.col("days"), "partial")
        .otherwise("full")
    )
    return (
        gold.groupBy("site_id", "pixel_id", "date")
        .agg(F.bool_or(is_complete).alias("complete"))
        .groupBy("site_id", "pixel_id")
        .agg(F.count("*").alias("days"), F.count_if("complete").alias("complete_days"))
        .join(
            sites.select("site_id", F.lit(True).alias("registered")).distinct(),
            "site_id",
            "left",
        )
        .select("site_id", "pixel_id", "days", "complete_days", status.alias("status"))
    )


def find_counter_outages(counts: DataFrame) -> DataFrame:
    """Find maximal runs of days with no cyclists between each site's first and last date.

    The windows operate on daily aggregates rather than raw rows. Missing days are counted from date gaps
    instead of being generated. Inactive and missing days preceding the same active day form one run.
    """
    site_window = Window.partitionBy("site_id").orderBy("date")
    is_active = F.zeroifnull("peak") > 0
    return (
        filter_cyclists(counts)
        .filter(F.isnotnull("site_id") & F.isnotnull("start_ts"))
        .groupBy("site_id", to_wall_clock_date("start_ts").alias("date"))
        .agg(F.max("amount").alias("peak"))
        .withColumn(
            "gap", F.zeroifnull(F.datediff("date", F.lag("date").over(site_window)) - 1)
        )
        .withColumn(
            "run", F.count_if(is_active).over(site_window) - is_active.cast("int")
        )
        .filter(~is_active | (F.col("gap") > 0))
        .groupBy("site_id", "run")
        .agg(
            F.min(F.date_sub("date", "gap")).alias("first_date"),
            F.max(F.date_sub("date", is_active.cast("int"))).alias("last_date"),
            (F.sum("gap") + F.count_if(~is_active)).alias("days"),
            F.sum("gap").alias("absent_days"),
            F.count_if(F.isnull("peak")).alias("null_days"),
            F.count_if(F.col("peak") <= 0).alias("zero_days"),
        )
        .drop("run")
    )


def compare_site_and_grid_weather(
    site_weather: DataFrame, located_sites: DataFrame, grid_weather: DataFrame
) -> DataFrame:
    """Compare the daily mean temperature in each site's weather file with that of its grid cell."""
    site_temps = (
        site_weather.filter(F.isnotnull("temperature"))
        .groupBy("site_id", to_wall_clock_date("time").alias("day"))
        .agg(F.avg("temperature").alias("own"))
    )
    grid_temps = (
        grid_weather.filter(F.isnotnull("temp_avg"))
        .groupBy("pixel_id", "day")
        .agg(F.avg("temp_avg").alias("grid"))
    )
    bias = F.col("own") - F.col("grid")
    return (
        site_temps.join(located_sites.select("site_id", "pixel_id"), "site_id")
        .join(grid_temps, ["pixel_id", "day"])
        .groupBy("site_id", "pixel_id")
        .agg(
            F.count("*").alias("days"),
            F.avg(bias).alias("mean_bias"),
            F.avg(F.abs(bias)).alias("mean_abs_diff"),
        )
    )
