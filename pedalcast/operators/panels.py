"""Aggregations for the dashboard's traffic, calendar and weather panels.

Every panel takes `by`, its grouping columns: none for the whole network, `selection_id` for saved
selections, or `district`. Time-based panels take the output of `aggregate_by_date`, so that several can
share one scan of the gold table. A panel raises `MissingColumnsError` if a required column is missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions.calendar import day_name, day_type, month_name, year_month
from pedalcast.functions.labels import DRY_LABEL, RAIN_BINS, rain_bin
from pedalcast.operators.gold import total
from pedalcast.operators.ranking import top_n_per_group
from pedalcast.operators.selection import ALL_OPTION, LOCATION_LEVELS, LOCATION_COLUMNS
from pedalcast.schemas import (
    DAILY_KEY,
    get_available_measures,
    require_columns,
    require_measures,
)

TOP_DIRECTIONS_LIMIT = 10
PREVIEW_ROWS = 50
# Maps each KPI column to the measure it averages.
KPI_MEAN_COLUMNS = {"avg_temp_max": "temp_max", "avg_rainfall": "precip_quantity"}


def kpis(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute total cyclists, distinct station name and day counts, the date range, and row-level weather means."""
    require_columns(rows, ["date", "amount"])

    def col_or_null(name: str, data_type: str) -> Column:
        return F.col(name) if name in rows.columns else F.lit(None).cast(data_type)

    return rows.groupBy(*by).agg(
        total().alias("total_cyclists"),
        F.count_distinct(col_or_null("name_site", "string")).alias("stations"),
        F.count_distinct("date").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *(
            F.avg(col_or_null(measure, "double")).alias(name)
            for name, measure in KPI_MEAN_COLUMNS.items()
        ),
    )


def station_totals(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum cyclists by station name and location."""
    station_key = ["name_site", "latitude", "longitude"]
    require_columns(rows, station_key)
    return (
        rows.dropna(subset=station_key)
        .groupBy(*by, *station_key)
        .agg(total().alias("amount"))
    )


def top_directions(
    rows: DataFrame, by: Sequence[str] = (), limit: int = TOP_DIRECTIONS_LIMIT
) -> DataFrame:
    """Return the direction names with the most cyclists, summed across sites and ranked from 1."""
    require_columns(rows, ["direction_name"])
    totals = (
        rows.filter(F.isnotnull("direction_name"))
        .groupBy(*by, "direction_name")
        .agg(total().alias("amount"))
    )
    return top_n_per_group(totals, limit, [F.desc("amount"), "direction_name"], by)


def preview(rows: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `limit` rows in key order, numbered by `position`."""
    order_by = [F.asc_nulls_last(name) for name in (*DAILY_KEY, "direction_name")]
    return top_n_per_group(rows, limit, order_by, name="position").select(
        "position", *rows.columns
    )


def aggregate_by_date(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per date with `row_count`, the total `amount`, and the mean of each measure.

    `amount_with_<measure>` is the total over rows where that measure is not null. Spark prunes the
    columns that the downstream panel does not use.
    """
    require_columns(rows, ["date", "amount"])
    measures = get_available_measures(rows)
    return rows.groupBy(*by, "date").agg(
        F.count("*").alias("row_count"),
        total().alias("amount"),
        *(F.avg(name).alias(name) for name in measures),
        *(
            F.expr(
                f"sum(amount) FILTER (WHERE {name} IS NOT NULL) AS amount_with_{name}"
            )
            for name in measures
        ),
    )


def daily_traffic(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return total cyclists per date."""
    return days.select(*by, "date", "amount")


def monthly_totals(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum cyclists by month of the year, across all years."""
    month_cols = [
        F.month("date").alias("month"),
        month_name("date").alias("month_name"),
    ]
    return days.groupBy(*by, *month_cols).agg(total().alias("amount"))


def weekday_totals(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum cyclists by day of the week, where Monday is 0."""
    weekday_cols = [
        F.weekday("date").alias("dow_num"),
        day_name("date").alias("day_of_week"),
    ]
    return days.groupBy(*by, *weekday_cols).agg(total().alias("amount"))


def day_type_average(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mean cyclists per gold row for weekdays and for weekends."""
    mean = F.sum("amount") / F.sum("row_count")
    return days.groupBy(*by, day_type("date").alias("day_type")).agg(
        mean.alias("avg_amount")
    )


def daily_weather(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return total cyclists and the mean of each measure for dates with at least one non-null measure."""
    measures = require_measures(days)
    return days.select(*by, "date", "amount", *measures).dropna("all", subset=measures)


def weather_points(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a scatter point per measure and date: its mean, and total cyclists over rows where it is not null."""
    measure_structs = ", ".join(
        f"struct('{name}' AS weather_variable, date, amount_with_{name} AS amount, {name} AS weather_value)"
        for name in require_measures(days)
    )
    points = days.select(*by, F.expr(f"inline(array({measure_structs}))")).filter(
        F.isnotnull("weather_value")
    )
    return _filter_multi_date_series(points, [*by, "weather_variable"])


def compute_scatter_points(
    rows: DataFrame, measure: str, by: Sequence[str]
) -> DataFrame:
    """Compute the scatter points for one column of `rows`, as `weather_points` does for all measures."""
    points = (
        rows.filter(F.isnotnull(measure))
        .groupBy(*by, "date")
        .agg(total().alias("amount"), F.avg(measure).alias("weather_value"))
    )
    return _filter_multi_date_series(points, by)


def weather_correlation(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the Pearson correlation of the daily total with each measure, ranked ascending in `position`.

    A measure is omitted if either series is constant, which includes having only one date.
    """

    def has_variance(name: str) -> Column:
        return F.round(F.min(name), 9) != F.round(F.max(name), 9)

    # Unlike `corr`, this does not raise on a constant series.
    correlation = F.try_divide(
        F.covar_pop("amount", "value"), F.stddev_pop("amount") * F.stddev_pop("value")
    )
    rank_window = Window.partitionBy(*by).orderBy(
        "correlation_with_cyclists", "weather_variable"
    )
    return (
        days.unpivot(
            [*by, "amount"], require_measures(days), "weather_variable", "value"
        )
        .filter(F.isnotnull("value"))
        .groupBy(*by, "weather_variable")
        .agg(
            F.when(has_variance("amount") & has_variance("value"), correlation).alias(
                "correlation_with_cyclists"
            ),
            F.count("*").alias("days"),
        )
        .dropna(subset=["correlation_with_cyclists"])
        .withColumn("position", F.row_number().over(rank_window))
    )


def rain_bin_summary(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mean daily cyclists and the number of days per rainfall bin, including empty bins."""
    bin_structs = []
    for bin_order, label in enumerate(RAIN_BINS, start=1):
        amount = F.when(F.col("rain_bin") == label, F.col("amount"))
        bin_structs.append(
            F.struct(
                F.lit(label).alias("rain_bin"),
                F.lit(bin_order).alias("bin_order"),
                F.avg(amount).alias("avg_daily_cyclists"),
                F.count(amount).alias("days"),
            )
        )
    summary = (
        _with_rain_bin(days)
        .groupBy(*by)
        .agg(F.array(*bin_structs).alias("classes"), F.count("*").alias("all_days"))
    )
    return summary.filter(F.col("all_days") > 0).select(*by, F.inline("classes"))


def compute_rain_effect(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mean daily cyclists per day type and rainfall bin, and the ratio to dry days of the same type."""
    dry_mean = F.max(
        F.when(F.col("rain_bin") == DRY_LABEL, F.col("avg_daily_cyclists"))
    )
    return (
        _with_rain_bin(days)
        .groupBy(*by, day_type("date").alias("day_type"), "rain_bin")
        .agg(F.count("*").alias("days"), F.avg("amount").alias("avg_daily_cyclists"))
        .withColumn(
            "ratio_to_dry",
            F.try_divide(
                "avg_daily_cyclists", dry_mean.over(Window.partitionBy(*by, "day_type"))
            ),
        )
    )


def build_drill_down_rollup(rows: DataFrame) -> DataFrame:
    """Build monthly KPIs for the network and for every district, town and station.

    The gold table is pre-aggregated by station and month, with the days of the month as a bitmask, so the four
    levels are rolled up from a small table and distinct day counts remain exact.
    """
    require_columns(rows, [*LOCATION_COLUMNS, *KPI_MEAN_COLUMNS.values()])
    station_months = rows.groupBy(
        *LOCATION_COLUMNS, F.trunc("date", "month").alias("month")
    ).agg(
        total().alias("amount"),
        F.expr("bit_or(shiftleft(1L, day(date))) AS day_mask"),
        *(F.sum(name).alias(f"sum_{name}") for name in KPI_MEAN_COLUMNS.values()),
        *(F.count(name).alias(f"count_{name}") for name in KPI_MEAN_COLUMNS.values()),
    )
    grouping_sets = [
        ["month", *LOCATION_COLUMNS[:depth]]
        for depth in range(len(LOCATION_COLUMNS) + 1)
    ]
    metrics = {
        "total_cyclists": total(),
        "stations": F.count_distinct("name_site"),
        "days": F.bit_count(F.bit_or("day_mask")).cast("bigint"),
        **{
            name: F.try_divide(F.sum(f"sum_{col}"), F.sum(f"count_{col}"))
            for name, col in KPI_MEAN_COLUMNS.items()
        },
    }
    rollup = station_months.groupingSets(grouping_sets, "month", *LOCATION_COLUMNS).agg(
        (len(LOCATION_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return rollup.filter(
        F.size(F.array_compact(F.array(*LOCATION_COLUMNS))) == F.col("depth")
    ).select(
        F.get(F.lit(["network", *LOCATION_LEVELS]), "depth").alias("level"),
        *(
            F.coalesce(column, F.lit(ALL_OPTION)).alias(column)
            for column in LOCATION_COLUMNS
        ),
        year_month("month").alias("year_month"),
        *metrics,
    )


def _filter_multi_date_series(
    points: DataFrame, series_key: Sequence[str]
) -> DataFrame:
    """Keep series with at least two dates. With one point per date, the date range bounds the window size."""
    counted = points.withColumn(
        "dates", F.count("*").over(Window.partitionBy(*series_key))
    )
    return counted.filter(F.col("dates") >= 2).drop("dates")


def _with_rain_bin(days: DataFrame) -> DataFrame:
    require_columns(days, ["precip_quantity"])
    return days.withColumn("rain_bin", rain_bin("precip_quantity")).filter(
        F.isnotnull("rain_bin")
    )
