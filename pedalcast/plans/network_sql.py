"""DuckDB reference queries over the input tables for the dashboard panels. Tests compare job output against them.

In the query builders, `source_sql` is a subquery and `by` is either empty or a comma-separated list of grouping
columns with a trailing comma.
"""

from pedalcast.plans.building_sql import GOLD
from pedalcast.plans.loading_sql import format_each

DAY_TYPE = "CASE WHEN isodow(date) >= 6 THEN 'Weekend' ELSE 'Weekday' END"
KPI_AGGREGATES = """
    coalesce(sum(amount), 0)::BIGINT AS total_cyclists, count(DISTINCT name_site) AS stations,
    count(DISTINCT date) AS days"""
WEATHER_MEANS = "avg(temp_max) AS avg_temp_max, avg(precip_quantity) AS avg_rainfall"
RAIN_BINS = """
    (VALUES ('0 mm', 1, '-inf'::DOUBLE, 0), ('0-1 mm', 2, 0, 1), ('1-5 mm', 3, 1, 5), ('5-10 mm', 4, 5, 10),
            ('10+ mm', 5, 10, 'inf'::DOUBLE)) classes(rain_bin, bin_order, low, high)"""


def totals(source_sql: str, select_list: str) -> str:
    return f"SELECT {select_list}, sum(amount)::BIGINT AS amount FROM ({source_sql}) GROUP BY ALL"


def top_directions(source_sql: str, by: str = "") -> str:
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY {by} 1 ORDER BY amount DESC, direction_name))::INTEGER AS rank
    FROM ({totals(source_sql, f"{by} direction_name")}) WHERE direction_name IS NOT NULL QUALIFY rank <= 10"""


def daily_means_sql(source_sql: str, by: str = "") -> str:
    return totals(source_sql, f"{by} date, {format_each('avg({0}) AS {0}')}")


def correlations_sql(source_sql: str, by: str = "") -> str:
    return f"""
    SELECT {by} weather_variable, corr(amount, value) AS correlation_with_cyclists, count(*) AS days
    FROM (UNPIVOT ({daily_means_sql(source_sql, by)}) ON {format_each("{0}")} INTO NAME weather_variable VALUE value)
    GROUP BY ALL HAVING min(amount) < max(amount) AND round(min(value), 9) < round(max(value), 9)"""


def daily_rainfall_sql(source_sql: str, by: str = "") -> str:
    return f"""
    SELECT {by} date, amount, round(precip_quantity, 9) AS rain FROM ({daily_means_sql(source_sql, by)}) WHERE rain IS NOT NULL"""


def rain_bins_sql(source_sql: str, by: str = "") -> str:
    bin_filter = "FILTER (rain > low AND rain <= high)"
    return f"""
    SELECT {by} rain_bin, bin_order, avg(amount) {bin_filter} AS avg_daily_cyclists, count(*) {bin_filter} AS days
    FROM ({daily_rainfall_sql(source_sql, by)}), {RAIN_BINS} GROUP BY ALL"""


KPIS = f"SELECT {KPI_AGGREGATES}, min(date) AS first_date, max(date) AS last_date, {WEATHER_MEANS} FROM ({GOLD})"
DAILY_TRAFFIC = totals(GOLD, "date")
STATION_TOTALS = f"SELECT * FROM ({totals(GOLD, 'name_site, latitude, longitude')}) WHERE COLUMNS(*) IS NOT NULL"
TOP_DIRECTIONS = top_directions(GOLD)
MONTHLY_TOTALS = totals(
    GOLD, "month(date)::INTEGER AS month, monthname(date) AS month_name"
)
WEEKDAY_TOTALS = totals(
    GOLD, "isodow(date)::INTEGER - 1 AS dow_num, dayname(date) AS day_of_week"
)
DAY_TYPE_AVERAGE = f"SELECT {DAY_TYPE} AS day_type, avg(amount) AS avg_amount FROM ({GOLD}) GROUP BY ALL"
RAIN_BIN_SUMMARY = rain_bins_sql(GOLD)

DAILY_WEATHER = f"""
SELECT date, amount, {format_each("{0}")} FROM ({daily_means_sql(GOLD)}) WHERE coalesce({format_each("{0}")}) IS NOT NULL"""

WEATHER_POINTS = f"""
SELECT weather_variable, date, sum(amount)::BIGINT AS amount, avg(value) AS weather_value
FROM (UNPIVOT ({GOLD}) ON {format_each("{0}")} INTO NAME weather_variable VALUE value)
GROUP BY weather_variable, date QUALIFY count(*) OVER (PARTITION BY weather_variable) >= 2"""

WEATHER_CORRELATION = f"""
SELECT *, (row_number() OVER (ORDER BY correlation_with_cyclists, weather_variable))::INTEGER AS position
FROM ({correlations_sql(GOLD)})"""

CALENDAR_FEATURES = f"""
SELECT site_id, direction, date, amount, month(date)::INTEGER AS month, monthname(date) AS month_name,
       isodow(date)::INTEGER - 1 AS dow_num, dayname(date) AS day_of_week, (isodow(date) >= 6)::INTEGER AS is_weekend,
       {DAY_TYPE} AS day_type
FROM ({GOLD})"""

PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY site_id, direction, date, direction_name NULLS LAST))::INTEGER AS position,
       site_id, direction, date, amount, direction_name, name_site, district, pixel_id
FROM ({GOLD}) QUALIFY position <= 50"""
