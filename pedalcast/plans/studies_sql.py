"""The district, site and hourly comparisons, stated in DuckDB SQL. The tests compare the jobs with it."""

from pedalcast.plans import network_sql
from pedalcast.plans.building_sql import DAILY_TOTALS, GOLD
from pedalcast.plans.loading_sql import ALL_SITE_WEATHER, format_each
from pedalcast.plans.network_sql import DAY_TYPE, RAIN_BINS
from pedalcast.schemas import SITE_MEASURES

DISTRICT_GOLD = f"SELECT * FROM ({GOLD}) WHERE district IS NOT NULL"
SHORT_INTERVALS = """
SELECT *, start_ts::DATE AS date FROM traffic_counts
WHERE type = 'FIETSERS' AND site_id IS NOT NULL AND epoch_us(end_ts) - epoch_us(start_ts) BETWEEN 1 AND 3600000000"""

DISTRICT_CORRELATION = network_sql.correlations_sql(DISTRICT_GOLD, "district,")

DISTRICT_RAIN_EFFECT = f"""
WITH means AS (
    SELECT district, {DAY_TYPE} AS day_type, rain_bin, count(*) AS days, avg(amount) AS avg_daily_cyclists
    FROM ({network_sql.daily_rainfall_sql(DISTRICT_GOLD, "district,")}) JOIN {RAIN_BINS} ON rain > low AND rain <= high
    GROUP BY ALL)
SELECT m.*, m.avg_daily_cyclists / nullif(dry.avg_daily_cyclists, 0) AS ratio_to_dry
FROM means m LEFT JOIN means dry ON dry.district = m.district AND dry.day_type = m.day_type AND dry.rain_bin = '0 mm'"""

DISTRICT_SCATTER = f"""
SELECT district, date, sum(amount)::BIGINT AS amount, avg(temp_max) AS weather_value
FROM ({DISTRICT_GOLD}) WHERE temp_max IS NOT NULL
GROUP BY district, date QUALIFY count(*) OVER (PARTITION BY district) >= 2"""

YEAR_OVER_YEAR = f"""
SELECT site_id, district, {format_each("count(DISTINCT date) FILTER (year(date) = {0}) AS days_{0}", [2024, 2025])},
       {format_each("sum(amount) FILTER (year(date) = {0}) / days_{0} AS mean_{0}", [2024, 2025])},
       CASE WHEN mean_2024 > 0 THEN mean_2025 / mean_2024 END AS ratio
FROM ({GOLD}) WHERE year(date) IN (2024, 2025) GROUP BY site_id, district"""

EXACT_ACTIVE_STATIONS = f"""
SELECT district, coalesce(month, 'All') AS period, sum(amount)::BIGINT AS amount, count(DISTINCT name_site) AS stations
FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM ({DAILY_TOTALS})) JOIN count_sites USING (site_id)
WHERE district IS NOT NULL GROUP BY GROUPING SETS ((district, month), (district))"""

HOURLY_PROFILE = f"""
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY district, day_type), 0) AS share
FROM (
    SELECT district, {DAY_TYPE} AS day_type, hour(start_ts)::INTEGER AS hour,
           coalesce(sum(c.amount), 0)::BIGINT AS amount, count(c.amount) AS intervals
    FROM ({SHORT_INTERVALS}) c JOIN count_sites USING (site_id) WHERE district IS NOT NULL GROUP BY ALL)"""

HOURS_WITH_WEATHER = f"""
SELECT * FROM (
    SELECT site_id, date_trunc('hour', start_ts) AS hour_ts, coalesce(sum(amount), 0)::BIGINT AS amount
    FROM ({SHORT_INTERVALS}) GROUP BY ALL)
LEFT JOIN (
    SELECT site_id, date_trunc('hour', time) AS hour_ts, {format_each("avg({0}) AS {0}", SITE_MEASURES)}
    FROM ({ALL_SITE_WEATHER}) GROUP BY ALL) USING (site_id, hour_ts)"""
