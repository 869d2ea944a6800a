"""DuckDB reference queries over the input tables for the data quality reports. Tests compare job output against them."""

from pedalcast.plans.building_sql import (
    CLEAN_GOLD,
    DAILY,
    DAILY_TOTALS,
    GOLD,
    HAS_WEATHER,
    WINDOW_COUNTS,
    nearest_cells_sql,
    projected,
)
from pedalcast.plans.loading_sql import (
    ALL_SITE_WEATHER,
    GRID_WEATHER,
    IS_MONTHLY_FILE,
    SITES,
    format_each,
)

NEAREST_CELLS = f"""
SELECT site_id, pixel_id, x, y, sqrt(squared) AS distance_m,
       pixel_id = min(pixel_id) OVER (PARTITION BY site_id) AS chosen
FROM count_sites JOIN ({nearest_cells_sql(SITES, "FROM grid_pixels")}) USING (longitude, latitude)"""

JOIN_KEY_PROBLEMS = """
SELECT 'repeated_direction' AS problem, site_id, direction, NULL::BIGINT AS pixel_id, NULL::DATE AS day,
       count(*) AS row_count
FROM site_directions WHERE site_id IS NOT NULL AND direction IS NOT NULL GROUP BY site_id, direction HAVING count(*) > 1
UNION ALL SELECT 'repeated_weather', NULL, NULL, pixel_id, day, count(*)
FROM grid_weather WHERE pixel_id IS NOT NULL AND day IS NOT NULL GROUP BY pixel_id, day HAVING count(*) > 1
UNION ALL SELECT 'unknown_site', site_id, NULL, NULL, NULL, count(*)
FROM traffic_counts ANTI JOIN count_sites USING (site_id) WHERE site_id IS NOT NULL GROUP BY site_id
UNION ALL SELECT 'unknown_direction', site_id, direction, NULL, NULL, count(*)
FROM traffic_counts ANTI JOIN site_directions USING (site_id, direction)
WHERE site_id IS NOT NULL AND direction IS NOT NULL GROUP BY site_id, direction"""

LATE_ARRIVALS = f"""
SELECT source_month, event_month,
       date_diff('month', (event_month || '-01')::DATE, (source_month || '-01')::DATE)::INTEGER AS lag_months,
       count(*) AS row_count, count(DISTINCT site_id) AS sites,
       coalesce(sum(amount) FILTER (type = 'FIETSERS'), 0)::BIGINT AS cyclists
FROM (
    SELECT *, file_name[6:12] AS source_month, strftime(start_ts, '%Y-%m') AS event_month
    FROM traffic_counts WHERE start_ts IS NOT NULL AND {IS_MONTHLY_FILE})
GROUP BY source_month, event_month"""

_STAGES = {
    "raw": "FROM traffic_counts",
    "in_window": WINDOW_COUNTS,
    "cyclists": f"{WINDOW_COUNTS} AND type = 'FIETSERS'",
    "summed": DAILY_TOTALS,
    "daily": DAILY,
    "gold": GOLD,
    "clean": CLEAN_GOLD,
}
STAGE_TOTALS = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, {position} AS position, count(*) AS row_count,
               coalesce(sum(amount), 0)::BIGINT AS amount FROM ({source_sql})"""
    for position, (stage, source_sql) in enumerate(_STAGES.items(), start=1)
)

WEATHER_COVERAGE = f"""
SELECT *, CASE WHEN site_id NOT IN (SELECT site_id FROM count_sites) THEN 'unknown_site'
               WHEN pixel_id IS NULL THEN 'no_cell' WHEN complete_days = 0 THEN 'no_weather'
               WHEN complete_days < days THEN 'partial' ELSE 'full' END AS status
FROM (
    SELECT site_id, pixel_id, count(DISTINCT date) AS days, count(DISTINCT date) FILTER ({HAS_WEATHER}) AS complete_days
    FROM ({GOLD}) GROUP BY ALL)"""

OUTAGES = """
WITH seen AS (
    SELECT site_id, start_ts::DATE AS date, count(*) AS intervals, count(amount) AS amounts, bool_or(amount > 0) AS live
    FROM traffic_counts WHERE type = 'FIETSERS' AND site_id IS NOT NULL AND start_ts IS NOT NULL GROUP BY ALL),
span AS (
    SELECT site_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM seen GROUP BY site_id),
dead AS (
    SELECT *, date - (row_number() OVER (PARTITION BY site_id ORDER BY date))::INTEGER AS run
    FROM span LEFT JOIN seen USING (site_id, date) WHERE live IS NOT TRUE)
SELECT site_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       count(*) FILTER (intervals IS NULL) AS absent_days, count(*) FILTER (amounts = 0) AS null_days,
       count(*) FILTER (amounts > 0) AS zero_days
FROM dead GROUP BY site_id, run"""

IMPUTED_DAILY_COUNTS = """
WITH seen AS (
    SELECT site_id, start_ts::DATE AS date, sum(amount) FILTER (amount > 0)::BIGINT AS live
    FROM traffic_counts WHERE type = 'FIETSERS' AND site_id IS NOT NULL AND start_ts IS NOT NULL GROUP BY ALL),
span AS (
    SELECT site_id, avg(live) AS level, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM seen GROUP BY site_id),
estimated AS (
    SELECT *, level * sum(live) OVER everywhere / sum(level) FILTER (live > 0) OVER everywhere AS by_network,
           CASE WHEN district IS NOT NULL THEN level * sum(live) OVER nearby / sum(level) FILTER (live > 0) OVER nearby
           END AS by_district
    FROM span LEFT JOIN seen USING (site_id, date) LEFT JOIN count_sites USING (site_id)
    WINDOW everywhere AS (PARTITION BY date), nearby AS (PARTITION BY date, district))
SELECT site_id, date, coalesce(live, 0) AS counted, coalesce(live, by_district, by_network) AS amount,
       CASE WHEN live > 0 THEN 'measured' WHEN by_district IS NOT NULL THEN 'district'
            WHEN by_network IS NOT NULL THEN 'network' ELSE 'none' END AS source
FROM estimated"""

SITE_GRID_COMPARISON = f"""
SELECT site_id, pixel_id, count(*) AS days, avg(own - grid) AS mean_bias, avg(abs(own - grid)) AS mean_abs_diff
FROM (SELECT site_id, time::DATE AS day, avg(temperature) AS own FROM ({ALL_SITE_WEATHER}) GROUP BY ALL)
JOIN (SELECT site_id, pixel_id FROM ({NEAREST_CELLS}) WHERE chosen) USING (site_id)
JOIN (SELECT pixel_id, day, avg(temp_avg) AS grid FROM ({GRID_WEATHER}) GROUP BY ALL) USING (pixel_id, day)
WHERE own IS NOT NULL AND grid IS NOT NULL GROUP BY ALL"""

_SQUARED_DISTANCE = "(s.x - p.x) * (s.x - p.x) + (s.y - p.y) * (s.y - p.y)"

IMPUTED_WEATHER = f"""
WITH gold AS MATERIALIZED ({GOLD}),
gaps AS MATERIALIZED (
    SELECT DISTINCT site_id, date, x, y FROM ({projected("FROM gold", "longitude", "latitude")})
    WHERE pixel_id IS NOT NULL AND year(date) IN (2024, 2025) AND NOT ({HAS_WEATHER})),
donors AS MATERIALIZED (
    SELECT pixel_id, day AS date, x, y, {format_each("avg({0}) AS {0}")} FROM ({GRID_WEATHER})
    JOIN ({projected("FROM grid_pixels", "pixel_lon_center", "pixel_lat_center")}) USING (pixel_id) GROUP BY ALL),
fills AS (
    SELECT site_id, date,
           {format_each("first([{0}, sqrt(squared)] ORDER BY squared, pixel_id) FILTER ({0} IS NOT NULL) AS {0}")}
    FROM (SELECT site_id, p.*, {_SQUARED_DISTANCE} AS squared FROM gaps s JOIN donors p USING (date)) GROUP BY site_id, date)
SELECT * EXCLUDE (distances), list_count(distances)::INTEGER AS filled_measures, list_max(distances) AS max_distance_m
FROM (
    SELECT site_id, direction, date, amount, pixel_id, {format_each("coalesce(g.{0}, f.{0}[1]) AS {0}")},
           [{format_each("IF(g.{0} IS NULL, f.{0}[2], NULL)")}] AS distances
    FROM gold g LEFT JOIN fills f USING (site_id, date))"""

ANNUAL_MEANS = f"""
WITH days AS MATERIALIZED (
    SELECT site_id, year(start_ts)::INTEGER AS year, start_ts::DATE AS date, sum(amount) AS counted FROM traffic_counts
    WHERE type = 'FIETSERS' AND amount > 0 AND site_id IS NOT NULL AND start_ts IS NOT NULL GROUP BY ALL),
years AS (SELECT site_id, year, count(*) AS live_days, avg(counted) AS counted_mean FROM days GROUP BY ALL),
located AS MATERIALIZED (
    SELECT days.*, live_days, counted_mean, x, y
    FROM days JOIN years USING (site_id, year) JOIN ({projected(SITES, "longitude", "latitude")}) USING (site_id)),
controls AS (
    SELECT s.site_id, s.year, p.site_id AS control_site_id, count(*) AS shared_days,
           min(p.counted_mean) * sum(s.counted) / sum(p.counted) AS scaled
    FROM located s JOIN located p USING (date) WHERE s.live_days < 300 AND p.live_days >= 300 GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY s.site_id, s.year ORDER BY min({_SQUARED_DISTANCE}), p.site_id) = 1)
SELECT * EXCLUDE (scaled), IF(live_days >= 300, counted_mean, scaled) AS annual_mean
FROM years LEFT JOIN controls USING (site_id, year)"""
