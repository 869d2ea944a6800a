"""The stored tables after each update, stated in DuckDB SQL. The tests compare the jobs with it."""

from pedalcast.plans.building_sql import GOLD, daily_totals_sql
from pedalcast.plans.loading_sql import (
    SITE_RECORDS,
    SITES,
    VALID_LINES,
    WEATHER_RECORDS,
    format_each,
)

MERGED_DAILY = daily_totals_sql(
    "FROM traffic_counts",
    ", count(DISTINCT file_name) AS files, max(file_name) AS last_file",
)

CORRECTED_COUNTS = f"""
WITH winners AS (
    SELECT site_id, direction, type, start_ts, end_ts, amount, file_name FROM ({VALID_LINES})
    QUALIFY line_id = max(line_id) OVER (PARTITION BY site_id, direction, type, start_ts))
SELECT *, 'kept' AS action FROM traffic_counts ANTI JOIN winners USING (site_id, direction, type, start_ts)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN traffic_counts USING (site_id, direction, type, start_ts)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN traffic_counts USING (site_id, direction, type, start_ts)"""

UPSERTED_SITES = f"""
WITH stored AS ({SITES}), winners AS (
    SELECT * EXCLUDE (line_id) FROM ({SITE_RECORDS}) WHERE site_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY site_id))
SELECT *, 'kept' AS action FROM stored ANTI JOIN winners USING (site_id)
UNION ALL
SELECT w.*, CASE WHEN s.site_id IS NULL THEN 'inserted' WHEN w IS DISTINCT FROM s THEN 'updated' ELSE 'kept' END
FROM winners w LEFT JOIN stored s ON s.site_id = w.site_id"""

REVISED_GOLD = f"""
SELECT site_id, direction, date, amount, g.pixel_id,
       {format_each("CASE WHEN r.line_id IS NULL THEN g.{0} ELSE r.{0} END AS {0}")}, r.line_id IS NOT NULL AS revised
FROM ({GOLD}) g
LEFT JOIN (SELECT * FROM ({WEATHER_RECORDS}) QUALIFY line_id = max(line_id) OVER (PARTITION BY pixel_id, day)) r
    ON r.pixel_id = g.pixel_id AND r.day = g.date"""
