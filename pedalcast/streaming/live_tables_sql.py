"""DuckDB reference queries for live tables with no batch equivalent. Tests compare streaming output against them."""

from pedalcast.plans.building_sql import daily_totals_sql

DAILY_COUNTS = daily_totals_sql(
    "FROM traffic_counts",
    ", count(*) AS intervals, count(*) - count(c.amount) AS missing_intervals",
)

DISTRICT_TRAFFIC = f"""
SELECT district, date, sum(amount)::BIGINT AS total_cyclists, count(DISTINCT name_site) AS stations
FROM ({DAILY_COUNTS}) JOIN count_sites USING (site_id) WHERE district IS NOT NULL GROUP BY ALL"""
