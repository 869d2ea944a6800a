"""DuckDB reference queries for the saved selections' dashboard panels, used by the tests to verify job output."""

from pedalcast.plans import network_sql
from pedalcast.plans.building_sql import DAILY_TOTALS, GOLD
from pedalcast.plans.loading_sql import format_each
from pedalcast.plans.network_sql import DAY_TYPE, KPI_AGGREGATES, WEATHER_MEANS


def _selection_predicate_sql(*columns: str) -> str:
    return format_each(
        "(coalesce(s.{0}, 'All') = 'All' OR s.{0} = g.{0})", columns, " AND "
    )


def _rollup_level_sql(level: str, *group_columns: str) -> str:
    select_exprs = (
        column if column in group_columns else f"'All' AS {column}"
        for column in ("district", "council", "name_site")
    )
    return f"""
    SELECT '{level}' AS level, {", ".join(select_exprs)}, year_month, total_cyclists, stations, days, avg_temp_max, avg_rainfall
    FROM (
        SELECT {format_each("{0}, ", group_columns, "")} strftime(date, '%Y-%m') AS year_month, {KPI_AGGREGATES}, {WEATHER_MEANS}
        FROM gold WHERE {format_each("{0} IS NOT NULL", [*group_columns, "date"], " AND ")} GROUP BY ALL)"""


SELECTED_GOLD = f"""
WITH g AS MATERIALIZED (SELECT *, {DAY_TYPE} AS day_type FROM ({GOLD}))
SELECT s.selection_id, s.weather_measure, g.* FROM g JOIN saved_selections s
    ON {_selection_predicate_sql("district", "council", "name_site", "day_type")}
   AND (s.start_date IS NULL OR s.end_date IS NULL OR g.date BETWEEN s.start_date AND s.end_date)"""

SELECTED_ROWS = f"""
SELECT selection_id, site_id, direction, date, amount, district, council, name_site, day_type FROM ({SELECTED_GOLD})"""

SELECTION_KPIS = f"SELECT selection_id, {KPI_AGGREGATES}, {WEATHER_MEANS} FROM ({SELECTED_GOLD}) GROUP BY selection_id"

SELECTION_STATIONS = f"""
SELECT * FROM ({network_sql.totals(SELECTED_GOLD, "selection_id, name_site, latitude, longitude")})
WHERE COLUMNS(*) IS NOT NULL"""

SELECTION_SCATTER = f"""
SELECT selection_id, date, weather_variable, sum(amount)::BIGINT AS amount, avg(value) AS weather_value
FROM (UNPIVOT ({SELECTED_GOLD}) ON {format_each("{0}")} INTO NAME weather_variable VALUE value)
WHERE weather_variable = CASE WHEN weather_measure IN ({format_each("'{0}'")}) THEN weather_measure ELSE 'temp_max' END
GROUP BY selection_id, date, weather_variable QUALIFY count(*) OVER (PARTITION BY selection_id) >= 2"""

FILTER_OPTIONS = f"""
WITH g AS (SELECT * FROM count_sites WHERE site_id IN (SELECT site_id FROM ({DAILY_TOTALS})))
SELECT *, (row_number() OVER (PARTITION BY selection_id, level ORDER BY value))::INTEGER AS position
FROM (
    SELECT selection_id, 'district' AS level, g.district AS value FROM g, saved_selections s
    UNION SELECT selection_id, 'council', g.council FROM g JOIN saved_selections s ON {_selection_predicate_sql("district")}
    UNION SELECT selection_id, 'station', g.name_site FROM g JOIN saved_selections s
        ON {_selection_predicate_sql("district", "council")})
WHERE value IS NOT NULL"""

ROLLUP = f"""
WITH gold AS ({GOLD})
{_rollup_level_sql("network")} UNION ALL {_rollup_level_sql("district", "district")} UNION ALL {_rollup_level_sql("council", "district", "council")}
UNION ALL {_rollup_level_sql("station", "district", "council", "name_site")}"""

SNAPSHOT = f"""
WITH picked AS MATERIALIZED ({SELECTED_GOLD})
SELECT selection_id, 'traffic_kpis' AS panel,
       unnest(['total_cyclists', 'stations', 'days', 'avg_temp_max', 'avg_rainfall']) AS item,
       unnest([total_cyclists, stations, days, avg_temp_max, avg_rainfall])::DOUBLE AS value
FROM (SELECT selection_id, {KPI_AGGREGATES}, {WEATHER_MEANS} FROM picked GROUP BY selection_id)
UNION ALL SELECT selection_id, 'daily_traffic', date::VARCHAR, sum(amount) FROM picked GROUP BY ALL
UNION ALL SELECT selection_id, 'monthly_totals', monthname(date), sum(amount) FROM picked GROUP BY ALL
UNION ALL SELECT selection_id, 'weekday_totals', dayname(date), sum(amount) FROM picked GROUP BY ALL
UNION ALL SELECT selection_id, 'day_type_average', day_type, avg(amount) FROM picked GROUP BY ALL
UNION ALL SELECT selection_id, 'top_directions', direction_name, amount
          FROM ({network_sql.top_directions("FROM picked", "selection_id,")})
UNION ALL SELECT selection_id, 'weather_correlation', weather_variable, correlation_with_cyclists
          FROM ({network_sql.correlations_sql("FROM picked", "selection_id,")})
UNION ALL SELECT selection_id, 'rain_bin_summary', rain_bin, avg_daily_cyclists
          FROM ({network_sql.rain_bins_sql("FROM picked", "selection_id,")})"""
