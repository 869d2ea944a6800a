"""DuckDB reference query that rebuilds gold after a full delivery, used by the tests to verify job output."""

from pedalcast.plans import loading_sql
from pedalcast.plans.building_sql import (
    daily_totals_sql,
    enrich_totals_sql,
    join_weather_sql,
)
from pedalcast.plans.updates_sql import CORRECTED_COUNTS


def _upsert_sql(target: str, updates: str, *key_columns: str) -> str:
    latest_updates = f"""
    SELECT * EXCLUDE (line_id) FROM ({updates}) WHERE {loading_sql.format_each("{0} IS NOT NULL", key_columns, " AND ")}
    QUALIFY line_id = max(line_id) OVER (PARTITION BY {", ".join(key_columns)})"""
    return f"SELECT * FROM ({target}) ANTI JOIN ({latest_updates}) USING ({', '.join(key_columns)}) UNION ALL BY NAME {latest_updates}"


_SITES = _upsert_sql(loading_sql.SITES, loading_sql.SITE_RECORDS, "site_id")
_DIRECTIONS = _upsert_sql(
    "FROM site_directions", loading_sql.DIRECTION_RECORDS, "site_id", "direction"
)
_PIXELS = _upsert_sql("FROM grid_pixels", loading_sql.PIXEL_RECORDS, "pixel_id")
_WEATHER = _upsert_sql(
    loading_sql.GRID_WEATHER, loading_sql.WEATHER_RECORDS, "pixel_id", "day"
)

GOLD_AFTER_DELIVERY = join_weather_sql(
    enrich_totals_sql(
        daily_totals_sql(f"FROM ({CORRECTED_COUNTS}) WHERE {loading_sql.IN_WINDOW}"),
        _DIRECTIONS,
        _SITES,
    ),
    f"FROM ({_WEATHER}) WHERE year(day) IN (2024, 2025)",
    _SITES,
    _PIXELS,
)
