"""DuckDB reference queries for the daily and gold tables, used by the tests to verify job output."""

from pedalcast.plans import loading_sql
from pedalcast.plans.loading_sql import GRID_WEATHER, IN_WINDOW, SITES, format_each


def daily_totals_sql(counts: str, extra_columns: str = "") -> str:
    return f"""
    SELECT site_id, direction, start_ts::DATE AS date, coalesce(sum(c.amount), 0)::BIGINT AS amount {extra_columns}
    FROM ({counts}) c
    WHERE type = 'FIETSERS' AND site_id IS NOT NULL AND direction IS NOT NULL AND start_ts IS NOT NULL
    GROUP BY 1, 2, 3"""


def projected(query: str, longitude_col: str, latitude_col: str) -> str:
    return f"""
    SELECT *, 6378137 * radians({longitude_col}) AS x, 6378137 * ln(tan(pi() / 4 + radians({latitude_col}) / 2)) AS y
    FROM ({query}) WHERE abs({longitude_col}) <= 180 AND abs({latitude_col}) < 90"""


def nearest_cells_sql(sites: str, pixels: str) -> str:
    """Return a brute-force nearest-neighbour query that cross joins distinct site coordinates with all grid cells."""
    return f"""
    SELECT longitude, latitude, pixel_id, s.x, s.y, (s.x - p.x) * (s.x - p.x) + (s.y - p.y) * (s.y - p.y) AS squared
    FROM ({projected(f"SELECT DISTINCT longitude, latitude FROM ({sites})", "longitude", "latitude")}) s,
         ({projected(pixels, "pixel_lon_center", "pixel_lat_center")}) p
    WHERE pixel_id IS NOT NULL QUALIFY squared = min(squared) OVER (PARTITION BY longitude, latitude)"""


def enrich_totals_sql(
    totals: str, directions: str = "FROM site_directions", sites: str = SITES
) -> str:
    return f"""
    SELECT * FROM ({totals}) LEFT JOIN ({directions}) USING (site_id, direction) LEFT JOIN ({sites}) USING (site_id)"""


def join_weather_sql(
    daily: str, weather: str, sites: str = SITES, pixels: str = "FROM grid_pixels"
) -> str:
    return f"""
    SELECT d.*, n.pixel_id, {format_each("w.{0}")}
    FROM ({daily}) d
    LEFT JOIN (SELECT longitude, latitude, min(pixel_id) AS pixel_id FROM ({nearest_cells_sql(sites, pixels)}) GROUP BY ALL) n
        ON n.longitude = d.longitude AND n.latitude = d.latitude
    LEFT JOIN ({weather}) w ON w.pixel_id = n.pixel_id AND w.day = d.date"""


WINDOW_COUNTS = f"SELECT * FROM traffic_counts WHERE {IN_WINDOW}"
DAILY_TOTALS = daily_totals_sql(WINDOW_COUNTS)
DAILY_HISTORY = daily_totals_sql("FROM traffic_counts")
DAILY = enrich_totals_sql(DAILY_TOTALS)
GOLD = join_weather_sql(DAILY, f"{GRID_WEATHER} WHERE year(day) IN (2024, 2025)")
POST_WINDOW_GOLD = join_weather_sql(
    enrich_totals_sql(
        daily_totals_sql("FROM traffic_counts WHERE year(start_ts) >= 2026")
    ),
    GRID_WEATHER,
)

_RAW_DAILY_TOTALS = daily_totals_sql(loading_sql.COMBINED_COUNTS)
GOLD_FROM_RAW = join_weather_sql(
    enrich_totals_sql(
        _RAW_DAILY_TOTALS, loading_sql.PARSED_DIRECTIONS, loading_sql.PARSED_SITES
    ),
    loading_sql.PARSED_WEATHER,
    loading_sql.PARSED_SITES,
    loading_sql.PARSED_PIXELS,
)

HAS_WEATHER = format_each("{0} IS NOT NULL", separator=" AND ")
IS_CLEAN = f"district IS NOT NULL AND amount >= 0 AND {HAS_WEATHER}"
CLEAN_GOLD = f"SELECT * FROM ({GOLD}) WHERE {IS_CLEAN}"
