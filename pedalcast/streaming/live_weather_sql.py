"""DuckDB reference query over the input tables, used by the tests to validate the grid weather stream."""

from pedalcast.plans.loading_sql import WEATHER_LINES

LATEST_GRID_WEATHER = f"""
SELECT * FROM ({WEATHER_LINES}) WHERE pixel_id IS NOT NULL AND day IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY pixel_id, day)"""
