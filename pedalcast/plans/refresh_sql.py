"""DuckDB reference query for the report of a successful full refresh. Tests compare job output against it."""

from pedalcast.plans.building_sql import CLEAN_GOLD, DAILY, GOLD, WINDOW_COUNTS
from pedalcast.plans.regression_sql import ELIGIBILITY

OUTPUT_SIZES = f"""
SELECT 'combined_counts' AS output, 'ok' AS status, count(*) AS row_count FROM ({WINDOW_COUNTS})
UNION ALL SELECT 'daily', 'ok', count(*) FROM ({DAILY})
UNION ALL SELECT 'gold', 'ok', count(*) FROM ({GOLD})
UNION ALL SELECT 'model_metrics', 'ok', 5 * count(*) FROM ({ELIGIBILITY}) WHERE eligible
UNION ALL SELECT 'profile', 'ok', 8
UNION ALL SELECT 'analyzed', 'ok', count(*) FROM ({CLEAN_GOLD})"""
