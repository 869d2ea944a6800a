"""The regression inputs and baselines, stated in DuckDB SQL. The tests compare the jobs with it."""

from pedalcast.plans.building_sql import CLEAN_GOLD, IS_CLEAN, POST_WINDOW_GOLD
from pedalcast.plans.loading_sql import format_each
from pedalcast.schemas import MEASURES

_NUMERIC_FEATURES = [*MEASURES, "is_weekend", "month"]
_ONE_HOT_DAYS = ["monday", "saturday", "sunday", "thursday", "tuesday", "wednesday"]


def _model_rows_sql(clean: str) -> str:
    return f"""
    SELECT district, CASE year(date) WHEN 2024 THEN 'train' WHEN 2025 THEN 'test' END AS split, site_id, direction,
           date, amount, {format_each("{0}")}, month(date)::INTEGER AS month, dayname(date) AS day_of_week,
           (isodow(date) >= 6)::INTEGER AS is_weekend
    FROM ({clean})"""


MODEL_ROWS = _model_rows_sql(CLEAN_GOLD)

ELIGIBILITY = f"""
SELECT district, count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows,
       train_rows >= 500 AND test_rows >= 500 AS eligible
FROM ({MODEL_ROWS}) GROUP BY district"""

ELIGIBLE_ROWS = f"SELECT * FROM ({MODEL_ROWS}) WHERE district IN (SELECT district FROM ({ELIGIBILITY}) WHERE eligible)"


def _design_matrix_sql(rows: str) -> str:
    return f"""
    SELECT district, split, site_id, direction, date, amount,
           {format_each("(lower(day_of_week) = '{0}' AND day_of_week IN indicated)::INTEGER AS dow_{0}", _ONE_HOT_DAYS)},
           {format_each("({0} - mean_{0}) / CASE WHEN std_{0} < 1e-9 THEN 1 ELSE std_{0} END AS z_{0}", _NUMERIC_FEATURES)}
    FROM ({rows}) JOIN (
        SELECT district, list_sort(list(DISTINCT day_of_week))[2:] AS indicated,
               {format_each("avg({0}) AS mean_{0}, stddev_pop({0}) AS std_{0}", _NUMERIC_FEATURES)}
        FROM ({ELIGIBLE_ROWS}) WHERE split = 'train' GROUP BY district) USING (district)"""


DESIGN_MATRIX = _design_matrix_sql(MODEL_ROWS)
POST_WINDOW_DESIGN_MATRIX = _design_matrix_sql(
    _model_rows_sql(f"SELECT * FROM ({POST_WINDOW_GOLD}) WHERE {IS_CLEAN}")
)

BASELINE_METRICS = f"""
WITH predicted AS (
    SELECT *, avg(amount) FILTER (split = 'train') OVER (PARTITION BY district) AS "District_Mean",
           coalesce(avg(amount) FILTER (split = 'train') OVER (PARTITION BY district, day_of_week), "District_Mean")
               AS "Weekday_Mean"
    FROM ({ELIGIBLE_ROWS}))
SELECT district, model, count(*) AS test_rows,
       CASE WHEN min(amount) = max(amount) THEN (sqrt(avg((amount - prediction) ** 2)) < 1e-6)::DOUBLE
            ELSE 1 - avg((amount - prediction) ** 2) / var_pop(amount) END AS r2_score,
       sqrt(avg((amount - prediction) ** 2)) AS rmse, avg(abs(amount - prediction)) AS mae
FROM (UNPIVOT predicted ON "District_Mean", "Weekday_Mean" INTO NAME model VALUE prediction)
WHERE split = 'test' GROUP BY district, model"""
