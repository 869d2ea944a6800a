"""DuckDB reference queries for the profile and the standardized rows. Tests compare job output against them."""

from pedalcast.plans.building_sql import CLEAN_GOLD
from pedalcast.plans.loading_sql import format_each
from pedalcast.schemas import MEASURES

_FEATURES = ["amount", *MEASURES]
_STATISTICS = {
    "count": "count({0})",
    "mean": "avg({0})",
    "std": "stddev_samp({0})",
    "min": "min({0})",
    "25%": "quantile_cont({0}, 0.25)",
    "50%": "quantile_cont({0}, 0.5)",
    "75%": "quantile_cont({0}, 0.75)",
    "max": "max({0})",
}

PROFILE = (
    f"WITH clean AS (SELECT *, (isodow(date) >= 6)::INTEGER AS is_weekend FROM ({CLEAN_GOLD})) "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS statistic, {format_each(template + '::DOUBLE AS {0}', [*_FEATURES, 'is_weekend'])} FROM clean"
        for name, template in _STATISTICS.items()
    )
)

STANDARDIZED = f"""
SELECT site_id, direction, date,
       {format_each("({0} - avg({0}) OVER ()) / coalesce(nullif(stddev_pop({0}) OVER (), 0), 1) AS z_{0}", _FEATURES)}
FROM ({CLEAN_GOLD})"""
