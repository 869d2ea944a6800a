"""Source file naming conventions, and expressions that match and parse the `file_name` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalcast.periods import Period

# `*` is a placeholder for a month or a site id. Other file names are configured in the settings.
COUNT_FILE_PATTERN = "data-*.csv"
SITE_WEATHER_FILE_PATTERN = "weather_site_*.csv"


def count_file_name(month: str) -> str:
    """Return the count file name for a month given as YYYY-MM."""
    return COUNT_FILE_PATTERN.replace("*", month)


def site_weather_file_name(site_id: int) -> str:
    """Return the weather file name for a site."""
    return SITE_WEATHER_FILE_PATTERN.replace("*", str(site_id))


def file_matches(pattern: str) -> Column:
    """Match `file_name` against a pattern with at most one `*`, in a form that supports Parquet predicate pushdown."""
    name = F.col("file_name")
    prefix, wildcard, suffix = pattern.partition("*")
    return (
        name.startswith(prefix) & name.endswith(suffix) if wildcard else name == pattern
    )


def source_file_in_period(period: Period) -> Column:
    """Check whether the row came from a count file for one of the period's months, regardless of its timestamp."""
    return F.expr(
        f"file_name IN ({', '.join(repr(count_file_name(month)) for month in period.months())})"
    )


def source_month() -> Column:
    """Extract YYYY-MM from a count file name, or return null for any other name."""
    month = F.regexp_extract("file_name", r"^data-(\d{4}-(?:0[1-9]|1[0-2]))\.csv\z", 1)
    return F.nullif(month, F.lit(""))


def weather_file_site_id() -> Column:
    """Extract the trailing site id from a site weather file name, or return null if there is none."""
    digits = F.regexp_extract("file_name", r"_(\d+)\.csv\z", 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")
