"""Calendar fields of dates and wall-clock timestamps, independent of the locale and session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def month_name(date_col: Column | str) -> Column:
    """Return the full English name of the month."""
    return F.date_format(F.trunc(date_col, "month"), "MMMM")


def day_name(date_col: Column | str) -> Column:
    """Return the full English name of the day of the week."""
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(date_col))


def is_weekend(date_col: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days."""
    return (F.weekday(date_col) >= DAY_NAMES.index("Saturday")).cast("int")


def day_type(date_col: Column | str) -> Column:
    """Return `Weekend` for Saturday and Sunday, and `Weekday` for other days."""
    return F.get(F.lit(["Weekday", "Weekend"]), is_weekend(date_col))


def to_wall_clock_date(timestamp_col: str) -> Column:
    """Return the date of a wall-clock timestamp."""
    return F.col(timestamp_col).cast("date")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a wall-clock timestamp to the hour. `date_trunc` would shift times in the daylight saving gap."""
    return to_wall_clock_date(timestamp_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp_col)
    )


def year_month(time_col: str) -> Column:
    """Format a date or wall-clock timestamp as YYYY-MM."""
    return F.substring_index(to_wall_clock_date(time_col).cast("string"), "-", 2)


def calendar_columns(date_col: str = "date") -> dict[str, Column]:
    """Return the six calendar columns that the views and models group by, as a mapping for `withColumns`."""
    return {
        "month": F.month(date_col),
        "month_name": month_name(date_col),
        "dow_num": F.weekday(date_col),
        "day_of_week": day_name(date_col),
        "is_weekend": is_weekend(date_col),
        "day_type": day_type(date_col),
    }
