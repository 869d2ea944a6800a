"""Column names and types of the input tables and of the tables that the jobs store."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The daily measures of the weather grid.
MEASURES = (
    "temp_max",
    "temp_min",
    "temp_avg",
    "precip_quantity",
    "humidity_relative",
    "pressure",
    "sun_duration",
    "short_wave_from_sky",
    "evapotrans_ref",
)
# The hourly measures of a site's own weather file.
SITE_MEASURES = ("temperature", "precipitation", "wind_speed")

DAILY_KEY = ("site_id", "direction", "date")


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """The fields of `bases`, each name once, followed by the given nullable columns."""
    fields = {field.name: field for base in bases for field in base}
    return StructType(
        [*fields.values(), *(StructField(name, kind) for name, kind in columns.items())]
    )


COUNTS = schema(
    site_id=LongType(),
    direction=StringType(),
    type=StringType(),
    start_ts=TimestampNTZType(),
    end_ts=TimestampNTZType(),
    amount=LongType(),
)
COUNTS_WITH_FILE_NAME = schema(COUNTS, file_name=StringType())
SITES = schema(
    site_id=LongType(),
    site_nr=LongType(),
    longitude=DoubleType(),
    latitude=DoubleType(),
    name_site=StringType(),
    domain=StringType(),
    path_nr=StringType(),
    district=StringType(),
    council=StringType(),
    count_interval=IntegerType(),
    installation_date=DateType(),
)
DIRECTIONS = schema(
    site_id=LongType(), direction=StringType(), direction_name=StringType()
)
PIXELS = schema(
    pixel_id=LongType(), pixel_lon_center=DoubleType(), pixel_lat_center=DoubleType()
)
GRID_WEATHER = schema(
    pixel_id=LongType(), day=DateType(), **dict.fromkeys(MEASURES, DoubleType())
)
SITE_WEATHER = schema(
    time=TimestampNTZType(), **dict.fromkeys(SITE_MEASURES, DoubleType())
)
SITE_WEATHER_WITH_FILE_NAME = schema(SITE_WEATHER, file_name=StringType())
LINES = schema(line_id=LongType(), file_name=StringType(), raw_line=StringType())
SELECTIONS = schema(
    selection_id=LongType(),
    district=StringType(),
    council=StringType(),
    name_site=StringType(),
    day_type=StringType(),
    start_date=DateType(),
    end_date=DateType(),
    weather_measure=StringType(),
)

DAILY_TOTALS = schema(
    site_id=LongType(), direction=StringType(), date=DateType(), amount=LongType()
)
DAILY = schema(DAILY_TOTALS, DIRECTIONS, SITES)
GOLD = schema(DAILY, pixel_id=LongType(), **dict.fromkeys(MEASURES, DoubleType()))
ANALYZED = schema(
    GOLD,
    is_weekend=IntegerType(),
    cluster_label=IntegerType(),
    pca1=DoubleType(),
    pca2=DoubleType(),
    anomaly_flag=IntegerType(),
)
METRICS = schema(
    district=StringType(),
    model=StringType(),
    r2_score=DoubleType(),
    rmse=DoubleType(),
    mae=DoubleType(),
)


class MissingColumnsError(ValueError):
    """A table lacks columns that an operation needs."""


def quoted(name: str) -> str:
    """A column name as SQL text."""
    return f"`{name.replace('`', '``')}`"


def require_columns(table: DataFrame, names: Iterable[str]) -> None:
    """Raise `MissingColumns` unless `table` has all of `names`."""
    missing = [name for name in names if name not in table.columns]
    if missing:
        raise MissingColumnsError(f"the table lacks {', '.join(missing)}")


def get_available_measures(table: DataFrame) -> list[str]:
    """The weather measures that `table` has as columns."""
    return [name for name in MEASURES if name in table.columns]


def require_measures(table: DataFrame) -> list[str]:
    """The weather measures that `table` has as columns; it must have at least one."""
    measures = get_available_measures(table)
    if not measures:
        raise MissingColumnsError(
            f"the table has none of the weather measures {', '.join(MEASURES)}"
        )
    return measures
