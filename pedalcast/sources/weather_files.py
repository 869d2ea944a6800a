"""Parsers for daily grid weather files (semicolon-delimited) and hourly site weather files (comma-delimited)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from pedalcast.functions.file_names import weather_file_site_id
from pedalcast.functions.parsing import split_quoted
from pedalcast.notices import report_findings
from pedalcast.schemas import (
    SITE_WEATHER_WITH_FILE_NAME,
    GRID_WEATHER,
    SITE_MEASURES,
    quoted,
    schema,
)
from pedalcast.sources.lines import (
    LINEAGE_COLUMNS,
    infer_numeric_columns,
    parse_by_header,
    parse_files,
    parse_whole_files,
    split_at_semicolons,
)

RAW_GRID_WEATHER_SCHEMA = schema(GRID_WEATHER, wind_speed=DoubleType())
SITE_FILE_SCHEMA = schema(
    time=StringType(), **dict.fromkeys(SITE_MEASURES, DoubleType())
)


def parse_grid_weather(lines: DataFrame) -> DataFrame:
    """Parse all grid weather files into records with their `line_id`, aligning columns by name.

    Files missing the `pixel_id` or `day` column and lines without a valid date are reported and dropped.
    """
    records = parse_by_header(
        lines,
        RAW_GRID_WEATHER_SCHEMA,
        split_at_semicolons,
        required=("pixel_id", "day"),
    )
    report_findings(
        records.filter(F.isnull("day")).select("file_name", "line_id"),
        "Left out weather lines with a bad day",
    )
    return records.filter(F.isnotnull("day")).drop("file_name")


def parse_site_weather(raw_df: DataFrame) -> DataFrame:
    """Parse site weather files into `time`, the standard measures, extra columns from any file, and `file_name`.

    `raw_df` has one row per line or one row per file. Timestamps may use any ISO 8601 format.
    An extra column is converted to double if all its values are numeric, and otherwise stays a string.
    """
    records = parse_site_weather_records(raw_df)
    return infer_numeric_columns(
        records, records.drop(*SITE_WEATHER_WITH_FILE_NAME.names).columns
    )


def parse_site_weather_records(raw_df: DataFrame) -> DataFrame:
    """Parse like `parse_site_weather`, but leave all extra columns as strings."""
    parse = (
        parse_files
        if "content" in raw_df.columns
        else partial(parse_by_header, keep_others=True)
    )
    records = _cast_time_column(
        parse(raw_df, SITE_FILE_SCHEMA, split_quoted, required=("time",))
    )
    return records.select(
        *(quoted(name) for name in records.columns if name not in LINEAGE_COLUMNS),
        "file_name"
    )


def parse_standard_site_weather(files: DataFrame) -> DataFrame:
    """Parse each file's `content` into `time`, the standard measures and `file_name`, using its own header."""
    return _cast_time_column(parse_whole_files(files, SITE_FILE_SCHEMA, split_quoted))


def with_site_id_from_file_name(site_weather: DataFrame) -> DataFrame:
    """Replace `file_name` and any `site_id` with the ID at the end of the file name. Files without one are dropped."""
    columns = [
        quoted(name)
        for name in site_weather.columns
        if name not in ("file_name", "site_id")
    ]
    return site_weather.select(
        weather_file_site_id().alias("site_id"), *columns
    ).filter(F.isnotnull("site_id"))


def find_files_without_site_id(site_weather: DataFrame) -> DataFrame:
    """Return the names of the files that `with_site_id_from_file_name` drops."""
    return (
        site_weather.select("file_name")
        .distinct()
        .filter(F.isnull(weather_file_site_id()))
    )


def _cast_time_column(records: DataFrame) -> DataFrame:
    return records.withColumn("time", F.col("time").try_cast("timestamp_ntz"))
