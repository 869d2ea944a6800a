"""Incremental ingestion of weather files. After every micro-batch, each table matches a full load of all files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from pedalcast.functions.file_names import SITE_WEATHER_FILE_PATTERN, file_matches
from pedalcast.notices import report_findings
from pedalcast.schemas import SITE_WEATHER, schema
from pedalcast.sources.lines import (
    LINEAGE_COLUMNS,
    parse_by_header,
    read_listed_files,
    split_at_semicolons,
)
from pedalcast.sources.weather_files import (
    RAW_GRID_WEATHER_SCHEMA,
    find_files_without_site_id,
    parse_site_weather_records,
    with_site_id_from_file_name,
)
from pedalcast.streaming.widening import FileIngestSpec

CELL_DAY_KEY = ["pixel_id", "day"]
VERSIONED_GRID_WEATHER_SCHEMA = schema(
    RAW_GRID_WEATHER_SCHEMA, line_id=LongType(), file_name=StringType()
)
COMBINED_SITE_WEATHER_SCHEMA = schema(schema(site_id=LongType()), SITE_WEATHER)


def grid_weather(
    lines_df: DataFrame, version_columns: Sequence[str] = ("line_id",)
) -> FileIngestSpec:
    """Build the ingest spec that upserts grid weather by cell and day.

    The row with the highest `version_columns` is kept in full, regardless of arrival order.
    """

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        records_df = parse_by_header(
            batch_df,
            RAW_GRID_WEATHER_SCHEMA,
            split_at_semicolons,
            CELL_DAY_KEY,
            keep_others=True,
        )
        has_key = F.isnotnull("pixel_id") & F.isnotnull("day")
        report_findings(
            records_df.filter(~has_key).select(*LINEAGE_COLUMNS),
            "Left out weather lines with a bad cell or day",
        )
        return records_df.filter(has_key)

    def get_latest_records(df: DataFrame) -> DataFrame:
        # The semicolon is the delimiter, so ";age" cannot collide with a column from a file header.
        row_number = F.row_number().over(
            Window.partitionBy(CELL_DAY_KEY).orderBy(*map(F.desc, version_columns))
        )
        return df.withColumn(";age", row_number).filter(F.col(";age") == 1).drop(";age")

    return FileIngestSpec(
        lines_df, parse_batch, VERSIONED_GRID_WEATHER_SCHEMA, "day", get_latest_records
    )


def site_weather(lines_df: DataFrame) -> FileIngestSpec:
    """Build the ingest spec that unions site weather files by column name, taking the site id from each file name."""

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        report_findings(
            find_files_without_site_id(batch_df),
            "Left out weather files whose name holds no site id",
        )
        return with_site_id_from_file_name(
            parse_site_weather_records(
                read_listed_files(batch_df) if "path" in batch_df.columns else batch_df
            )
        )

    return FileIngestSpec(
        lines_df.filter(file_matches(SITE_WEATHER_FILE_PATTERN)),
        parse_batch,
        COMBINED_SITE_WEATHER_SCHEMA,
        "time",
    )
