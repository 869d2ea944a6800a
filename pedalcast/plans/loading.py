"""Load counts and site weather, parse raw text files, and export the full history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions.file_names import (
    COUNT_FILE_PATTERN,
    count_file_name,
    site_weather_file_name,
    source_month,
)
from pedalcast.notices import require_non_empty, report_findings
from pedalcast.operators.gold import enrich_interval_counts
from pedalcast.periods import HISTORY_START, STUDY_WINDOW, Period
from pedalcast.schemas import COUNTS, DIRECTIONS, SITES, schema
from pedalcast.session import run_concurrently, ensure_parallelism
from pedalcast.sources.count_files import (
    validate_count_lines,
    build_count_manifest,
    load_months,
    filter_rejected_lines,
)
from pedalcast.sources.inputs import open_inputs
from pedalcast.sources.outputs import Outputs
from pedalcast.sources.register_files import parse_directions, parse_pixels, parse_sites
from pedalcast.sources.weather_files import (
    find_files_without_site_id,
    parse_grid_weather,
    with_site_id_from_file_name,
)


def load_counts(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Load interval counts from the count files. If given, `year` filters by file name, not by row timestamp."""
    pattern = COUNT_FILE_PATTERN if year is None else count_file_name(f"{year}-*")
    counts = open_inputs(spark, data_dir).counts(pattern)
    return require_non_empty(
        counts, f"{data_dir} has no count file named {pattern}"
    ).select(COUNTS.names)


def enrich_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all interval counts, of every traffic type, with site attributes and direction names."""
    inputs = open_inputs(spark, data_dir)
    enriched = enrich_interval_counts(
        load_counts(spark, data_dir), inputs.directions(), inputs.sites()
    )
    return enriched.select(schema(COUNTS, SITES, DIRECTIONS).names)


def load_site_weather(spark: SparkSession, data_dir: str, site_id: int) -> DataFrame:
    """Load the hourly weather file for a single site."""
    file_name = site_weather_file_name(site_id)
    weather = open_inputs(spark, data_dir).site_weather(file_name)
    return require_non_empty(
        weather, f"{data_dir} has no weather in a file named {file_name}"
    ).drop("file_name")


def load_all_site_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all site weather files by column name, extracting the site ID from each file name."""
    weather = require_non_empty(
        open_inputs(spark, data_dir).site_weather(),
        f"{data_dir} has no site weather file",
    )
    report_findings(
        find_files_without_site_id(weather),
        "Left out weather files whose name holds no site id",
    )
    return with_site_id_from_file_name(weather)


def ingest_manifest(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return the status of each month's count file: loaded, missing or unreadable."""
    return build_count_manifest(open_inputs(spark, data_dir).count_lines(), window)


def ingest_count_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
) -> DataFrame:
    """Combine the window's readable count files into one CSV table, reporting any skipped months."""
    counts = load_months(open_inputs(spark, data_dir).count_lines(), window)
    return Outputs(spark, output_dir).combined_counts_csv.write(
        counts.select(COUNTS.names)
    )


def quarantine_count_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the raw count lines and write invalid ones to the quarantine table with a rejection reason."""
    validated_lines = validate_count_lines(open_inputs(spark, data_dir).count_lines())
    return Outputs(spark, output_dir).quarantine.write(
        filter_rejected_lines(validated_lines)
    )


def read_site_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw site metadata file into typed rows."""
    return parse_sites(open_inputs(spark, data_dir).register_lines()).drop("line_id")


def read_direction_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw direction names file into typed rows."""
    return parse_directions(open_inputs(spark, data_dir).register_lines()).drop(
        "line_id"
    )


def read_pixel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw pixel files (weather grid cell centres) into typed rows."""
    return parse_pixels(open_inputs(spark, data_dir).register_lines()).drop("line_id")


def read_grid_weather_files(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Parse the raw grid weather files, union them by column name and filter to the window."""
    weather = parse_grid_weather(open_inputs(spark, data_dir).weather_lines())
    return filter_weather_to_window(weather, window).drop("line_id")


def filter_weather_to_window(weather: DataFrame, window: Period) -> DataFrame:
    """Filter grid weather to the window's dates, raising an error if no rows remain."""
    return require_non_empty(
        weather.filter(window.covers("day")), f"there is no weather for {window}"
    )


def export_full_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period | None = None,
) -> DataFrame:
    """Export all interval counts up to today as gzipped CSV, both with and without direction and site attributes."""
    inputs = open_inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    source_counts = inputs.monthly_counts(window or Period(HISTORY_START, date.today()))
    counts = ensure_parallelism(source_counts).select(
        *COUNTS.names, source_month().alias("source_month")
    )
    enriched = enrich_interval_counts(counts, inputs.directions(), inputs.sites())
    # Convert empty strings to null, since most CSV readers cannot distinguish the two.
    empty_to_null = {
        name: F.nullif(name, F.lit(""))
        for name, dtype in enriched.dtypes
        if dtype == "string"
    }
    write_tasks = [
        lambda: outputs.history_counts.write(counts),
        lambda: outputs.history_export.write(enriched.withColumns(empty_to_null)),
    ]
    return run_concurrently(spark, write_tasks)[-1]
