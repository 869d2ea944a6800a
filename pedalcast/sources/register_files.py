"""Parsers for the reference data files: sites, direction names and weather grid cells.

Each parser returns the records with their `line_id`, so that a later line can override an earlier one.
"""

from pyspark.sql import DataFrame

from pedalcast.functions.file_names import file_matches
from pedalcast.schemas import DIRECTIONS, PIXELS, SITES
from pedalcast.settings import Settings
from pedalcast.sources.lines import (
    parse_by_header,
    parse_quoted_records,
    split_at_semicolons,
)


def parse_sites(lines: DataFrame) -> DataFrame:
    """Parse the headerless site file."""
    return parse_quoted_records(
        lines.filter(file_matches(Settings.of(lines.sparkSession).site_file)), SITES
    )


def parse_directions(lines: DataFrame) -> DataFrame:
    """Parse the headerless file of direction names."""
    return parse_quoted_records(
        lines.filter(file_matches(Settings.of(lines.sparkSession).direction_file)),
        DIRECTIONS,
    )


def parse_pixels(lines: DataFrame) -> DataFrame:
    """Parse grid cell centres from semicolon-delimited files, using each file's own header."""
    pixel_lines = lines.filter(
        file_matches(Settings.of(lines.sparkSession).pixel_files)
    )
    return parse_by_header(pixel_lines, PIXELS, split_at_semicolons, PIXELS.names).drop(
        "file_name"
    )
