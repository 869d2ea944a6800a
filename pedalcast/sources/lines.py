"""Read text files as DataFrames of lines and parse them into records, by position or by header.

A lines DataFrame has `line_id` (unique, and increasing within a file), `file_name` and `raw_line`.
Working on lines lets one scan read any number of files with different headers, and keeps malformed lines
available for reporting. Large numbers of small files are instead read as one row per file, so that each row
includes its own header.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pedalcast.functions.parsing import (
    NUMBER_PATTERN,
    prevent_inlining,
    parse_value,
    split_quoted,
)
from pedalcast.notices import report_findings
from pedalcast.operators.joins import broadcast_if_small
from pedalcast.schemas import quoted
from pedalcast.session import materialize, get_task_count
from pedalcast.sources.folders import store

LINEAGE_COLUMNS = ("line_id", "file_name")
MAX_COLUMNS = 10_000
WHOLE_FILE_BYTES = 8 * 2**20
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_lines(spark: SparkSession, folder: str | list[str], pattern: str) -> DataFrame:
    """Read the lines of all files matching `pattern`, searching `folder` recursively.

    Here `line_id` is a sortable struct, because numbering lines across the splits of a large file would
    take another pass; its values depend on how the scan is split. `file_path` distinguishes files with the
    same name in different subfolders.
    """
    text_df = spark.read.text(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
    row_order = F.monotonically_increasing_id().alias("order")
    return text_df.select(
        F.struct("_metadata.file_path", "_metadata.file_block_start", row_order).alias(
            "line_id"
        ),
        "_metadata.file_name",
        F.col("value").alias("raw_line"),
        "_metadata.file_path",
    )


def read_files(reader: DataFrameReader, path: str | list[str]) -> DataFrame:
    """Read one row per file with `file_name`, `file_path` and either `content` or, for large files, `large_path`."""
    files = reader.format("binaryFile").schema(BINARY_FILE_SCHEMA).load(path)
    file_cols = ["_metadata.file_name", "_metadata.file_path"]
    is_small = F.col("_metadata.file_size") <= WHOLE_FILE_BYTES
    small_df = files.filter(is_small).selectExpr(
        *file_cols, "string(content) AS content"
    )
    large_df = files.filter(~is_small).selectExpr(*file_cols, "path AS large_path")
    # Coalesce because Spark estimates the cost of opening a file in megabytes and would start a task every few files.
    return small_df.coalesce(
        get_task_count(files.sparkSession, per_core=4)
    ).unionByName(large_df, allowMissingColumns=True)


def read_listed_files(paths_df: DataFrame) -> DataFrame:
    """Read the files listed in the `path` column using `read_files`."""
    return read_files(
        paths_df.sparkSession.read, _collect_escaped_paths(paths_df.select("path"))
    )


def non_empty(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("raw_line") != "")


def parse_fields_by_position(schema: StructType) -> list[Column]:
    """Parse the `fields` array column by position into the typed columns of `schema`."""
    return [
        parse_value(F.get("fields", i), field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]


def parse_quoted_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse headerless, quoted CSV lines into typed records with their `line_id`.

    Short lines are padded with nulls. Lines with too many fields are reported and dropped.
    """
    split_df = non_empty(lines).withColumn(
        "fields", prevent_inlining(split_quoted("raw_line"))
    )
    fits_schema = F.size("fields") <= len(schema)
    report_findings(
        split_df.filter(~fits_schema).select("file_name", "line_id"),
        "Left out lines with too many fields",
    )
    return split_df.filter(fits_schema).select(
        "line_id", *parse_fields_by_position(schema)
    )


def split_at_semicolons(line: Column | str) -> Column:
    return F.split(line, ";")


def parse_by_header(
    lines: DataFrame,
    schema: StructType,
    split: Callable[[Column | str], Column],
    required: Sequence[str],
    keep_others: bool = False,
) -> DataFrame:
    """Parse lines into typed records with `line_id` and `file_name`, using each file's own header.

    Columns are matched by name, ignoring case and order; columns missing from a file are null in its rows. With
    `keep_others`, extra columns from any file are appended as strings, sorted by lowercase name.
    Files missing a `required` column are reported and skipped.
    """
    file_col = "file_path" if "file_path" in lines.columns else "file_name"
    header = F.min_by("raw_line", "line_id")
    headers = materialize(
        lines.groupBy(file_col).agg(
            F.min("line_id").alias("header_id"), split(F.lower(header)).alias("names")
        )
    )
    valid_headers = _filter_valid_headers(headers, file_col, required)
    columns = [
        *schema,
        *(_get_extra_columns(valid_headers, schema.names) if keep_others else ()),
    ]
    layouts = valid_headers.select(file_col, "header_id", _column_positions(columns))
    return (
        lines.join(broadcast_if_small(layouts), file_col)
        .filter(F.col("line_id") > F.col("header_id"))
        .transform(non_empty)
        .withColumn("fields", prevent_inlining(split("raw_line")))
        .select(*LINEAGE_COLUMNS, *_parse_fields_by_name(columns))
    )


def parse_files(
    files: DataFrame,
    schema: StructType,
    split: Callable[[Column | str], Column],
    required: Sequence[str],
) -> DataFrame:
    """Parse the output of `read_files` like `parse_by_header` with `keep_others`, but without `line_id`.

    Small files are read once for their headers and once for their rows, so no lines are persisted or shuffled.
    Large files are read line by line, so that each can be split across tasks.
    """
    headers = store(
        files.select(
            "file_path", "large_path", _parse_header_names(split).alias("names")
        )
    )
    valid_headers = _filter_valid_headers(
        headers.filter(F.isnull("large_path")), "file_path", required
    )
    columns = StructType([*schema, *_get_extra_columns(valid_headers, schema.names)])
    records = parse_whole_files(
        files.filter(F.isnull("large_path")), columns, split, required
    )
    if large_paths := _collect_escaped_paths(headers.select("large_path").dropna()):
        lines = store(read_lines(files.sparkSession, large_paths, "*"))
        large_file_records = parse_by_header(
            lines, schema, split, required, keep_others=True
        ).drop("line_id")
        records = records.unionByName(large_file_records, allowMissingColumns=True)
    extra_cols = sorted({*records.columns} - {*schema.names, "file_name"})
    return records.select(*map(quoted, ["file_name", *schema.names, *extra_cols]))


def parse_whole_files(
    files: DataFrame,
    schema: StructType,
    split: Callable[[Column | str], Column],
    required: Sequence[str] = (),
) -> DataFrame:
    """Parse small files, given as rows of `file_name` and `content`, by header. Stateless, so it works on streams."""
    # Empty lines are dropped, so it is safe to treat CRLF as two line breaks.
    lines = F.split(F.replace("content", F.lit("\r"), F.lit("\n")), "\n")
    return (
        files.select(
            "file_name",
            "content",
            prevent_inlining(_parse_header_names(split)).alias("names"),
        )
        .filter(_has_required_columns(required))
        .select(
            "file_name",
            "content",
            prevent_inlining(_column_positions(list(schema))).alias("positions"),
        )
        .select(
            "file_name", "positions", F.posexplode(lines).alias("number", "raw_line")
        )
        .filter(F.col("number") > 0)
        .transform(non_empty)
        .withColumn("fields", prevent_inlining(split("raw_line")))
        .select(*_parse_fields_by_name(list(schema)), "file_name")
    )


def infer_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert each of the given string columns to double if all its values are numeric."""
    if not columns:
        return df
    text_cols = {name: F.col(quoted(name)) for name in columns}
    flags_df = df.agg(
        *(
            F.bool_or(~col.rlike(NUMBER_PATTERN) & (F.lower(col) != "nan"))
            for col in text_cols.values()
        )
    )
    numeric_names = (
        name for name, has_text in zip(columns, flags_df.first()) if not has_text
    )
    return df.withColumns(
        {name: parse_value(text_cols[name], DoubleType()) for name in numeric_names}
    )


def _collect_escaped_paths(paths_df: DataFrame) -> list[str]:
    """Collect a column of paths, escaping glob characters so that Spark's readers match each path literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for (path,) in paths_df.collect()]


def _has_required_columns(required: Sequence[str]) -> Column:
    return (
        F.size(F.array_except(F.lit(list(required)).cast("array<string>"), "names"))
        == 0
    )


def _filter_valid_headers(
    headers: DataFrame, file_col: str, required: Sequence[str]
) -> DataFrame:
    """Keep headers whose `names` include all `required` columns, and report the rejected files."""
    is_valid = _has_required_columns(required)
    report_findings(
        headers.filter(~is_valid).select(file_col),
        f"Left out files that lack one of {', '.join(required)}",
    )
    return headers.filter(is_valid)


def _parse_header_names(split: Callable[[Column | str], Column]) -> Column:
    header = F.substring_index(F.substring_index("content", "\n", 1), "\r", 1)
    return split(F.lower(F.ltrim(header, F.lit("\N{BYTE ORDER MARK}"))))


def _column_positions(columns: list[StructField]) -> Column:
    """Return the zero-based index of each column in the header's `names`, or -1 if it is missing."""
    positions = F.transform(
        F.lit([field.name for field in columns]),
        lambda name: F.array_position("names", name) - 1,
    )
    return positions.cast("array<int>").alias("positions")


def _parse_fields_by_name(columns: list[StructField]) -> list[Column]:
    return [
        parse_value(F.get("fields", F.get("positions", i)), field.dataType).alias(
            _rename_if_reserved(field.name)
        )
        for i, field in enumerate(columns)
    ]


def _get_extra_columns(headers: DataFrame, known: list[str]) -> list[StructField]:
    extras = (
        headers.select(F.explode(F.array_except("names", F.lit(["", *known]))))
        .distinct()
        .take(MAX_COLUMNS + 1)
    )
    if len(extras) > MAX_COLUMNS:
        raise ValueError(
            f"the headers name over {MAX_COLUMNS} columns, which no table can hold"
        )
    return [
        StructField(name, StringType())
        for name in sorted((name for (name,) in extras), key=_rename_if_reserved)
    ]


def _rename_if_reserved(name: str) -> str:
    """Prefix a source column name with `own_` if it collides with a lineage or partition column."""
    return (
        f"own_{name}"
        if name in (*LINEAGE_COLUMNS, "stored_month", "stored_day")
        else name
    )
