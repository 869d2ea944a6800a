"""Parse and validate the monthly count files: headerless CSV with six fields per line.

Extra fields indicate concatenated records. Batch and streaming loaders skip the entire file in that case, while
jobs with line-level validation reject only the affected line. Loaders also skip files that are not valid
UTF-8 and, in batch mode, files that cannot be read completely.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions.file_names import count_file_name, source_file_in_period
from pedalcast.functions.parsing import prevent_inlining, split_quoted
from pedalcast.notices import NoInputError, log, report_findings
from pedalcast.operators.joins import broadcast_if_small
from pedalcast.periods import Period
from pedalcast.schemas import COUNTS
from pedalcast.session import materialize
from pedalcast.settings import Settings
from pedalcast.sources.failures import summarise_readable_files
from pedalcast.sources.lines import parse_fields_by_position, non_empty, read_lines
from pedalcast.sources.stored import CSV_READ_OPTIONS

LINE_COLUMNS = ("line_id", "file_name", "raw_line")
# Distinguishes a quoted empty field (empty string) from an unquoted one (null). A newline cannot occur within a line.
EMPTY_STRING_SENTINEL = "\n"
INVALID_UTF8_MESSAGE = "the file is not valid UTF-8"
UNCLOSED_QUOTE_MESSAGE = "a line ends within quotes"


def parse_count_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-empty lines into the count columns plus `file_name`. Missing or unparsable fields become null."""
    return _split_lines(lines_df).select(*_typed_columns(lines_df), "file_name")


def find_unreadable_files(lines_df: DataFrame) -> DataFrame:
    """Return the `file_name` of every line that has too many fields or is not valid UTF-8."""
    return lines_df.filter(_is_malformed(lines_df)).select("file_name")


def exclude_unreadable_files(df: DataFrame, unreadable_df: DataFrame) -> DataFrame:
    """Report the files returned by `find_unreadable_files` and drop their rows from `df`."""
    skipped_files_df = materialize(unreadable_df.distinct())
    if not report_findings(
        skipped_files_df,
        "Skipped count files that are not UTF-8 or in which records ran together",
    ):
        return df
    return df.join(
        broadcast_if_small(skipped_files_df), "file_name", "left_anti"
    ).select(df.columns)


def parse_readable_files(lines_df: DataFrame) -> DataFrame:
    """Parse count lines, skipping unreadable files."""
    unreadable_df, failed_files = summarise_readable_files(
        lines_df, lambda df: find_unreadable_files(df).distinct()
    )
    return exclude_unreadable_files(
        parse_count_lines(lines_df.filter(~F.col("file_name").isin(failed_files))),
        unreadable_df,
    )


def parse_counts_strict(lines_df: DataFrame) -> DataFrame:
    """Parse non-empty lines into the count columns in a single scan, failing on the first malformed line."""
    has_unclosed_quote = F.lit(_quoted_counts_enabled(lines_df)) & (
        F.regexp_count("raw_line", F.lit('"')) % 2 == 1
    )
    error = (
        F.when(~F.is_valid_utf8("raw_line"), INVALID_UTF8_MESSAGE)
        .when(has_unclosed_quote, UNCLOSED_QUOTE_MESSAGE)
        .when(F.size("fields") > len(COUNTS), "records ran together")
    )
    return (
        _split_lines(lines_df)
        .filter(F.isnull(F.assert_true(F.isnull(error), error)))
        .select(_typed_columns(lines_df))
    )


def read_multiline_counts(
    spark: SparkSession, folder: str, file_name: str
) -> DataFrame:
    """Like `parse_counts_strict`, for files named `file_name` that are not splittable because of quoted newlines."""
    lines_df = read_lines(spark, folder, file_name)
    lines_df.filter(
        F.isnull(F.assert_true(F.is_valid_utf8("raw_line"), INVALID_UTF8_MESSAGE))
    ).count()
    reader = spark.read.options(
        **CSV_READ_OPTIONS,
        pathGlobFilter=file_name,
        recursiveFileLookup=True,
        mode="FAILFAST",
    )
    records_df = reader.csv(
        folder,
        ", ".join(f"{field} string" for field in COUNTS.names),
        multiLine=True,
        lineSep="\n",
    )
    fields = F.array(*COUNTS.names[:-1], F.rtrim(COUNTS.names[-1], F.lit("\r")))
    return records_df.select(fields.alias("fields")).select(
        parse_fields_by_position(COUNTS)
    )


def validate_count_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate non-empty lines, setting `reason` to the first failed check, or null if the line is valid."""
    parsed_df = _split_lines(lines_df).select(
        *LINE_COLUMNS, "fields", F.inline(F.array(F.struct(*_typed_columns(lines_df))))
    )
    has_amount = ~F.get("fields", COUNTS.names.index("amount")).isin(
        "", EMPTY_STRING_SENTINEL, "NaN"
    )
    reason = (
        F.when(F.size("fields") != len(COUNTS), "field_count")
        .when(F.isnull("site_id"), "bad_site")
        .when(F.isnull("direction") | F.isnull("type"), "missing_label")
        .when(F.isnull("start_ts"), "bad_start")
        .when(F.isnull("end_ts") | (F.col("end_ts") <= F.col("start_ts")), "bad_end")
        .when(has_amount & (F.isnull("amount") | (F.col("amount") < 0)), "bad_amount")
    )
    return parsed_df.withColumn("reason", reason).drop("fields")


def filter_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the valid count records from `validate_count_lines`, with their source `line_id` and `file_name`."""
    return validated_df.filter(F.isnull("reason")).select(
        "line_id", "file_name", *COUNTS.names
    )


def filter_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw lines rejected by `validate_count_lines`, with their rejection reason."""
    return validated_df.filter(F.isnotnull("reason")).select(*LINE_COLUMNS, "reason")


def build_count_manifest(lines_df: DataFrame, window: Period) -> DataFrame:
    """Build a manifest with one row per month of `window`, marking its file as `loaded`, `missing` or `unreadable`."""
    expected_df = lines_df.sparkSession.range(1, numPartitions=1).select(
        F.inline(
            F.arrays_zip(
                F.lit(window.months()),
                F.lit([count_file_name(month) for month in window.months()]),
            )
        )
    )
    agg_exprs = F.count_if(F.col("raw_line") != "").alias("lines"), F.bool_or(
        _is_malformed(lines_df)
    ).alias("faulty")
    in_window_df = lines_df.filter(source_file_in_period(window))
    file_stats_df, failed_files = summarise_readable_files(
        in_window_df, lambda df: df.groupBy("file_name").agg(*agg_exprs)
    )
    is_unreadable = F.col("faulty") | F.col("file_name").isin(failed_files)
    status = (
        F.when(is_unreadable, "unreadable")
        .when(F.isnull("lines"), "missing")
        .otherwise("loaded")
    )
    return (
        expected_df.toDF("source_month", "file_name")
        .join(file_stats_df, "file_name", "left")
        .select(
            "source_month",
            "file_name",
            status.alias("status"),
            F.zeroifnull("lines").alias("line_count"),
            F.when(status == "loaded", F.col("lines"))
            .otherwise(0)
            .alias("rows_loaded"),
        )
    )


def load_months(lines_df: DataFrame, window: Period) -> DataFrame:
    """Parse the readable monthly files in `window` and log skipped months. Raise `NoInputError` if none load."""
    loaded_files = []
    for entry in sorted(build_count_manifest(lines_df, window).collect()):
        if entry.status == "loaded":
            loaded_files.append(entry.file_name)
        else:
            log.warning("Skipped %s, which is %s", entry.file_name, entry.status)
    if not loaded_files:
        raise NoInputError(f"no count file of {window} could be loaded")
    return parse_count_lines(lines_df.filter(F.col("file_name").isin(loaded_files)))


def _split_lines(lines_df: DataFrame) -> DataFrame:
    return non_empty(lines_df).withColumn(
        "fields", prevent_inlining(_split_fields(lines_df))
    )


def _is_malformed(lines_df: DataFrame) -> Column:
    return ~F.is_valid_utf8("raw_line") | (
        F.size(_split_fields(lines_df)) > len(COUNTS)
    )


def _split_fields(lines_df: DataFrame) -> Column:
    return (
        split_quoted("raw_line", quoted_empty=EMPTY_STRING_SENTINEL)
        if _quoted_counts_enabled(lines_df)
        else F.split("raw_line", ",")
    )


def _typed_columns(lines_df: DataFrame) -> list[Column]:
    columns = dict(zip(COUNTS.names, parse_fields_by_position(COUNTS)))
    for name in ("direction", "type") if _quoted_counts_enabled(lines_df) else ():
        columns[name] = F.replace(columns[name], F.lit(EMPTY_STRING_SENTINEL)).alias(
            name
        )
    return list(columns.values())


def _quoted_counts_enabled(lines_df: DataFrame) -> bool:
    return Settings.of(lines_df.sparkSession).quoted_counts.lower() == "true"
