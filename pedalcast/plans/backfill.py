"""Backfill the count history month by month, so that a bad file blocks only its own month until it is fixed.

Each month is read once, in a separate Spark job, and written to a separate table. The table's commit is the single
source of truth for whether the month is loaded. A failed or interrupted load therefore exposes no partial data to
readers, and the next run picks up exactly the months that are still pending.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from pedalcast.functions.file_names import COUNT_FILE_PATTERN, count_file_name
from pedalcast.notices import NoInputError, log
from pedalcast.periods import HISTORY_START, Period
from pedalcast.schemas import COUNTS, schema
from pedalcast.sources.count_files import (
    UNCLOSED_QUOTE_MESSAGE,
    read_multiline_counts,
    parse_counts_strict,
)
from pedalcast.sources.failures import (
    SPARK_ERRORS,
    list_file_names,
    run_and_collect_failures,
)
from pedalcast.sources.lines import read_lines
from pedalcast.sources.outputs import Outputs

HISTORY_SCHEMA = schema(COUNTS, source_month=StringType(), loaded_in_run=IntegerType())
MONTH_STATUS_SCHEMA = schema(
    source_month=StringType(),
    status=StringType(),
    cause=StringType(),
    run=IntegerType(),
)


def backfill_failed_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period | None = None,
) -> DataFrame:
    """Load the CSV files for months not yet stored, up to today, and return the full stored history.

    A month that fails for any reason is skipped entirely. `history_status` records each month as `loaded`, `missing` or
    `failed`, with the cause and the run number of the last attempt. Raises `NoInputError` if no month is stored.
    """
    outputs = Outputs(spark, output_dir)
    lines = read_lines(spark, data_dir, COUNT_FILE_PATTERN)
    tables = {
        month: outputs.history_month(month)
        for month in (window or Period(HISTORY_START, date.today())).months()
    }
    old_status = {
        month: tuple(rest)
        for month, *rest in outputs.history_status.read_or_empty(
            MONTH_STATUS_SCHEMA
        ).collect()
    }
    # A run that was interrupted before recording any status resumes with the same run number.
    run_id = 1 + max(
        (last_run_id or 0 for _, _, last_run_id in old_status.values()), default=0
    )

    def write_month(month: str, counts: DataFrame) -> None:
        empty_to_null = {
            name: F.nullif(name, F.lit("")) for name in ("direction", "type")
        }
        tables[month].write(
            counts.withColumns(
                {
                    **empty_to_null,
                    "source_month": F.lit(month),
                    "loaded_in_run": F.lit(run_id),
                }
            )
        )

    def load_month(month: str) -> None:
        try:
            write_month(
                month,
                parse_counts_strict(
                    lines.filter(F.col("file_name") == count_file_name(month))
                ),
            )
        except SPARK_ERRORS as error:
            if UNCLOSED_QUOTE_MESSAGE not in str(error):
                raise
            write_month(
                month, read_multiline_counts(spark, data_dir, count_file_name(month))
            )

    available_files = list_file_names(lines)
    pending = [
        month
        for month, table in tables.items()
        if count_file_name(month) in available_files and not table.exists()
    ]
    failures = run_and_collect_failures(
        spark, {month: partial(load_month, month) for month in pending}
    )
    new_status = dict(old_status)
    for month, table in tables.items():
        if table.exists():
            was_recorded = (
                month not in pending
                and old_status.get(month, ("missing",))[0] == "loaded"
            )
            new_status[month] = (
                old_status[month] if was_recorded else ("loaded", None, run_id)
            )
        else:
            new_status[month] = (
                ("failed", failures[month], run_id)
                if month in failures
                else ("missing", "no such file", None)
            )
            log.warning("Skipped %s: %s", count_file_name(month), new_status[month][1])
    if new_status != old_status:
        status_rows = [(month, *status) for month, status in sorted(new_status.items())]
        outputs.history_status.write(
            spark.createDataFrame(status_rows, MONTH_STATUS_SCHEMA).repartition(1)
        )

    paths = [
        path
        for month in new_status
        for path in outputs.history_month(month).current_paths()
    ]
    if not paths:
        raise NoInputError(f"no count file in {data_dir} could be loaded")
    return spark.read.schema(HISTORY_SCHEMA).parquet(*paths)
