"""Isolate file read failures so that one unreadable file does not fail the whole job."""

import re
from collections.abc import Callable, Mapping
from functools import partial
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.notices import log
from pedalcast.session import materialize, run_concurrently

SPARK_ERRORS = (Py4JJavaError, PySparkException)


def get_root_cause(error: Exception) -> str:
    """Extract the root cause message from a failed Spark action's exception."""
    causes = re.findall(r"^(?:Caused by)?: (.+)", str(error), re.MULTILINE)
    return causes[-1] if causes else str(error).strip().partition("\n")[0]


def run_and_collect_failures(
    spark: SparkSession, actions: Mapping[str, Callable[[], object]]
) -> dict[str, str]:
    """Run Spark actions concurrently and return the root cause of each failure, keyed by action name."""

    def try_action(action: Callable[[], object]) -> str | None:
        try:
            action()
        except SPARK_ERRORS as error:
            return get_root_cause(error)
        return None

    causes = run_concurrently(
        spark, [partial(try_action, action) for action in actions.values()]
    )
    return {name: cause for name, cause in zip(actions, causes) if cause is not None}


def list_file_names(lines_df: DataFrame) -> set[str]:
    """Return the input file names from the scan's file listing, without opening the files."""
    return {unquote(path.rpartition("/")[2]) for path in lines_df.inputFiles()}


def summarise_readable_files(
    lines_df: DataFrame, summarise: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, list[str]]:
    """Apply `summarise` to the lines of all fully readable files and return the result and the failed file names.

    Try a single scan of all files first. Only if that fails, scan each file name separately to isolate the failures.
    """
    try:
        return materialize(summarise(lines_df)), []
    except SPARK_ERRORS as error:
        if "file_path" not in lines_df.columns or "FAILED_READ_FILE" not in str(error):
            raise
    scan_actions = {
        name: lines_df.filter(F.col("file_name") == name).count
        for name in list_file_names(lines_df)
    }
    failures = run_and_collect_failures(lines_df.sparkSession, scan_actions)
    for name, cause in sorted(failures.items()):
        log.warning("Could not read %s: %s", name, cause)
    return materialize(
        summarise(lines_df.filter(~F.col("file_name").isin(*failures)))
    ), sorted(failures)
