"""Report missing or skipped input to the user running a job."""

import logging
import re
import uuid

from pyspark.sql import DataFrame

from pedalcast.session import get_checkpoint_dir
from pedalcast.settings import Settings
from pedalcast.sources.folders import Folder, store

log = logging.getLogger("pedalcast")

MAX_LOGGED_ROWS = 20


class NoInputError(FileNotFoundError):
    """Raised when a job finds none of its required input."""


def require_non_empty(df: DataFrame, message: str) -> DataFrame:
    """Return `df`, or raise `NoInputError` with `message` if it is empty."""
    if df.isEmpty():
        raise NoInputError(message)
    return df


def report_findings(findings_df: DataFrame, subject: str) -> str | None:
    """Write the findings to a new Parquet table, log the first rows, and return its path, or None if there are none.

    The table is written under the `findings_dir` setting, or next to the checkpoint directory if that is unset,
    and persists after the job ends.
    """
    if findings_df.isEmpty():
        return None
    spark = findings_df.sparkSession
    base_dir = Folder(
        spark,
        Settings.of(spark).findings_dir or f"{get_checkpoint_dir(spark)}-findings",
    )
    output_dir = base_dir / "-".join(
        [*re.findall(r"\w+", subject.lower()), uuid.uuid4().hex[:12]]
    )
    stored_df = store(findings_df, output_dir)
    preview_rows = stored_df.take(MAX_LOGGED_ROWS)
    total = (
        len(preview_rows) if len(preview_rows) < MAX_LOGGED_ROWS else stored_df.count()
    )
    formatted_rows = (
        ", ".join(f"{name}={value!r}" for name, value in row.asDict().items())
        for row in preview_rows
    )
    log.warning(
        "%s (%d): %s. All are listed in %s",
        subject,
        total,
        "; ".join(formatted_rows),
        output_dir.path,
    )
    return output_dir.path
