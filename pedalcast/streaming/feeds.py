"""Streaming file sources with explicit schemas."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType

from pedalcast.operators.cleaning import nans_to_nulls
from pedalcast.schemas import (
    COUNTS_WITH_FILE_NAME,
    SITE_WEATHER_WITH_FILE_NAME,
    LINES,
    schema,
)
from pedalcast.session import get_task_count
from pedalcast.sources.count_files import parse_count_lines, find_unreadable_files
from pedalcast.sources.lines import BINARY_FILE_SCHEMA, non_empty
from pedalcast.sources.weather_files import parse_standard_site_weather


class CountStream(NamedTuple):
    """Interval counts with their `file_name` and, when parsed from text, the names of `unreadable` files.

    A file never spans micro-batches, so the rows of unreadable files are filtered out within each batch.
    """

    rows: DataFrame
    unreadable: DataFrame | None = None


@dataclass(frozen=True)
class Feed:
    """A streaming source over a folder of Parquet files or a CSV glob such as `arrivals/data-*.csv`.

    Files must be complete when they appear. `files_per_batch` limits the micro-batch size when there is a backlog.
    """

    path: str
    files_per_batch: int | None = None

    def of_counts(self, spark: SparkSession) -> CountStream:
        if self._is_csv:
            lines = self._text(spark)
            return CountStream(parse_count_lines(lines), find_unreadable_files(lines))
        return CountStream(
            self._reader(spark).schema(COUNTS_WITH_FILE_NAME).parquet(self.path)
        )

    def of_site_weather(self, spark: SparkSession) -> DataFrame:
        """Stream hourly site weather with `file_name`. Each CSV file covers one site and is parsed by its own header."""
        if self._is_csv:
            files = self._reader(spark).text(self.path, wholetext=True)
            return parse_standard_site_weather(
                files.selectExpr("_metadata.file_name", "value AS content")
            )
        return nans_to_nulls(
            self._reader(spark).schema(SITE_WEATHER_WITH_FILE_NAME).parquet(self.path)
        )

    def of_lines(self, spark: SparkSession) -> DataFrame:
        """Stream raw lines. For CSV files, `line_id` increases from a base derived from a hash of the file path."""
        if self._is_csv:
            return self._text(spark).mapInArrow(_assign_line_ids, LINES)
        return self._reader(spark).schema(LINES).parquet(self.path)

    def of_files(self, spark: SparkSession) -> DataFrame:
        """Like `of_lines`, for files with headers. All lines of a `file_name` must be in the same Parquet file."""
        if self._is_csv:
            lines = self._text(spark, "_metadata.file_path")
            return lines.mapInArrow(
                _assign_line_ids, schema(LINES, file_path=StringType())
            )
        return self.of_lines(spark)

    def of_small_files(self, spark: SparkSession) -> DataFrame:
        """Like `of_files`, for many small files. CSV files yield only `file_name` and `path`, for `read_listed_files`."""
        if not self._is_csv:
            return self.of_files(spark)
        files = (
            self._reader(spark)
            .format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .load(self.path)
        )
        return files.select("_metadata.file_name", "path").coalesce(
            get_task_count(spark)
        )

    @property
    def line_order(self) -> list[str]:
        """The columns that sort lines from earliest to latest. CSV files are ordered by name."""
        return ["file_name", "line_id"] if self._is_csv else ["line_id"]

    @property
    def _is_csv(self) -> bool:
        return self.path.endswith(".csv")

    def _text(self, spark: SparkSession, *extra_cols: str) -> DataFrame:
        """Stream non-empty lines, each with the `first_id` of its split.

        A split has fewer lines than bytes, so the ID ranges of a file's splits cannot overlap.
        """
        first_id = "shiftrightunsigned(xxhash64(_metadata.file_path), 2) + _metadata.file_block_start AS first_id"
        text_df = self._reader(spark).text(self.path)
        return non_empty(
            text_df.selectExpr(
                first_id, "_metadata.file_name", "value AS raw_line", *extra_cols
            )
        )

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream.option("recursiveFileLookup", True)
        return (
            reader
            if self.files_per_batch is None
            else reader.option("maxFilesPerTrigger", self.files_per_batch)
        )


def _assign_line_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign sequential IDs from `first_id` within each split. Spark has no row numbering function for streams."""
    next_ids = {}
    for batch in batches:
        first_ids = batch["first_id"].to_numpy()
        line_ids = np.empty(len(batch), np.int64)
        for first_id, line_count in zip(*np.unique(first_ids, return_counts=True)):
            start = next_ids.get(first_id, first_id)
            line_ids[first_ids == first_id], next_ids[first_id] = (
                start + np.arange(line_count),
                start + line_count,
            )
        yield batch.set_column(0, "line_id", pa.array(line_ids))
