"""Versioned tables that jobs can overwrite atomically.

Every write goes to a new numbered subfolder, such as `v000000001`, and is committed once Spark writes its
`_SUCCESS` marker. An interrupted write therefore leaves the previous version current, and a table can be
overwritten by a query that reads from it. Nothing is deleted; `superseded` lists what a retention job may drop.
Each table supports one writer at a time. The `_latest` pointer file tells readers where to start looking, so
that the cost of a read does not grow with the number of writes.
"""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable
from contextlib import suppress
from itertools import count, takewhile
from typing import Literal

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalcast.functions.calendar import to_wall_clock_date, year_month
from pedalcast.notices import NoInputError
from pedalcast.session import empty_dataframe
from pedalcast.sources.folders import Folder

PartitionGranularity = Literal["month", "day"]

# RFC 4180 quoting without trimming, so that any string round-trips unchanged.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a null sentinel that never occurs in real data, so missing values read as null but a quoted "" stays a string.
CSV_READ_OPTIONS = {**CSV_DIALECT, "nullValue": "\uffffabsent\uffff"}
# Spark cannot split multiline CSV files, so keep each file small enough for a single task.
CSV_ROWS_PER_FILE = 1_000_000
CSV_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


class VersionedTable(ABC):
    """A table stored as numbered version folders. Reads use the latest committed version."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark

    def exists(self) -> bool:
        return self._latest() is not None

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return it as read back from storage."""
        version = self._next_version()
        self._save(df, version)
        self._note_latest(version)
        return self.read(df.schema)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table with `schema`, or the stored schema by default. Raises `NoInputError` if it is missing."""
        if not self.exists():
            raise NoInputError(f"no table is stored in {self.folder.path}")
        return self._load(self._reader(schema), self.current_paths())

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has never been written."""
        return (
            self.read(schema) if self.exists() else empty_dataframe(self.spark, schema)
        )

    def current_paths(self) -> list[str]:
        """Return the paths of the table's current data, for use by external readers."""
        latest = self._latest()
        return [] if latest is None else [(self.folder / latest).path]

    def superseded(self) -> list[str]:
        """Return the paths of old versions and aborted writes, which no new reader needs."""
        oldest_retained = min([self._latest() or "", *self._versions_from_note()])
        return [
            (self.folder / name).path
            for name in self._versions()
            if name < oldest_retained
        ]

    @abstractmethod
    def _save(self, df: DataFrame, version: Folder) -> None:
        """Write `df` to a version folder that does not exist yet."""

    @abstractmethod
    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        """Read the given folders in the table's format."""

    def _reader(self, schema: StructType | None) -> DataFrameReader:
        return self.spark.read if schema is None else self.spark.read.schema(schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)

    def _versions(self) -> list[str]:
        return [name for name in self.folder.names() if re.fullmatch(r"v\d{9}", name)]

    def _versions_from_note(self) -> list[str]:
        """List versions from the `_latest` pointer onward; empty if the pointer is missing or being written."""
        with suppress(Py4JJavaError, ValueError):
            if (self.folder / "_latest").exists():
                names = (
                    f"v{number:09d}"
                    for number in count(int(self.folder.read_note("_latest")))
                )
                return list(
                    takewhile(lambda name: (self.folder / name).exists(), names)
                )
        return []

    def _latest(self) -> str | None:
        newest_first = reversed(self._versions_from_note() or self._versions())
        return next(
            (
                name
                for name in newest_first
                if (self.folder / name / "_SUCCESS").exists()
            ),
            None,
        )

    def _next_version(self) -> Folder:
        number = (
            max(
                (
                    int(name[1:])
                    for name in self._versions_from_note() or self._versions()
                ),
                default=0,
            )
            + 1
        )
        return self.folder / f"v{number:09d}"

    def _note_latest(self, version: Folder) -> None:
        self.folder.write_note("_latest", version.path[-9:])


class ParquetTable(VersionedTable):
    """A versioned Parquet table."""

    def _save(self, df: DataFrame, version: Folder) -> None:
        self._writer(df).parquet(version.path)

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.parquet(*paths)


class CsvTable(VersionedTable):
    """A CSV table with a header, for consumers outside Spark. Without a schema, all columns are read as strings.

    The files of a `gzipped` table end in `.csv.gz`. That costs no parallelism, as a task reads a whole file anyway.
    """

    def __init__(self, folder: Folder, gzipped: bool = False):
        super().__init__(folder)
        self._compression = CSV_GZIP_OPTIONS if gzipped else {}

    def _save(self, df: DataFrame, version: Folder) -> None:
        # Cast timestamps to strings because the writer's default format truncates microseconds.
        timestamp_cols = {
            name: F.col(name).cast("string")
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
        writer = self._writer(df.withColumns(timestamp_cols)).options(
            maxRecordsPerFile=CSV_ROWS_PER_FILE, **CSV_DIALECT
        )
        writer.options(**self._compression).csv(version.path, header=True, lineSep="\n")

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        # An explicit `lineSep` stops the parser from normalizing line breaks inside quoted fields.
        return reader.options(**CSV_READ_OPTIONS).csv(
            paths, header=True, multiLine=True, lineSep="\n"
        )


class DatePartitionedTable(ParquetTable):
    """A Parquet table partitioned by the month or day of one column, with support for partition overwrites.

    A version that overwrites only some partitions has a `_partitions` manifest, which records the label of the
    write and the versions that contain each partition's current data.
    """

    UNDATED = "undated"

    def __init__(
        self, folder: Folder, dated_by: str, grain: PartitionGranularity = "month"
    ):
        super().__init__(folder)
        self._dated_by = dated_by
        self._monthly = grain == "month"
        self._column = f"stored_{grain}"

    def write(self, df: DataFrame, pre_partitioned: bool = False) -> DataFrame:
        """Overwrite the table with `df` and return it as read back from storage.

        Set `pre_partitioned` to skip the shuffle when `df` is already clustered by partition, for example when it
        was read from another date-partitioned table.
        """
        version = self._next_version()
        self._save(df, version, pre_partitioned)
        self._note_latest(version)
        return self.read(df.schema)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of `df`."""
        day = to_wall_clock_date(self._dated_by)
        start_dates = df.select(
            (F.trunc(day, "month") if self._monthly else day).alias(self._dated_by)
        ).distinct()
        return sorted(row[0] for row in start_dates.select(self._partition()).collect())

    def read_partitions(
        self, partitions: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given partitions, pruning the others before file listing."""
        requested = set(partitions)
        paths = [
            path
            for path in self.current_paths()
            if path.rpartition("=")[2] in requested
        ]
        schema = schema or self.read().schema
        return (
            self._reader(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[str],
        label: str = "update",
        pre_partitioned: bool = False,
        append_partitions: Iterable[str] = (),
    ) -> None:
        """Atomically overwrite `partitions` with `df`. Any of them with no rows in `df` becomes empty.

        Partitions also listed in `append_partitions` are appended to instead, leaving their existing files in place.
        Set `pre_partitioned` to skip the shuffle when `df` is already clustered by partition, for example when most
        of its rows were just read from those partitions.
        """
        version = self._next_version()
        names = [f"{self._column}={name}" for name in partitions]
        previous = self._holders()
        version_id = version.path.rpartition("/")[2]
        appended = (
            previous.keys()
            & {f"{self._column}={name}" for name in append_partitions}
            & {*names}
        )
        manifest = (
            previous
            | dict.fromkeys(names, version_id)
            | {name: f"{previous[name]} {version_id}" for name in appended}
        )
        version.write_note(
            "_partitions", json.dumps({"label": label, "holders": manifest})
        )
        for name in names:
            (version / name).create()
        self._write_partitioned(df, version, pre_partitioned)
        self._note_latest(version)

    def pieces(self) -> dict[str, int]:
        """Return the number of versions that each partition's data is spread across."""
        return {
            name.partition("=")[2]: len(versions.split())
            for name, versions in self._holders().items()
        }

    def last_label(self) -> str:
        """Return the label of the last committed write; empty if it was a full overwrite or there is none."""
        return self._last_write()["label"]

    def stored_grain(self) -> PartitionGranularity | None:
        """Return the table's stored partition granularity, or None if it has never been written."""
        return next(
            (
                name.partition("=")[0].removeprefix("stored_")
                for name in self._last_write()["holders"]
            ),
            None,
        )

    def current_paths(self) -> list[str]:
        entries = self._holders().items()
        return [
            (self.folder / version / name).path
            for name, versions in entries
            for version in versions.split()
        ]

    def superseded(self) -> list[str]:
        current, stale = set(self.current_paths()), []
        for version in super().superseded():
            paths = [
                f"{version}/{name}"
                for name in self._partitions_in(Folder(self.spark, version))
            ]
            stale += (
                [version]
                if current.isdisjoint(paths)
                else [path for path in paths if path not in current]
            )
        return stale

    def _partition(self) -> Column:
        value = (
            year_month(self._dated_by)
            if self._monthly
            else to_wall_clock_date(self._dated_by).cast("string")
        )
        return F.coalesce(value, F.lit(self.UNDATED))

    def _save(
        self, df: DataFrame, version: Folder, pre_partitioned: bool = False
    ) -> None:
        self._write_partitioned(df, version, pre_partitioned)
        if not self._partitions_in(version):
            # An empty partitioned write produces no data files, so write an empty one to preserve the schema.
            df.limit(0).write.parquet((version / f"{self._column}={self.UNDATED}").path)

    def _write_partitioned(
        self, df: DataFrame, version: Folder, pre_partitioned: bool = False
    ) -> None:
        keyed_df = df.withColumn(self._column, self._partition())
        # Rebalancing coalesces small partitions into a few files and splits large ones across tasks.
        balanced_df = (
            keyed_df if pre_partitioned else keyed_df.hint("rebalance", self._column)
        )
        self._writer(balanced_df).partitionBy(self._column).parquet(
            version.path, mode="append"
        )

    def _partitions_in(self, version: Folder) -> list[str]:
        return [name for name in version.names() if "=" in name]

    def _last_write(self) -> dict:
        latest = self._latest()
        if latest and (self.folder / latest / "_partitions").exists():
            return json.loads((self.folder / latest).read_note("_partitions"))
        names = self._partitions_in(self.folder / latest) if latest else []
        return {"label": "", "holders": dict.fromkeys(names, latest)}

    def _holders(self) -> dict[str, str]:
        """Map each partition's folder name to the space-separated versions that contain its data."""
        manifest = self._last_write()["holders"]
        if any(not name.startswith(f"{self._column}=") for name in manifest):
            raise ValueError(f"{self.folder.path} is not partitioned by {self._column}")
        return manifest
