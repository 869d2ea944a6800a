"""Streaming ingestion that parses and validates count lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pedalcast.sources.count_files import (
    filter_valid_lines,
    validate_count_lines,
    filter_rejected_lines,
)
from pedalcast.sources.folders import Folder
from pedalcast.streaming.running_totals import start_stream


class CountIngest:
    """Appends valid lines to `intervals` and rejected lines to `quarantine`, both under `folder`.

    Each table has its own file sink, whose commit log guarantees exactly-once output across restarts.
    """

    def __init__(self, lines: DataFrame, folder: Folder):
        validated_df = validate_count_lines(lines)
        self._streams = {
            "intervals": filter_valid_lines(validated_df),
            "quarantine": filter_rejected_lines(validated_df),
        }
        self._folder = folder

    def start(self, trigger_interval: str | None = None) -> list[StreamingQuery]:
        """Start or resume both queries. Without a `trigger_interval`, they process the available data and stop."""
        return [
            start_stream(
                df.writeStream.format("parquet").option(
                    "path", (self._folder / name).path
                ),
                self._folder / "checkpoint" / name,
                trigger_interval,
            )
            for name, df in self._streams.items()
        ]

    def run(self, trigger_interval: str | None = None) -> DataFrame:
        """Start both queries, wait for them to terminate and return the valid intervals."""
        for query in self.start(trigger_interval):
            query.awaitTermination()
        return self.read("intervals")

    def read(self, name: str) -> DataFrame:
        """Read the committed rows of the `intervals` or `quarantine` table."""
        return self._folder.spark.read.schema(self._streams[name].schema).parquet(
            (self._folder / name).path
        )
