"""Streaming file ingestion with schema evolution: new columns in file headers are added to the target table.

The stream carries raw text, so its schema never changes. Each micro-batch is parsed using its file headers and merged
into the partitions it affects. Other partitions are not rewritten, and their missing columns read as null. Extra
columns are stored as strings to avoid type conflicts with later values. Each commit label records the batch id and
the names of all extra columns, so data and schema changes are committed atomically and exactly once.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from pedalcast.sources.folders import Folder, scratch_scope, store
from pedalcast.sources.lines import infer_numeric_columns
from pedalcast.sources.stored import DatePartitionedTable, PartitionGranularity
from pedalcast.streaming.running_totals import start_stream

# Rows that need no merge are appended until a partition has this many fragments. The next write compacts it.
MAX_PIECES = 16


@dataclass(frozen=True)
class FileIngestSpec:
    """Defines how to ingest `lines`, a stream of the lines of complete files.

    `parse` converts a micro-batch into rows with the `layout` schema plus any extra string columns.
    `merge` computes the new contents of the affected partitions from the union of existing and incoming rows.
    If it is omitted, all rows are kept.
    """

    lines: DataFrame
    parse: Callable[[DataFrame], DataFrame]
    layout: StructType
    dated_by: str
    merge: Callable[[DataFrame], DataFrame] | None = None


class SchemaEvolvingTable:
    """Incrementally ingests files into a table in `folder`. See `IncrementalAggregator` for `every` and `grain`."""

    def __init__(
        self,
        spec: FileIngestSpec,
        folder: Folder,
        every: str | None = None,
        grain: PartitionGranularity | None = None,
    ):
        self._deliveries = spec
        self._folder = folder
        self._every = every
        grain = (
            grain or DatePartitionedTable(folder / "rows", spec.dated_by).stored_grain()
        )
        self.rows = DatePartitionedTable(
            folder / "rows", spec.dated_by, grain or ("day" if every else "month")
        )

    def start(self) -> StreamingQuery:
        """Start or resume the stream."""
        writer = self._deliveries.lines.writeStream.foreachBatch(self._take_in)
        return start_stream(writer, self._folder / "checkpoint", self._every)

    def run(self) -> DataFrame:
        """Start the stream, wait for it to terminate and return the table."""
        self.start().awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the table as of the last committed micro-batch.

        An extra column is cast to a numeric type if all its values are numeric, and otherwise remains a string.
        """
        _, extra_columns = self._last_write()
        return infer_numeric_columns(
            self.rows.read_or_empty(self._schema(extra_columns)), extra_columns
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id, known_columns = self._last_write()
        if last_batch_id == batch_id:
            return
        with scratch_scope():
            # Materialize lines so their ids are stable across passes. Whole files are cheaper to re-read than to materialize.
            incoming_df = store(
                self._deliveries.parse(
                    store(batch_df) if "line_id" in batch_df.columns else batch_df
                )
            )
            extra_columns = sorted(
                {*known_columns, *incoming_df.columns}
                - {*self._deliveries.layout.names}
            )
            affected_partitions = self.rows.partitions_of(incoming_df)
            merge = self._deliveries.merge
            fragment_counts = self.rows.pieces()
            append_partitions = {
                name
                for name in affected_partitions
                if not merge and fragment_counts.get(name, 0) < MAX_PIECES
            }
            existing_df = self.rows.read_partitions(
                {*affected_partitions} - append_partitions, self._schema(extra_columns)
            )
            combined_df = existing_df.unionByName(incoming_df, allowMissingColumns=True)
            commit_label = json.dumps([batch_id, extra_columns])
            self.rows.replace_partitions(
                merge(combined_df) if merge else combined_df,
                affected_partitions,
                commit_label,
                False,
                append_partitions,
            )

    def _last_write(self) -> tuple[int | None, list[str]]:
        return json.loads(self.rows.last_label() or "[null, []]")

    def _schema(self, extra_columns: list[str]) -> StructType:
        return StructType(
            [
                *self._deliveries.layout,
                *(StructField(name, StringType()) for name in extra_columns),
            ]
        )
