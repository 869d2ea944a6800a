"""Exact incremental aggregation of a stream into a persisted table.

Counts can arrive months late and must not be dropped, so a watermark cannot be used and Spark's aggregation
state would grow without bound. The persisted table holds the state instead: each micro-batch is merged into
the partitions it affects. Writes are labelled with the batch id, which makes replays after a restart
idempotent. The checkpoint is stored in the same folder as the tables, and they are only valid together.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pedalcast.operators.gold import sum_by_key
from pedalcast.session import cached, empty_dataframe
from pedalcast.sources.count_files import exclude_unreadable_files
from pedalcast.sources.folders import Folder
from pedalcast.sources.stored import DatePartitionedTable, PartitionGranularity

# Up to this many table partitions, each task writes a file to every partition. Above it, rows are shuffled first.
PARTITIONS_PER_TASK = 100


def start_stream(
    writer: DataStreamWriter, checkpoint: Folder, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval `every`. If it is None, process all available input and stop."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        writer.option("checkpointLocation", checkpoint.path).trigger(**trigger).start()
    )


@dataclass(frozen=True)
class LiveTable:
    """Defines a table that sums the numeric columns of the `terms` stream by `key`, with an optional `view` on top.

    `dated_by` is the date or timestamp column in the key. A view must derive each day's rows from that day's sums only.
    Rows in `terms` are excluded if their `file_name` appears in the same micro-batch of the `unreadable` stream.
    """

    terms: DataFrame
    unreadable: DataFrame | None
    key: Sequence[str]
    dated_by: str
    view: Callable[[DataFrame], DataFrame] | None = None


class IncrementalAggregator:
    """Incrementally maintains a `LiveTable` in `folder`.

    Each micro-batch overwrites whole partitions. The partition granularity, `grain`, is fixed by the first run. It defaults
    to daily for long-running streams, whose batches are small, and to monthly for streams that run occasionally to catch up.
    """

    def __init__(
        self,
        table: LiveTable,
        folder: Folder,
        every: str | None = None,
        grain: PartitionGranularity | None = None,
    ):
        self._table = table
        self._folder = folder
        self._every = every
        self._schema = sum_by_key(table.terms.drop("file_name"), table.key).schema
        grain = (
            grain
            or DatePartitionedTable(folder / "totals", table.dated_by).stored_grain()
            or ("day" if every else "month")
        )
        self.totals = DatePartitionedTable(folder / "totals", table.dated_by, grain)
        self.published = (
            DatePartitionedTable(folder / "published", table.dated_by, grain)
            if table.view
            else self.totals
        )

    def start(self) -> StreamingQuery:
        """Start or resume the stream with trigger interval `every` (e.g. "1 minute"), or run until caught up if unset."""
        terms_df = self._table.terms
        unreadable_df = self._table.unreadable
        if unreadable_df is None:
            stream_df = terms_df.drop("file_name")
        else:
            stream_df = terms_df.unionByName(
                unreadable_df.withColumn("faults", F.lit(1)), allowMissingColumns=True
            )
        return start_stream(
            stream_df.writeStream.foreachBatch(self._take_in),
            self._folder / "checkpoint",
            self._every,
        )

    def run(self) -> DataFrame:
        """Start the stream, wait for it to terminate and return the table."""
        self.start().awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""
        empty_df = empty_dataframe(self._folder.spark, self._schema)
        return self.published.read_or_empty(
            (self._table.view(empty_df) if self._table.view else empty_df).schema
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the totals, caching its sums so that the batch is scanned only once."""
        has_unreadable_stream = self._table.unreadable is not None
        group_columns = (
            [*self._table.key, "file_name"]
            if has_unreadable_stream
            else self._table.key
        )
        with cached(sum_by_key(batch_df, group_columns)) as sums_df:
            if has_unreadable_stream:
                sums_df = exclude_unreadable_files(
                    sums_df, sums_df.filter(F.col("faults") > 0).select("file_name")
                )
            self._add(sums_df.select(self._schema.names), f"batch{batch_id}")

    def _add(self, sums_df: DataFrame, commit_label: str) -> None:
        affected_partitions = self.totals.partitions_of(sums_df)
        if not affected_partitions:
            return
        skip_shuffle = len(affected_partitions) <= PARTITIONS_PER_TASK
        if self.totals.last_label() != commit_label:
            # A series has one row per day or hour. Co-locating them improves compression in downstream files and shuffles.
            series_columns = [
                name for name in self._table.key if name != self._table.dated_by
            ] or self._table.key
            combined_df = (
                self.totals.read_partitions(affected_partitions, self._schema)
                .unionByName(sums_df)
                .repartition(*series_columns)
            )
            self.totals.replace_partitions(
                sum_by_key(combined_df, self._table.key),
                affected_partitions,
                commit_label,
                skip_shuffle,
            )
        if self.published.last_label() != commit_label:
            view_df = self._table.view(
                self.totals.read_partitions(affected_partitions, self._schema)
            )
            self.published.replace_partitions(
                view_df, affected_partitions, commit_label, skip_shuffle
            )
