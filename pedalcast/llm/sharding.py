"""Size-balanced sharding that keeps groups of rows together.

Uses longest-processing-time-first scheduling (Graham, SIAM J. Applied Mathematics 1969): in descending size order,
each group is assigned to the least-loaded shard. Groups of equal size are interchangeable, so the scheduler needs
only the number of groups per size. For a total size of n, there are fewer than sqrt(2n) + 1 distinct sizes.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.batches import each_value
from pedalcast.llm.frames import (
    carried,
    skew_join_groups,
    restore_columns,
    with_running_total,
)
from pedalcast.operators.sampling import SEED
from pedalcast.sources.folders import store

SCHEDULE_SCHEMA = "size long, count long, shards array<int>, ends array<long>"


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size_col: Column,
    group_col: Column,
    seed: int = SEED,
) -> DataFrame:
    """Add each row's zero-based `shard` and its `slot` in that shard, consecutive from 0 in `doc_id` hash order.

    Rows with the same `group_col`, a short value such as a digest, share a shard; nulls form one group. A null or
    negative `size_col` counts as 0, and duplicate rows each get a slot. Ties in load go to the lowest-numbered
    shard. Other columns are preserved unless their names collide with an output column.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    group_key = F.to_json(F.array(group_col))
    keyed_rows = store(
        df.select(
            carried(),
            group_key.alias("group_key"),
            F.greatest(size_col.cast("long"), F.lit(0)).alias("row_size"),
            F.xxhash64(F.lit(seed), "doc_id", group_key).alias("lot"),
        )
    )
    groups = store(
        keyed_rows.groupBy("group_key").agg(
            F.sum("row_size").alias("size"), F.count("*").alias("members")
        )
    )
    schedule = store(_build_schedule(groups.groupBy("size").count(), num_shards))

    ranked_groups = with_running_total(
        groups.withColumn("lot", F.xxhash64("group_key")), ["size"], F.lit(1), "turn"
    )
    shard = F.get("shards", F.size(F.filter("ends", lambda end: end <= F.col("turn"))))
    scheduled = skew_join_groups(ranked_groups, schedule, ["size"])
    group_shards = store(
        scheduled.select(
            "group_key", shard.alias("shard"), F.col("members").alias("count")
        )
    )
    sharded = with_running_total(
        skew_join_groups(keyed_rows, group_shards, ["group_key"]),
        ["shard"],
        F.lit(1),
        "slot",
    )
    return restore_columns(sharded, shard=F.col("shard"), slot=F.col("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to the new directory `path`. File name order follows `slot` in each shard."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def assign_to_least_loaded(
    heap: list[tuple[int, int]], group_size: int, num_groups: int
) -> Counter:
    """Assign equal-sized groups greedily, updating the `(load, shard)` min-heap, and return the count per shard.

    Equivalent to assigning the groups one at a time, but the cost depends only on the number of shards: shards
    below the load level these groups can raise them to first receive, in bulk, all groups that fit under it.
    """
    underloaded, total_load = [], group_size * num_groups
    while (
        heap
        and group_size
        and num_groups > len(heap) + len(underloaded)
        and heap[0][0] * len(underloaded) < total_load
    ):
        underloaded.append(heapq.heappop(heap))
        total_load += underloaded[-1][0]
    group_counts = Counter(
        {
            shard: (total_load // len(underloaded) - load) // group_size
            for load, shard in underloaded
        }
    )
    for load, shard in underloaded:
        heapq.heappush(heap, (load + group_size * group_counts[shard], shard))
    if not group_size:
        group_counts[heap[0][1]] = num_groups
    for _ in range(num_groups - group_counts.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + group_size, shard))
        group_counts[shard] += 1
    return +group_counts


def _build_schedule(size_counts: DataFrame, num_shards: int) -> DataFrame:
    """For each group size, return the assigned `shards` and their cumulative group counts (`ends`)."""

    def schedule_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = [(0, shard) for shard in range(num_shards)]
        for batch in batches:
            allocations = [
                assign_to_least_loaded(heap, size, count)
                for size, count in zip(*map(each_value, batch.columns))
            ]
            shard_ids = pa.array(
                [list(allocation) for allocation in allocations], pa.list_(pa.int32())
            )
            ends = pa.array(
                [list(accumulate(allocation.values())) for allocation in allocations],
                pa.list_(pa.int64()),
            )
            yield batch.append_column("shards", shard_ids).append_column("ends", ends)

    return (
        size_counts.repartition(1)
        .sortWithinPartitions(F.desc("size"))
        .mapInArrow(schedule_batches, SCHEDULE_SCHEMA)
    )
