"""Bin-pack document pieces into as few training sequences as possible.

Pieces are hashed into partitions of bounded size, and each partition is packed by best-fit decreasing. A lower bound
from dual feasible functions (Fekete and Schepers, Mathematical Programming 2001) identifies the partitions that are
provably optimal. In the other partitions, full sequences are kept and the rest are reshuffled and repacked.
"""

import math
from bisect import bisect_left, insort
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.llm.frames import (
    carried,
    is_broadcastable,
    broadcast_if_small,
    restore_columns,
)
from pedalcast.session import get_task_count
from pedalcast.sources.folders import store

PIECES_PER_PARTITION = 50_000
REPACK_ROUNDS = 3
NUM_DUAL_FEASIBLE_FUNCTIONS = 20
PLACEMENT_SCHEMA = "item long, length long, sequence_id long, offset long, free long, partition int, gap long, saved long"


def pack(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    repack_rounds: int = REPACK_ROUNDS,
) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` based on its `length`, so that no sequence exceeds `capacity`.

    `gap` is the number of sequences above the lower bound in the row's final partition; 0 means provably optimal.
    Duplicate rows are placed separately, a null length counts as 0, and a negative or oversized length is an error.
    Other columns are preserved unless their names collide with an output column. Only lengths go through the packing
    step. Which rows share a sequence depends on how `pieces` is partitioned.
    """
    items = _with_item_ids(pieces)
    placements, _ = _compute_placements(
        items, capacity, pieces_per_partition, repack_rounds
    )
    joined = items.join(broadcast_if_small(placements), "item")
    return restore_columns(
        joined,
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
        gap=F.col("gap"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its token `ids` and the `doc_ids` and `offsets` of its pieces."""
    return _assemble(packed, "sequence_id")


def pack_and_assemble(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    repack_rounds: int = REPACK_ROUNDS,
) -> DataFrame:
    """Combine `pack` and `assemble_sequences`, shuffling the token ids once instead of twice.

    If the placements are too large to broadcast, they are co-located with the token ids in each piece's initial
    partition, and sequences are assembled there. Only sequences that span several initial partitions after repacking
    are shuffled again.
    """
    items = _with_item_ids(pieces.select("doc_id", "length", "ids"))
    placements, num_partitions = _compute_placements(
        items, capacity, pieces_per_partition, repack_rounds
    )
    payloads = items.select("item", "carried.*")
    if is_broadcastable(placements):
        return assemble_sequences(payloads.join(F.broadcast(placements), "item"))

    initial_partition = _hash_partition("item", num_partitions, deal=0)
    sequence_window = Window.partitionBy("sequence_id")
    flagged_placements = placements.withColumn(
        "exchanged",
        F.min(initial_partition).over(sequence_window)
        != F.max(initial_partition).over(sequence_window),
    )
    unioned = payloads.unionByName(
        flagged_placements.drop("gap"), allowMissingColumns=True
    ).withColumn("home", initial_partition)
    agg_exprs = [
        F.first(name, ignorenulls=True).alias(name)
        for name in unioned.drop("home", "item").columns
    ]
    joined = (
        unioned.repartitionById(num_partitions, "home")
        .groupBy("home", "item")
        .agg(*agg_exprs)
    )
    local_sequences = _assemble(joined.filter("NOT exchanged"), "home", "sequence_id")
    return local_sequences.unionByName(assemble_sequences(joined.filter("exchanged")))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece, in order, to the fullest sequence with enough remaining capacity.

    Return each piece's sequence, identified by the index of its first piece, and its offset in that sequence.
    """
    free_sizes = []
    sequences_by_free_size = {}
    sequence_ids = []
    offsets = []
    for index, length in enumerate(lengths.tolist()):
        best_fit_index = bisect_left(free_sizes, length)
        if best_fit_index == len(free_sizes):
            free_size, sequence_id = capacity, index
        else:
            free_size = free_sizes[best_fit_index]
            sequence_id = sequences_by_free_size[free_size].pop()
            if not sequences_by_free_size[free_size]:
                del free_sizes[best_fit_index], sequences_by_free_size[free_size]
        sequence_ids.append(sequence_id)
        offsets.append(capacity - free_size)
        if free_size - length not in sequences_by_free_size:
            insort(free_sizes, free_size - length)
        sequences_by_free_size.setdefault(free_size - length, []).append(sequence_id)
    return np.array(sequence_ids, np.int64), np.array(offsets, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack `lengths`.

    A dual feasible function maps sizes so that pieces that fit together still do, so the mapped total gives a valid
    bound. The functions used here drop pieces below a threshold, count pieces that leave less free space than the
    threshold as a full sequence, and either keep the other sizes unchanged or round them with a uniform step function.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    large_counts = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    size_mappings = [sizes]
    for num_steps in range(1, NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        step, remainder = np.divmod((num_steps + 1) * sizes, capacity)
        size_mappings.append(
            np.where(remainder == 0, num_steps * sizes, step * capacity)
        )
    bound = min(len(lengths), 1)
    for mapped_sizes in size_mappings:
        prefix_sums = np.concatenate([[0], np.cumsum(mapped_sizes * counts)])
        medium_totals = prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        bound = max(
            bound,
            int((large_counts - (-medium_totals // mapped_sizes[capacity])).max()),
        )
    return bound


def _with_item_ids(pieces: DataFrame) -> DataFrame:
    length = F.zeroifnull(F.col("length").cast("long")).alias("length")
    return store(
        pieces.select(carried(), F.monotonically_increasing_id().alias("item"), length)
    )


def _compute_placements(
    items: DataFrame, capacity: int, pieces_per_partition: int, repack_rounds: int
) -> tuple[DataFrame, int]:
    """Return the placement of each `item` and the number of partitions used in the first round."""
    num_items, num_invalid = items.agg(
        F.count("*"), F.count_if(~F.col("length").between(0, capacity))
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have a length outside 0 to {capacity}")

    # Start with each piece in its own sequence.
    pending = items.select(
        "item",
        "length",
        F.col("item").alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    is_improvable = (F.col("gap") > 0) & (F.col("free") > 0)
    finalized = []
    partition_counts = []
    for round_index in range(repack_rounds + 1):
        partition_counts.append(max(1, math.ceil(num_items / pieces_per_partition)))
        placements = store(
            _repack(pending, capacity, partition_counts[round_index], round_index)
        )
        finalized.append(placements.filter(~is_improvable))
        pending = placements.filter(is_improvable)
        num_items, num_improvable_partitions, max_saved = placements.agg(
            F.count_if(is_improvable),
            F.count_distinct(F.when(is_improvable, F.col("partition"))),
            F.max("saved"),
        ).first()
        if num_improvable_partitions < 2 or not max_saved:
            break
    return (
        reduce(DataFrame.unionByName, finalized, pending).select(
            "item", "sequence_id", "offset", "gap"
        ),
        partition_counts[0],
    )


def _hash_partition(key_column: str, num_partitions: int, deal: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(deal), key_column), F.lit(num_partitions)).cast(
        "int"
    )


def _assemble(packed: DataFrame, *group_columns: str) -> DataFrame:
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy(*group_columns)
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _repack(
    pending: DataFrame, capacity: int, num_partitions: int, deal: int
) -> DataFrame:
    """Hash-partition by sequence, salted with the round index `deal`, and repack each partition.

    A partition keeps its existing placements unless repacking reduces its sequence count.
    """

    def repack_partition(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids, lengths, sequence_ids, offsets = (
            table[name].to_numpy()
            for name in ("item", "length", "sequence_id", "offset")
        )
        first_item_indices, new_offsets = best_fit(lengths, capacity)
        num_saved = max(
            len(np.unique(sequence_ids)) - len(np.unique(first_item_indices)), 0
        )
        if num_saved:
            sequence_ids = item_ids[first_item_indices]
            offsets = new_offsets
        unique_ids, sequence_indices = np.unique(sequence_ids, return_inverse=True)
        free_sizes = (
            capacity
            - np.bincount(sequence_indices, lengths).astype(np.int64)[sequence_indices]
        )
        gap = len(unique_ids) - lower_bound(lengths, capacity)
        placements = {
            "item": item_ids,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "free": free_sizes,
        }
        partition_stats = {
            "partition": table["partition"],
            "gap": np.full(len(sequence_ids), gap),
            "saved": np.full(len(sequence_ids), num_saved),
        }
        return pa.table(placements | partition_stats)

    partition_id = _hash_partition("sequence_id", num_partitions, deal)
    with_partition_ids = pending.select(
        "item", "length", "sequence_id", "offset", partition_id.alias("partition")
    )
    num_tasks = min(num_partitions, get_task_count(pending.sparkSession))
    return (
        with_partition_ids.repartitionById(num_tasks, "partition")
        .groupBy("partition")
        .applyInArrow(repack_partition, PLACEMENT_SCHEMA)
    )
