"""Pairwise fingerprint comparison within buckets, tiled to bound task size regardless of bucket skew."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.batches import chunk_by_budget, align_batches_to_groups
from pedalcast.llm.frames import skew_join_groups
from pedalcast.session import get_task_count
from pedalcast.sources.folders import store

MAX_ROWS_PER_PART = 1_024
PAIRS_PER_CHUNK = 2**21

TileComparator = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def signed(bits: int) -> int:
    """Reinterpret an unsigned 64-bit value as a signed Spark long."""
    return bits - (bits >> 63 << 64)


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def compare_in_tiles(
    fingerprints: DataFrame,
    masks: list[int],
    comparator: TileComparator,
    schema: str,
    rows_per_part: int = MAX_ROWS_PER_PART,
) -> DataFrame:
    """Run `comparator` on tiles covering every pair of distinct fingerprints that match under one of `masks`.

    Each mask defines a hash `table` that buckets fingerprints by their masked bits. A bucket larger than
    `rows_per_part` is split into parts, with one tile per part and per pair of parts; any other bucket is one tile.
    `comparator` receives a batch of complete tiles and the tile index of each row.
    """
    tables = F.posexplode(
        F.array(*(F.lit(signed(mask)).cast("long") for mask in masks))
    ).alias("table", "mask")
    entries = fingerprints.select("*", tables).withColumn(
        "bucket", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    skewed_buckets = store(
        entries.groupBy("table", "bucket")
        .count()
        .filter(F.col("count") > rows_per_part)
    )

    num_parts = F.coalesce(F.ceil(F.col("count") / rows_per_part), F.lit(1))
    replicated = (
        skew_join_groups(entries, skewed_buckets, ["table", "bucket"], "left")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), num_parts))
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), num_parts - 1)))
    )
    tile = F.least("part", "other_part") * num_parts + F.greatest("part", "other_part")
    side = F.signum(F.col("part") - F.col("other_part")).cast("byte")
    key_columns = ["bucket", "table", "tile"]
    tiled = replicated.select(
        *fingerprints.columns, "bucket", "table", tile.alias("tile"), side.alias("side")
    )

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, bounds in align_batches_to_groups(batches, *key_columns):
            sizes = np.diff(bounds)
            for first, last in chunk_by_budget(
                sizes * (sizes - 1) // 2, PAIRS_PER_CHUNK
            ):
                tile_indices = np.repeat(np.arange(last - first), sizes[first:last])
                yield comparator(
                    rows.slice(bounds[first], len(tile_indices)), tile_indices
                )

    partitioned = tiled.repartition(
        get_task_count(fingerprints.sparkSession), *key_columns
    ).sortWithinPartitions(*key_columns)
    return partitioned.mapInArrow(compare_partition, schema)


def iter_equal_key_pairs(
    keys: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs i < j with equal values in the sorted `keys`, in chunks of at most `len(keys)` pairs.

    In a two-part tile, only rows from opposite `sides` are paired, since each part also has its own tile.
    """
    left = np.arange(len(keys))
    for step in range(1, len(keys)):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            return
        paired_left = left[sides[left] + sides[left + step] == 0]
        yield paired_left, paired_left + step
