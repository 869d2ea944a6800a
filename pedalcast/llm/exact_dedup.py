"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., TODS 1979).

The index is a set of Parquet tables. `records` stores each row's normalised text and hash key. `directory` maps a key's
leading bits to a bucket, and doubles while any bucket overflows. Once it is too large to broadcast, each overflowing
slot is split further in `subdirectory` by the task that owns it. `buckets` has one entry per distinct text: a bucket
covers a key range, each task owns a range of buckets and writes them to its own files, and hash collisions are resolved
by chaining. Rows are processed with built-in Spark functions only.
"""

import json
import math
from collections import Counter
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    WHITESPACE,
    document_key,
    skew_join_groups,
    broadcast_if_small,
    select_one_row_per_document,
    text_or_empty,
)
from pedalcast.session import get_task_count
from pedalcast.sources.folders import Folder, store

KEY_BITS = 63
MAX_KEYS_PER_BUCKET = 8_192
# The first directory level has at most 2**20 slots. Buckets that need more bits use the second level.
FIRST_LEVEL_BITS = 20
# Keys with more rows than this are pre-aggregated before being shuffled to the partition that owns them.
HOT_KEY_ROWS = 32
# Metadata file that tells readers which key bits to use. It is written last, so it also acts as a completion marker.
BITS_METADATA_KEY = "bits"
# Bit offset of the writing task's partition id (the page) in a record id. Lower bits number the rows in that partition.
PAGE_BIT = 33


class HashDirectory(NamedTuple):
    """Directory holding the `local_depth` of each `depth`-bit `slot`, and of each `prefix` in an overflowing slot."""

    slots: DataFrame
    prefixes: DataFrame | None
    key_bits: int
    depth: int
    prefix_bits: int
    owners: int

    def address(self, keys: DataFrame) -> DataFrame:
        """Add the `bucket` of each `key`, identified by the lowest key in its range, and its `owner` partition."""
        first_level = F.broadcast(self.slots)
        with_depth = keys.withColumn(
            "slot", F.shiftright("key", self.key_bits - self.depth)
        ).join(first_level, "slot")
        if self.prefixes is not None:
            with_prefix = with_depth.withColumn(
                "prefix", F.shiftright("key", self.key_bits - self.prefix_bits)
            )
            second_level = broadcast_if_small(
                self.prefixes.withColumnRenamed("local_depth", "deeper")
            )
            with_depth = with_prefix.join(second_level, "prefix", "left")
            with_depth = with_depth.withColumn(
                "local_depth", F.coalesce("deeper", "local_depth")
            )
        unused_bits = f"{self.key_bits} - local_depth"
        bucket = F.expr(f"shiftleft(shiftright(key, {unused_bits}), {unused_bits})")
        partition_id = F.least(
            F.floor(bucket / 2.0**self.key_bits * self.owners), F.lit(self.owners - 1)
        ).cast("int")
        return with_depth.select(
            *keys.columns, bucket.alias("bucket"), partition_id.alias("owner")
        )


def mark_exact_copies(
    docs: DataFrame,
    index_dir: str | None = None,
    bucket_keys: int = MAX_KEYS_PER_BUCKET,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Flag exact duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Texts match if they are identical after removing ASCII whitespace; null is treated as empty. Each group keeps the
    row with the most characters, breaking ties by smallest id (nulls last). Exactly one row is kept even if rows are
    identical. Other columns are ignored. The digest is computed on the normalised text and is not used for matching.

    The index is written to `index_dir`, which must not already contain one, or to a scratch folder by default.
    """
    return _probe_buckets(*_build_index(docs, index_dir, bucket_keys, key_bits)).drop(
        *DOCUMENT_KEY_COLUMNS
    )


def drop_exact_duplicates(docs: DataFrame, index_dir: str | None = None) -> DataFrame:
    """Return the rows that `mark_exact_copies` keeps, with all columns and their original text."""
    flagged = _probe_buckets(
        *_build_index(docs, index_dir, MAX_KEYS_PER_BUCKET, KEY_BITS)
    )
    keep_flags = flagged.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.count("*").alias("count"), F.bool_or("kept").alias("kept")
    )
    return select_one_row_per_document(
        docs, store(keep_flags.filter("kept").drop("kept"))
    )


def find_in_index(docs: DataFrame, index_dir: str) -> DataFrame:
    """Look up each row in `index_dir`, returning its `doc_id`, an `indexed` flag and the matching text's `keep_id`.

    Use this to check new documents against an existing corpus. The directory identifies the bucket files to read, and
    their entries identify the record files to compare against; all other data files are skipped. Texts are compared
    byte for byte as in `mark_exact_copies`, and the index is not modified. Every row is looked up independently,
    including duplicates. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, index_dir)
    if not (folder / BITS_METADATA_KEY).exists():
        raise FileNotFoundError(f"{index_dir} holds no complete index")
    level_dirs = (folder / name for name in ("directory", "subdirectory"))
    level_tables = (
        spark.read.parquet(level_dir.path) if level_dir.exists() else None
        for level_dir in level_dirs
    )
    directory = HashDirectory(
        *level_tables, *json.loads(folder.read_note(BITS_METADATA_KEY))
    )

    probes = store(
        _build_records(docs, directory.key_bits).select(
            "doc_id", "record", "key", "content"
        )
    )
    probe_keys = store(directory.address(probes.groupBy("key").count()))
    entries = _read_from_manifest(folder, "buckets", probe_keys.select("owner")).select(
        "bucket", "key", "keep_id", "keep_record"
    )
    candidates = store(
        entries.join(broadcast_if_small(probe_keys), ["bucket", "key"]).drop(
            "bucket", "owner"
        )
    )
    records = _read_from_manifest(
        folder, "records", candidates.select(F.shiftright("keep_record", PAGE_BIT))
    )
    candidate_texts = records.select(
        F.col("record").alias("keep_record"), "content"
    ).join(broadcast_if_small(candidates), "keep_record")
    joined = skew_join_groups(
        probes, store(candidate_texts), ["key", "content"], "left"
    )
    return joined.select(
        "doc_id", F.isnotnull("keep_record").alias("indexed"), "keep_id"
    )


def grow_directory(
    key_counts: Mapping[int, int], prefix_bits: int, bucket_keys: int
) -> list[int]:
    """Return the local depth of each slot's bucket, given the key count per prefix of length `prefix_bits`.

    The directory doubles while any bucket overflows. Overflowing buckets split on the new bit, and the rest
    are referenced by twice as many slots as before.
    """
    local_depths = [0]
    for depth in range(prefix_bits):
        slot_counts = Counter()
        for prefix, count in key_counts.items():
            slot_counts[prefix >> (prefix_bits - depth)] += count
        if max(slot_counts.values(), default=0) <= bucket_keys:
            break
        local_depths = [
            local_depth + (slot_counts[slot] > bucket_keys)
            for slot, local_depth in enumerate(local_depths)
            for _ in (0, 1)
        ]
    return local_depths


def _build_index(
    docs: DataFrame, index_dir: str | None, bucket_keys: int, key_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Write the index and return its records and buckets tables."""
    if not 1 <= key_bits <= KEY_BITS:
        raise ValueError(f"key_bits must lie between 1 and {KEY_BITS}")
    folder = (
        Folder(docs.sparkSession, index_dir)
        if index_dir
        else Folder.scratch(docs.sparkSession)
    )
    records = store(_build_records(docs, key_bits), folder / "records")
    sort_key = F.struct(
        (-F.col("n_chars")).alias("shortness"),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        "record",
    )
    entries = records.select(
        "key", "content", sort_key.alias("best"), F.lit(1).cast("long").alias("count")
    )
    keys = store(_merge_entries(entries, "key"))
    directory = _build_directory(keys, folder, bucket_keys, key_bits)
    assigned_keys = directory.address(keys)

    # Fetch content only for keys with multiple rows, since the others need no comparison.
    shared_key_entries = skew_join_groups(
        entries.drop("count"),
        assigned_keys.filter(F.col("count") > 1).drop("best"),
        ["key"],
    )
    candidates = (
        store(shared_key_entries)
        .withColumnRenamed("count", "rivals")
        .withColumn("count", F.lit(1).cast("long"))
    )
    is_hot_key = F.col("rivals") > HOT_KEY_ROWS
    bucket_entries = (
        candidates.filter(~is_hot_key)
        .drop("rivals")
        .unionByName(
            _merge_entries(
                candidates.filter(is_hot_key), "owner", "bucket", "key", "content"
            )
        )
        .unionByName(
            assigned_keys.filter(F.col("count") == 1), allowMissingColumns=True
        )
    )
    buckets = store(
        _build_buckets(bucket_entries, directory.owners), folder / "buckets"
    )
    if index_dir:
        _write_manifest(folder, "records", records, F.shiftright("record", PAGE_BIT))
        _write_manifest(folder, "buckets", buckets, F.col("owner"))
        folder.write_note(BITS_METADATA_KEY, json.dumps(directory[2:]))
    return records, buckets


def _write_manifest(
    folder: Folder, name: str, df: DataFrame, partition_id: Column
) -> None:
    """Write a manifest mapping each `partition_id` of a table to its data files."""
    store(
        df.select(partition_id.alias("part"), "_metadata.file_name").distinct(),
        folder / f"files_of_{name}",
    )


def _read_from_manifest(
    folder: Folder, name: str, partition_ids: DataFrame
) -> DataFrame:
    """Read only the files that a table's manifest lists for `partition_ids`."""
    reader = folder.spark.read
    matching_files = reader.parquet((folder / f"files_of_{name}").path).join(
        partition_ids.toDF("part").distinct(), "part"
    )
    paths = [(folder / name / row.file_name).path for row in matching_files.collect()]
    return (
        reader.parquet(*paths)
        if paths
        else reader.parquet((folder / name).path).limit(0)
    )


def _build_records(docs: DataFrame, key_bits: int) -> DataFrame:
    content = reduce(
        lambda text, char: F.replace(text, F.lit(char)), WHITESPACE, text_or_empty()
    )
    n_chars = F.length(text_or_empty()).alias("n_chars")
    normalised = docs.select(
        "doc_id", *document_key(docs), n_chars, content.cast("binary").alias("content")
    )
    return normalised.withColumns(
        {
            "record": F.monotonically_increasing_id(),
            "key": F.shiftrightunsigned(F.xxhash64("content"), 64 - key_bits),
            "text_sha256": F.sha2("content", 256),
        }
    )


def _merge_entries(entries: DataFrame, *by: str) -> DataFrame:
    return entries.groupBy(*by).agg(
        F.min("best").alias("best"), F.sum("count").alias("count")
    )


def _build_directory(
    keys: DataFrame, folder: Folder, bucket_keys: int, key_bits: int
) -> HashDirectory:
    """Write a hash directory in which each bucket holds at most `bucket_keys` of the distinct `keys`."""
    # Keys are uniformly distributed, so three bits beyond an even split almost always suffice for the largest bucket.
    for prefix_bits in range(
        min(math.ceil(keys.count() / bucket_keys).bit_length() + 3, key_bits),
        key_bits + 1,
    ):
        prefix_counts = store(
            keys.groupBy(
                F.shiftright("key", key_bits - prefix_bits).alias("prefix")
            ).count()
        )
        slot_bits = min(prefix_bits, FIRST_LEVEL_BITS)
        slot = F.shiftright("prefix", prefix_bits - slot_bits).alias("slot")
        slot_stats = (
            prefix_counts.groupBy(slot)
            .agg(F.sum("count").alias("keys"), F.max("count").alias("fullest"))
            .toArrow()
        )
        if max(slot_stats["fullest"].to_pylist(), default=0) <= bucket_keys:
            break
    key_counts = dict(
        zip(slot_stats["slot"].to_pylist(), slot_stats["keys"].to_pylist())
    )
    local_depths = grow_directory(key_counts, slot_bits, bucket_keys)
    global_depth = len(local_depths).bit_length() - 1
    exploded_depths = F.posexplode(
        F.from_json(F.lit(str(local_depths)), "array<int>")
    ).alias("slot", "local_depth")
    slots = store(
        keys.sparkSession.range(1, numPartitions=1).select(exploded_depths),
        folder / "directory",
    )
    prefixes = None

    if max(key_counts.values(), default=0) > bucket_keys:
        # A prefix's bucket splits once for each overflowing key range that contains it.
        ancestor_windows = (
            Window.partitionBy("slot", F.shiftright("prefix", bits + 1))
            for bits in range(prefix_bits - global_depth)
        )
        local_depth = global_depth + sum(
            (F.sum("count").over(window) > bucket_keys).cast("int")
            for window in ancestor_windows
        )
        prefix_depths = (
            prefix_counts.select("*", slot)
            .repartition("slot")
            .select("prefix", local_depth.alias("local_depth"))
        )
        prefixes = store(
            prefix_depths.filter(F.col("local_depth") > global_depth),
            folder / "subdirectory",
        )
    num_partitions = min(
        2 ** (global_depth if prefixes is None else prefix_bits),
        get_task_count(keys.sparkSession),
    )
    return HashDirectory(
        slots, prefixes, key_bits, global_depth, prefix_bits, num_partitions
    )


def _build_buckets(entries: DataFrame, num_partitions: int) -> DataFrame:
    """Partition entries by `owner`, merge those with identical content and chain hash collisions, in one shuffle."""
    partitioned = entries.repartitionById(num_partitions, "owner")
    chain_window = Window.partitionBy("owner", "bucket", "key")
    chained = _merge_entries(
        partitioned, "owner", "bucket", "key", "content"
    ).withColumns(
        {
            "link": F.row_number().over(chain_window.orderBy("content")),
            "chain_length": F.count("*").over(chain_window),
        }
    )
    return chained.select(
        "owner",
        "bucket",
        "key",
        "link",
        "chain_length",
        F.when(F.col("chain_length") > 1, F.col("content")).alias("content"),
        F.col("best.doc_id").alias("keep_id"),
        F.col("best.record").alias("keep_record"),
        "count",
    )


def _probe_buckets(records: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join each record to its bucket entry by key, comparing content only for keys with hash collisions."""
    is_collision_free = F.col("chain_length") == 1
    entry_columns = ["keep_id", "keep_record", "count"]
    matched_by_key = skew_join_groups(
        records.drop("content"),
        buckets.filter(is_collision_free).select("key", *entry_columns),
        ["key"],
    )
    collisions = buckets.filter(~is_collision_free).select(
        "key", "content", *entry_columns
    )
    matched = matched_by_key.unionByName(
        skew_join_groups(records, collisions, ["key", "content"]).drop("content")
    )
    is_kept = (F.col("record") == F.col("keep_record")).alias("kept")
    return matched.select(
        "doc_id",
        "keep_id",
        F.col("count").alias("group_size"),
        is_kept,
        "text_sha256",
        *DOCUMENT_KEY_COLUMNS,
    )
