"""SimHash fingerprints (Charikar, STOC 2002) and near-duplicate search via permuted tables (Manku et al., WWW 2007)."""

import math
from collections.abc import Callable
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pedalcast.llm.batches import each_value
from pedalcast.llm.frames import carried, skew_join_groups, restore_columns
from pedalcast.llm.tiles import (
    MAX_ROWS_PER_PART,
    compare_in_tiles,
    iter_equal_key_pairs,
)
from pedalcast.sources.folders import store

FINGERPRINT_BITS = 64
HASH_SEED = 42
TERM_BATCH_SIZE = 2**14
# Estimated cost of shuffling and sorting one table entry, measured in pairwise comparisons.
PAIRS_PER_ENTRY = 64


def damped(counts: np.ndarray) -> np.ndarray:
    """Return log-scaled term weights (+1 per doubling of the count), so repeated phrases do not dominate a text."""
    return np.frexp(counts)[1]


def simhash(
    text: Column,
    shingle_size: int = 2,
    weigh: Callable[[np.ndarray], np.ndarray] | None = damped,
) -> Column:
    """Compute the 64-bit SimHash of a full text. Fingerprints of similar texts differ in only a few bits.

    Terms are shingles of `shingle_size` words, split on ASCII whitespace, with A-Z lowercased and joined by spaces;
    a shorter text forms a single term. Each output bit is a weighted majority vote over the terms' XXH64 hashes.
    `weigh` maps term counts to integer weights; if it is None, every occurrence has weight 1. Ties resolve to 0,
    so a null or blank text has fingerprint 0. The result is deterministic for a given text.
    """
    if shingle_size < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprint(content: bytes) -> bytes:
        words = content.lower().split()
        terms = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_size, len(words)))
                )
            ),
        )
        hashes = np.fromiter(map(xxh64_intdigest, terms, repeat(HASH_SEED)), "<u8")
        if weigh is None:
            return _weighted_majority_bits(hashes, np.ones(len(hashes)))
        hashes, counts = np.unique(hashes, return_counts=True)
        return _weighted_majority_bits(hashes, weigh(counts).astype(float))

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(compute_fingerprint, each_value(texts))), "<i8")
        )

    return fingerprints(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def find_near_pairs(
    df: DataFrame,
    radius: int = 3,
    key_blocks: int | None = None,
    part_rows: int = MAX_ROWS_PER_PART,
) -> DataFrame:
    """Return each pair of distinct `fingerprint` values within `radius` bits once, as `low`, `high` and `distance`.

    Null fingerprints and other columns are ignored. See `block_masks` for `key_blocks`, which by default
    is chosen from the number of fingerprints.
    """
    fingerprints = store(
        df.select(F.col("fingerprint").cast("long")).dropna().distinct()
    )
    masks = _resolve_masks(fingerprints, radius, key_blocks)

    def find_batch_pairs(entries: pa.RecordBatch, tiles: np.ndarray) -> pa.RecordBatch:
        pairs = entries["fingerprint"].to_numpy()[
            _find_matching_pairs(entries, tiles, masks, radius)
        ]
        distance = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)).astype(
            np.int32
        )
        return pa.record_batch(
            {"low": pairs.min(axis=0), "high": pairs.max(axis=0), "distance": distance}
        )

    return compare_in_tiles(
        fingerprints,
        masks,
        find_batch_pairs,
        "low long, high long, distance int",
        part_rows,
    )


def count_near_duplicates(
    df: DataFrame,
    radius: int = 3,
    key_blocks: int | None = None,
    part_rows: int = MAX_ROWS_PER_PART,
) -> DataFrame:
    """Add `near_rows`, the number of other rows whose `fingerprint` is within `radius` bits, without shuffling pairs.

    Duplicate rows count each other, and a null fingerprint gives null. Other columns are preserved, except that
    an existing `near_rows` column is replaced. `df` is scanned twice.
    """
    keyed = df.select(carried(), F.col("fingerprint").cast("long"))
    fingerprint_counts = store(
        keyed.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(F.count("*").alias("rows"))
    )
    masks = _resolve_masks(fingerprint_counts, radius, key_blocks)

    def count_batch_matches(
        entries: pa.RecordBatch, tiles: np.ndarray
    ) -> pa.RecordBatch:
        pair_indices = _find_matching_pairs(entries, tiles, masks, radius)
        match_counts = np.zeros(len(entries), np.int64)
        np.add.at(
            match_counts, pair_indices, entries["rows"].to_numpy()[pair_indices[::-1]]
        )
        return pa.record_batch(
            {"fingerprint": entries["fingerprint"], "near": match_counts}
        ).filter(match_counts > 0)

    totals = store(
        compare_in_tiles(
            fingerprint_counts,
            masks,
            count_batch_matches,
            "fingerprint long, near long",
            part_rows,
        )
        .unionByName(
            fingerprint_counts.withColumn("near", F.col("rows") - 1),
            allowMissingColumns=True,
        )
        .groupBy("fingerprint")
        .agg(F.sum("near").alias("near"), F.sum("rows").alias("count"))
    )
    return restore_columns(
        skew_join_groups(keyed, totals, ["fingerprint"], "left"),
        near_rows=F.col("near"),
    )


def block_masks(radius: int, key_blocks: int) -> list[int]:
    """Return each permuted table's key mask: one per combination of `key_blocks` out of `radius + key_blocks` blocks.

    Fingerprints within the radius differ in at most `radius` blocks, so they share a key in at least one table.
    More key blocks produce more tables with smaller buckets, without changing the search result.
    """
    num_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or num_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"cannot search a radius of {radius} with {key_blocks} key blocks"
        )
    boundaries = [
        2 ** (FINGERPRINT_BITS * block // num_blocks) for block in range(num_blocks + 1)
    ]
    return [
        sum(selected_masks)
        for selected_masks in combinations(
            [high - low for low, high in pairwise(boundaries)], key_blocks
        )
    ]


def choose_key_blocks(num_fingerprints: int, radius: int) -> int:
    """Return the number of key blocks that minimises the total cost of building tables and comparing within buckets.

    With a fixed number, comparisons would grow quadratically with corpus size. A single block is avoided because
    its key is short, so fingerprints of related texts can skew its buckets more than random ones would.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the radius must lie between 0 and {FINGERPRINT_BITS - 1}")

    def estimate_cost(key_blocks: int) -> float:
        rows_per_bucket = num_fingerprints / 2 ** (
            FINGERPRINT_BITS * key_blocks / (radius + key_blocks)
        )
        return math.comb(radius + key_blocks, key_blocks) * (
            PAIRS_PER_ENTRY + rows_per_bucket / 2
        )

    return min(range(2, FINGERPRINT_BITS - radius + 1), key=estimate_cost, default=1)


def _resolve_masks(
    fingerprints: DataFrame, radius: int, key_blocks: int | None
) -> list[int]:
    return block_masks(
        radius,
        (
            choose_key_blocks(fingerprints.count(), radius)
            if key_blocks is None
            else key_blocks
        ),
    )


def _find_matching_pairs(
    entries: pa.RecordBatch, tiles: np.ndarray, masks: list[int], radius: int
) -> np.ndarray:
    """Return the row indices of pairs within the radius. Each pair is emitted only by the first table it matches in."""
    fingerprints = entries["fingerprint"].to_numpy().view(np.uint64)
    table_ids = entries["table"].to_numpy()
    key_masks = np.array(masks, np.uint64)
    pair_indices = [np.empty((2, 0), np.intp)]
    for left, right in iter_equal_key_pairs(tiles, entries["side"].to_numpy()):
        differing_bits = fingerprints[left] ^ fingerprints[right]
        matches = np.flatnonzero(np.bitwise_count(differing_bits) <= radius)
        matches = matches[
            ((differing_bits[matches, None] & key_masks) == 0).argmax(axis=1)
            == table_ids[left[matches]]
        ]
        pair_indices.append(np.array([left[matches], right[matches]]))
    return np.hstack(pair_indices)


def _weighted_majority_bits(hashes: np.ndarray, weights: np.ndarray) -> bytes:
    """Return eight bytes in which a bit is set if the hashes with that bit set hold over half the total weight."""
    bit_weights = np.zeros(FINGERPRINT_BITS)
    for start in range(0, len(hashes), TERM_BATCH_SIZE):
        batch = slice(start, start + TERM_BATCH_SIZE)
        bit_weights += weights[batch] @ np.unpackbits(
            hashes[batch].view(np.uint8)
        ).reshape(-1, FINGERPRINT_BITS)
    return np.packbits(2 * bit_weights > weights.sum()).tobytes()
