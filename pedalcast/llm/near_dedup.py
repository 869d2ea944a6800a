"""SimHash near-duplicate detection using an inverted index of positional bytes with count filtering.

Fingerprints within Hamming distance d match in at least 8 - d byte positions. The index has a posting list of
fingerprints for each (position, byte). Pairs that share enough posting lists are verified by exact Hamming
distance, and each task emits only a spanning forest of the resulting edges.

Each posting list holds 1/256 of the corpus, so a single global index would generate a quadratic number of
candidate pairs. The index is therefore sharded on several byte positions at once, using enough combinations that
every pair with enough matches shares a shard. The bytes of the shard key count towards a pair's matches.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.components import connected_components, local_connected_components
from pedalcast.llm.fingerprints import simhash
from pedalcast.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    repartition_if_small,
    skew_join_groups,
    broadcast_if_small,
    select_one_row_per_document,
    text_or_empty,
)
from pedalcast.llm.tiles import (
    MAX_ROWS_PER_PART,
    compare_in_tiles,
    iter_equal_key_pairs,
)
from pedalcast.sources.folders import store

BYTE_POSITIONS = 8
SHARD_BYTES = 3


def group_near_copies(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Every occurrence of an n-gram of `shingle` words contributes to the fingerprint (see `simhash`). Fingerprints are
    connected if their Hamming distance is at most `max_distance`. Null and blank texts have fingerprint 0 and match
    as usual. Duplicate rows are preserved. A component whose ids are all null has a null id. Other columns are ignored.
    """
    fingerprints = _fingerprint_documents(docs, shingle)
    components, representatives = _find_components(fingerprints, max_distance)
    component_ids = representatives.select(
        "root", F.col("leader.doc_id").alias("component_id"), "count"
    )
    labels = skew_join_groups(
        components.select("fingerprint", "root", F.col("count").alias("rows")),
        component_ids,
        ["root"],
    )
    component_lookup = store(
        labels.select("fingerprint", "component_id", F.col("rows").alias("count"))
    )
    return skew_join_groups(fingerprints, component_lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    original_docs: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row with the smallest id per `group_near_copies` component, preserving all columns.

    Line deduplication makes near duplicates less similar by removing their shared lines. To account for this, pass
    the corpus from before that step as `original_docs`. Documents that were near duplicates there are deduplicated
    up front, keeping the first. Each document is matched to the original that has its id and contains its longest
    line. Unmatched documents are compared on their current text only.
    """
    if original_docs is None:
        fingerprints = _fingerprint_documents(docs, shingle)
    else:
        current_fingerprints = _fingerprint_documents(
            docs, shingle, _line_hashes()[0].alias("line")
        )
        fingerprints = _drop_original_text_duplicates(
            current_fingerprints,
            _fingerprint_documents(
                original_docs, shingle, _line_hashes().alias("lines")
            ),
            max_distance,
        )
    representatives = _find_components(fingerprints, max_distance)[1].select(
        "leader.place", "leader.tag"
    )
    return select_one_row_per_document(
        docs,
        store(
            fingerprints.groupBy(*DOCUMENT_KEY_COLUMNS)
            .count()
            .join(representatives, DOCUMENT_KEY_COLUMNS, "left_semi")
        ),
    )


def build_spanning_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    max_rows_per_part: int = MAX_ROWS_PER_PART,
) -> DataFrame:
    """Return (`high`, `low`) edges that give the same connected components as all pairs within `max_distance`."""
    if not 0 <= max_distance < BYTE_POSITIONS:
        raise ValueError(
            f"a shared byte is guaranteed only at distances from 0 to {BYTE_POSITIONS - 1}"
        )
    min_matches = BYTE_POSITIONS - max_distance
    shard_keys = shard_positions(min_matches)
    indexed_positions = np.array(
        [
            [pos for pos in range(BYTE_POSITIONS) if pos not in shard_key]
            for shard_key in shard_keys
        ]
    )

    def find_edges(batch: pa.RecordBatch, tile_ids: np.ndarray) -> pa.RecordBatch:
        fingerprints = batch["fingerprint"].to_numpy()
        sides = batch["side"].to_numpy()
        candidate_pairs = [np.empty(0, np.int64)]
        for positions in indexed_positions[batch["table"].to_numpy()].T:
            posting_keys = tile_ids * 256 + (fingerprints >> 8 * positions & 255)
            postings = np.argsort(posting_keys, kind="stable")
            for left, right in iter_equal_key_pairs(
                posting_keys[postings], sides[postings]
            ):
                candidate_pairs.append(
                    postings[left] * len(fingerprints) + postings[right]
                )
        pairs, match_counts = np.unique(
            np.concatenate(candidate_pairs), return_counts=True
        )
        left, right = np.divmod(
            pairs[len(shard_keys[0]) + match_counts >= min_matches], len(fingerprints)
        )
        within_distance = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = fingerprints[
            local_connected_components(
                len(fingerprints), left[within_distance], right[within_distance]
            )
        ]
        edges = pa.record_batch(
            {
                "high": np.maximum(fingerprints, roots),
                "low": np.minimum(fingerprints, roots),
            }
        )
        return edges.filter(fingerprints != roots)

    masks = [sum(255 << 8 * pos for pos in shard_key) for shard_key in shard_keys]
    return compare_in_tiles(
        distinct_fingerprints.select("fingerprint"),
        masks,
        find_edges,
        "high long, low long",
        max_rows_per_part,
    )


def shard_positions(min_matches: int) -> list[tuple[int, ...]]:
    """Return shard keys of fewer than `min_matches` byte positions, such that any `min_matches` positions contain one.

    Positions are split round-robin into few enough groups that, by the pigeonhole principle, one group must contain
    enough matching positions to form a complete key.
    """
    key_size = min(SHARD_BYTES, min_matches - 1)
    num_groups = (min_matches - 1) // (key_size - 1) if key_size > 1 else 1
    return [
        positions
        for group in range(num_groups)
        for positions in combinations(
            range(group, BYTE_POSITIONS, num_groups), key_size
        )
    ]


def _fingerprint_documents(
    docs: DataFrame, shingle: int, *extra_columns: Column
) -> DataFrame:
    fingerprint = simhash(F.col("text"), shingle, weigh=None).alias("fingerprint")
    return store(
        repartition_if_small(docs.select("doc_id", "text")).select(
            *document_key(docs), "doc_id", fingerprint, *extra_columns
        )
    )


def _line_hashes() -> Column:
    """Return the hash of each line in `text`, longest line first."""
    length_hash_pairs = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line: F.array(F.octet_length(line), F.hash(line)),
    )
    return F.transform(F.sort_array(length_hash_pairs, asc=False), lambda pair: pair[1])


def _drop_original_text_duplicates(
    fingerprints: DataFrame, original_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Keep only the first document of each group whose original texts were near duplicates.

    Matches on original and current text are never chained: two documents that are equal after line deduplication
    need not have had similar originals.
    """
    components = store(
        _find_components(original_fingerprints, max_distance)[0].select(
            "fingerprint", "root", "count"
        )
    )
    originals = skew_join_groups(
        original_fingerprints.dropDuplicates(DOCUMENT_KEY_COLUMNS),
        components,
        ["fingerprint"],
    ).select("doc_id", "lines", "root")
    candidates = (
        fingerprints.select(*DOCUMENT_KEY_COLUMNS, "doc_id", "line")
        .distinct()
        .join(originals, "doc_id")
    )
    matched = store(
        candidates.filter("array_contains(lines, line)").select(
            *DOCUMENT_KEY_COLUMNS, "root"
        )
    )
    doc_key = F.struct(*DOCUMENT_KEY_COLUMNS)
    representatives = matched.groupBy("root").agg(
        F.min(doc_key).alias("first"), F.count("*").alias("count")
    )
    duplicates = skew_join_groups(
        matched, store(representatives.filter(F.col("count") > 1)), ["root"]
    ).filter(doc_key > F.col("first"))
    return store(
        fingerprints.join(
            broadcast_if_small(store(duplicates.select(DOCUMENT_KEY_COLUMNS))),
            DOCUMENT_KEY_COLUMNS,
            "left_anti",
        )
    )


def _find_components(
    fingerprints: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the component `root` of each distinct fingerprint, and the first document (`leader`) of each component."""
    count = F.count("*").alias("count")
    distinct_fingerprints = store(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*DOCUMENT_KEY_COLUMNS, "doc_id")).alias("first"), count
        )
    )
    roots = connected_components(
        build_spanning_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(
        broadcast_if_small(roots), "fingerprint", "left"
    )
    components = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    return components, store(
        components.groupBy("root").agg(F.min("first").alias("leader"), count)
    )
