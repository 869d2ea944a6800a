"""Exact substring deduplication using suffix arrays and longest previous factors.

A single suffix array would be many times the size of the corpus. However, suffixes need comparing only if their first
`length` bytes (their window) could be equal, and equal windows have the same anchor (minimizer). The steps are:

1. Count anchors across the corpus. Skip windows whose anchor occurs only once, which is most of them.
2. Split the bytes covered by the other windows into spans with one anchor each, and deduplicate the spans, keeping
   the earliest. If an anchor still has too many windows, split it by re-anchoring them on longer substrings.
3. Partition by anchor and sort the suffixes in each task to find the windows with no earlier match.
4. Remove the bytes covered by the remaining windows from each document.

Hashes are used only to partition the suffixes. Every match is verified on the bytes.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pedalcast.llm.batches import (
    each_value,
    chunk_by_budget,
    concat_ranges,
    find_run_starts,
    align_batches_to_groups,
)
from pedalcast.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    carried,
    document_key,
    is_broadcastable,
    repartition_if_small,
    skew_join_groups,
    broadcast_if_small,
    restore_columns,
    text_bytes,
)
from pedalcast.llm.suffix_arrays import (
    MinimizerSelector,
    longest_previous_factors,
    sort_suffixes,
)
from pedalcast.session import get_task_count
from pedalcast.sources.folders import Folder, scratch_scope, store

# Approximate memory limit for the windows of one suffix array when they are materialized for sorting.
SORT_BUDGET_BYTES = 32 * 2**20
RUN_SCHEMA = "place long, tag long, start long, windows long"
SPAN_COLUMNS = ["anchor", "windows", "hits", "bytes"]
REMOVAL_RESULT_TYPE = pa.struct(
    {
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


class RemovalConfig(NamedTuple):
    """Settings for removing repeated substrings of `length` bytes. `keep_first` preserves the first occurrence.

    With `whole_characters`, removed spans shrink to UTF-8 character boundaries.
    """

    length: int
    keep_first: bool = True
    whole_characters: bool = False


def remove_repeated_substrings(
    docs: DataFrame,
    length: int,
    keep_first: bool = True,
    sorted_bytes: int = SORT_BUDGET_BYTES,
) -> DataFrame:
    """Remove from each `text` every substring of `length` UTF-8 bytes that also starts earlier in the corpus.

    The corpus is ordered by `doc_id`, nulls last, then by offset. If `keep_first` is false, the first occurrence is
    removed too. Matches are found in the original input; they may overlap within a document but never span documents.

    Adds `n_bytes`, the maximal removed `spans` as [`start`, `end`) ranges, and the `kept` bytes, which may be cut
    mid-character. Null text is treated as empty. Rows with the same id and text are duplicates that tie in corpus
    order, so they get the same result. Other columns are preserved unless their names collide with an output column.
    """
    results = _apply_removals(
        docs, {"cut": RemovalConfig(length, keep_first)}, sorted_bytes
    )
    return restore_columns(
        results,
        n_bytes=F.col("n_bytes"),
        spans=F.col("cut.spans"),
        kept=F.col("cut.kept"),
    )


def compare_removals(docs: DataFrame, **configs: RemovalConfig) -> DataFrame:
    """Apply several `remove_repeated_substrings` configs independently to the input, sharing the corpus scans.

    Adds `n_bytes` and, under each config's lower-case name, a struct of its `spans` and `kept` bytes.
    """
    results = _apply_removals(
        docs,
        {f"cut_{name}": config for name, config in configs.items()},
        SORT_BUDGET_BYTES,
    )
    return restore_columns(
        results,
        n_bytes=F.col("n_bytes"),
        **{name: F.col(f"cut_{name}") for name in configs},
    )


def _apply_removals(
    docs: DataFrame, configs: Mapping[str, RemovalConfig], sorted_bytes: int
) -> DataFrame:
    """Apply each config, reusing the candidate regions of the shortest length since they cover all longer repeats."""
    min_length = min(config.length for config in configs.values())
    if min_length < 1:
        raise ValueError("length must be at least one byte")
    spark = docs.sparkSession
    texts = repartition_if_small(
        docs.select(*document_key(docs), text_bytes().alias("bytes"))
    )
    content = F.coalesce(
        F.col("carried.text").cast("string").cast("binary"), F.lit(b"")
    )
    rows = docs.select(carried(), *document_key(docs))
    non_candidate_rows = None
    candidates = _materialize_step(
        spark,
        lambda: _find_candidate_windows(texts, min_length),
        candidate_folder := Folder.scratch(spark),
    )
    if is_broadcastable(candidates):
        candidate_texts = texts.join(F.broadcast(candidates), DOCUMENT_KEY_COLUMNS)
    else:
        # Shuffle the full corpus only once. Only candidate rows are shuffled again, to join their removal ranges.
        joined = store(rows.join(candidates, DOCUMENT_KEY_COLUMNS, "left"))
        rows = joined.where(F.isnotnull("edges"))
        non_candidate_rows = joined.where(F.isnull("edges"))
        candidate_texts = rows.select(
            *DOCUMENT_KEY_COLUMNS, "edges", content.alias("bytes")
        )

    def find_removal_boundaries() -> DataFrame:
        regions = store(_distinct_regions(candidate_texts, min_length))
        boundary_dfs = []
        for name, config in configs.items():
            windows = _boundaries_to_ranges(candidates).withColumn(
                "windows", F.col("windows") + min_length - config.length
            )
            repeated = _materialize_step(
                spark,
                lambda: _find_repeated_windows(windows, regions, config, sorted_bytes),
            )
            boundary_dfs.append(repeated.withColumnRenamed("edges", name))
        return reduce(
            lambda left, right: left.join(right, DOCUMENT_KEY_COLUMNS, "full"),
            boundary_dfs,
        )

    marked = rows.join(
        broadcast_if_small(_materialize_step(spark, find_removal_boundaries)),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )
    candidate_folder.release()
    if non_candidate_rows is not None:
        marked = marked.unionByName(non_candidate_rows, allowMissingColumns=True)
    unchanged = F.struct(F.array().alias("spans"), content.alias("kept")).cast(
        from_arrow_type(REMOVAL_RESULT_TYPE)
    )
    # Send only the texts that change to the Python UDF.
    result_columns = {
        name: F.coalesce(
            _remove_windows(F.when(F.isnotnull(name), content), F.col(name), config),
            unchanged,
        )
        for name, config in configs.items()
    }
    return marked.withColumns(
        {"n_bytes": F.length(content).cast("long"), **result_columns}
    )


def _materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], folder: Folder | None = None
) -> DataFrame:
    """Materialize the result of `step` in `folder` (a new one by default) and release its intermediate tables."""
    output_folder = folder or Folder.scratch(spark)
    with scratch_scope():
        return store(step(), output_folder / "rows")


def _find_candidate_windows(texts: DataFrame, length: int) -> DataFrame:
    """Return, per document, the boundaries (`edges`) of the windows whose anchor occurs more than once."""
    runs = store(_anchor_runs(texts, length, _anchor_lengths(length)[0]))
    repeated_anchors = store(
        runs.groupBy("anchor")
        .agg(F.sum("hits").alias("count"))
        .where(F.col("count") > 1)
    )
    return _merge_boundaries(
        _runs_to_boundaries(skew_join_groups(runs, repeated_anchors, ["anchor"])),
        F.collect_set,
    )


def _find_repeated_windows(
    candidates: DataFrame, regions: DataFrame, config: RemovalConfig, sorted_bytes: int
) -> DataFrame:
    """Return, per document, the `edges` of the windows to remove: `candidates` minus the unmatched windows."""
    length = config.length
    window_budget = max(sorted_bytes // config.length, 1)
    spans = _build_bounded_spans(
        regions, length, _anchor_lengths(length), window_budget
    )
    unmatched = _runs_to_boundaries(
        _find_unmatched_windows(spans, length, config.keep_first, window_budget)
    )
    return _merge_boundaries(
        _runs_to_boundaries(candidates.where(F.col("windows") > 0)).unionByName(
            unmatched
        ),
        F.collect_list,
    )


def _anchor_lengths(length: int) -> list[int]:
    """Return anchor lengths from a third of `length` up to `length`, dividing the remaining gap by 8 at each step."""
    lengths = [max(length // 3, 1)]
    while lengths[-1] < length:
        lengths.append(length - (length - lengths[-1]) // 8)
    return lengths


def _runs_to_boundaries(runs: DataFrame) -> DataFrame:
    return runs.select(
        *DOCUMENT_KEY_COLUMNS,
        F.array("start", F.col("start") + F.col("windows")).alias("edges"),
    )


def _merge_boundaries(
    boundaries: DataFrame, collect_fn: Callable[[str], Column]
) -> DataFrame:
    """Merge each document's boundaries into sorted `edges` of alternating starts and ends, in one shuffle.

    Equal edges cancel in pairs after collection. This merges adjacent runs and subtracts a nested run from the one
    that contains it.
    """
    edges = boundaries.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.explode(F.flatten(collect_fn("edges"))).alias("edge")
    )
    unpaired = (
        edges.groupBy(*DOCUMENT_KEY_COLUMNS, "edge")
        .count()
        .where(F.col("count") % 2 == 1)
    )
    return unpaired.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list("edge")).alias("edges")
    )


def _boundaries_to_ranges(boundaries: DataFrame) -> DataFrame:
    """Explode `edges` into one row per range, with its `start` and number of `windows`."""
    start = F.get("edges", "pair")
    end = F.get("edges", F.col("pair") + 1)
    pairs = boundaries.withColumn(
        "pair", F.explode(F.sequence(F.lit(0), F.size("edges") - 2, F.lit(2)))
    )
    return pairs.withColumns({"start": start, "windows": end - start})


def _distinct_regions(candidate_texts: DataFrame, length: int) -> DataFrame:
    """Extract the `bytes` of each candidate range, and deduplicate before overlapping spans multiply the data."""
    content = F.col("bytes").substr(
        (F.col("start") + 1).cast("int"), (F.col("windows") + length - 1).cast("int")
    )
    regions = _boundaries_to_ranges(candidate_texts).select(
        *DOCUMENT_KEY_COLUMNS, "start", F.lit(1).alias("copies"), content.alias("bytes")
    )
    return _deduplicate_keep_earliest(
        regions.withColumn("hash", F.xxhash64("bytes")), "hash", "bytes"
    ).drop("hash")


def _deduplicate_keep_earliest(df: DataFrame, *key_columns: str) -> DataFrame:
    """Deduplicate on `key_columns`, keeping the earliest occurrence and summing `copies`."""
    earliest = F.min(F.struct(*DOCUMENT_KEY_COLUMNS, "start")).alias("earliest")
    return (
        df.groupBy(*key_columns)
        .agg(earliest, F.sum("copies").alias("copies"))
        .select("earliest.*", *key_columns, "copies")
    )


def _iter_anchor_runs_by_chunk(
    batches: Iterable[pa.RecordBatch], selector: MinimizerSelector
) -> Iterator[tuple]:
    """Yield each chunk of rows, the source row index of each run, and the `MinimizerSelector.runs` of its `bytes`."""
    for batch in batches:
        for start, stop in chunk_by_budget(
            pc.binary_length(batch["bytes"]).to_numpy(), 2**20
        ):
            chunk = batch.slice(start, stop - start)
            texts = enumerate(each_value(chunk["bytes"]))
            indexed_runs = [
                (row_index, runs)
                for row_index, text in texts
                for runs in selector.runs(text)
            ]
            if indexed_runs:
                row_indices, blocks = zip(*indexed_runs)
                yield chunk, np.repeat(
                    row_indices, [block.shape[1] for block in blocks]
                ), np.hstack(blocks)


def _anchor_runs(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    def compute_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, row_indices, runs in _iter_anchor_runs_by_chunk(
            batches, MinimizerSelector(length, anchor_length)
        ):
            columns = [
                *chunk.select(DOCUMENT_KEY_COLUMNS).take(row_indices).columns,
                *runs,
            ]
            yield pa.record_batch(
                columns, [*DOCUMENT_KEY_COLUMNS, "start", "windows", "anchor", "hits"]
            )

    return texts.mapInArrow(compute_runs, f"{RUN_SCHEMA}, anchor long, hits long")


def _split_into_anchor_spans(
    regions: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Split regions into byte spans, one per run of windows that share an anchor."""

    def split_regions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, row_indices, runs in _iter_anchor_runs_by_chunk(
            batches, MinimizerSelector(length, anchor_length)
        ):
            starts, windows, anchors, hits = runs
            texts, ends = chunk["bytes"].to_pylist(), starts + windows + length - 1
            content = pa.array(
                [
                    texts[row_index][start:end]
                    for row_index, start, end in zip(row_indices, starts, ends)
                ],
                pa.binary(),
            )
            place, tag, offsets, copies = (
                chunk.select([*DOCUMENT_KEY_COLUMNS, "start", "copies"])
                .take(row_indices)
                .columns
            )
            columns = [
                place,
                tag,
                offsets.to_numpy() + starts,
                windows,
                anchors,
                hits,
                copies,
                content,
            ]
            yield pa.record_batch(
                columns,
                [
                    *DOCUMENT_KEY_COLUMNS,
                    "start",
                    "windows",
                    "anchor",
                    "hits",
                    "copies",
                    "bytes",
                ],
            )

    return regions.mapInArrow(
        split_regions,
        f"{RUN_SCHEMA}, anchor long, hits long, copies long, bytes binary",
    )


def _build_bounded_spans(
    regions: DataFrame, length: int, anchor_lengths: list[int], window_budget: int
) -> DataFrame:
    """Build spans with their number of `copies`, splitting skewed anchors until each fits in one task.

    Only spans of skewed anchors are deduplicated here. The rest are shuffled once, to the task that deduplicates and
    sorts them. The last anchor length is the full window, so all windows of such an anchor are duplicates.
    """
    bounded, skewed = _split_by_anchor_load(
        store(_split_into_anchor_spans(regions, length, anchor_lengths[0])),
        length,
        window_budget // 16,
    )
    for next_length in [*anchor_lengths[1:], None]:
        if skewed is None:
            break
        deduplicated = store(_deduplicate_keep_earliest(skewed, *SPAN_COLUMNS))
        within_budget, over_budget = (
            _split_by_anchor_load(deduplicated, length, window_budget)
            if next_length
            else (deduplicated, None)
        )
        bounded = bounded.unionByName(within_budget)
        skewed = (
            None
            if over_budget is None
            else _split_into_anchor_spans(over_budget, length, next_length)
        )
    return bounded


def _split_by_anchor_load(
    spans: DataFrame, length: int, windows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the spans whose anchor load is at most `windows`, and the remaining spans (None if there are none)."""
    # A span with few windows still shuffles at least one full window of bytes.
    load = F.sum(F.greatest("windows", F.lit(length // 4))).alias("load")
    skewed_anchors = store(
        spans.groupBy("anchor")
        .agg(load, F.count("*").alias("count"))
        .where(F.col("load") > windows)
    )
    if skewed_anchors.isEmpty():
        return spans, None
    with_load = skew_join_groups(spans, skewed_anchors, ["anchor"], "left")
    return with_load.where(F.isnull("load")).select(spans.columns), with_load.where(
        F.isnotnull("load")
    )


def _find_unmatched_windows(
    spans: DataFrame, length: int, keep_first: bool, window_budget: int
) -> DataFrame:
    """Return the runs of windows with no earlier match, or with no match at all if `keep_first` is false."""

    def find_unmatched_runs(rows: pa.RecordBatch) -> pa.RecordBatch:
        rows = rows.sort_by(
            [(name, "ascending") for name in (*DOCUMENT_KEY_COLUMNS, "start")]
        )
        offsets, windows, copies = (
            rows[name].to_numpy() for name in ("start", "windows", "copies")
        )
        # The spans are now sorted, so positions in their concatenation preserve corpus order.
        sizes = windows + length - 1
        span_indices = np.repeat(np.arange(len(rows)), windows)
        positions = concat_ranges(np.cumsum(sizes) - sizes, windows)
        order, lcp = sort_suffixes(
            np.frombuffer(b"".join(each_value(rows["bytes"])), np.uint8),
            positions,
            length,
        )
        matched = np.empty(len(order), bool)
        matched[order] = longest_previous_factors(positions[order], lcp) == length
        if not keep_first:
            matched[order] |= longest_previous_factors(-positions[order], lcp) == length
            matched |= copies[span_indices] > 1
        run_starts = find_run_starts(span_indices, matched)
        run_lengths = np.diff(run_starts, append=len(matched))
        is_unmatched = ~matched[run_starts]
        doc_keys = rows.select(DOCUMENT_KEY_COLUMNS).take(
            span_indices[run_starts[is_unmatched]]
        )
        starts = concat_ranges(offsets, windows)[run_starts[is_unmatched]]
        return doc_keys.append_column("start", pa.array(starts)).append_column(
            "windows", pa.array(run_lengths[is_unmatched])
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, bounds in align_batches_to_groups(batches, "anchor"):
            # Equal windows have their anchor at the same offset, so if it occurs just once, only duplicate spans match.
            sizes = np.diff(bounds)
            is_singleton = (sizes == 1) & (rows["hits"].to_numpy()[bounds[:-1]] == 1)
            unmatched_indices = bounds[:-1][
                is_singleton
                & (keep_first | (rows["copies"].to_numpy()[bounds[:-1]] == 1))
            ]
            yield rows.select([*DOCUMENT_KEY_COLUMNS, "start", "windows"]).take(
                unmatched_indices
            )
            rows = rows.filter(np.repeat(~is_singleton, sizes))
            bounds = np.append(0, np.cumsum(sizes[~is_singleton]))
            loads = np.add.reduceat(rows["windows"].to_numpy(), bounds[:-1])
            # Batch small anchor groups into one suffix array that fits in the CPU cache.
            for first, last in chunk_by_budget(loads, window_budget // 16 + 1):
                yield find_unmatched_runs(
                    rows.slice(bounds[first], bounds[last] - bounds[first])
                )

    by_anchor = spans.repartition(get_task_count(spans.sparkSession), "anchor")
    return (
        _deduplicate_keep_earliest(by_anchor, *SPAN_COLUMNS)
        .sortWithinPartitions("anchor")
        .mapInArrow(process_partition, RUN_SCHEMA)
    )


def _remove_windows(content: Column, edges: Column, config: RemovalConfig) -> Column:
    length, _, whole_characters = config

    def splits_character(text: bytes, offset: int) -> bool:
        return whole_characters and offset < len(text) and text[offset] >> 6 == 0b10

    def remove_spans(
        text: bytes | None, boundaries: list[int] | None
    ) -> tuple[list[tuple[int, int]], bytes] | None:
        if not boundaries:
            return None
        merged_ranges, spans = [], []
        for start, end in zip(boundaries[::2], boundaries[1::2]):
            extends_previous = merged_ranges and start <= merged_ranges[-1][1]
            merged_ranges.append(
                (
                    merged_ranges.pop()[0] if extends_previous else start,
                    end + length - 1,
                )
            )
        for start, end in merged_ranges:
            while start < end and splits_character(text, start):
                start += 1
            while start < end and splits_character(text, end):
                end -= 1
            spans += [(start, end)] if start < end else []
        kept_bounds = [0, *(edge for span in spans for edge in span), len(text)]
        return spans, b"".join(
            text[kept_start:kept_end]
            for kept_start, kept_end in zip(kept_bounds[::2], kept_bounds[1::2])
        )

    @F.arrow_udf(from_arrow_type(REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, boundary_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_spans, each_value(texts), each_value(boundary_lists)),
            REMOVAL_RESULT_TYPE,
        )

    return remove_spans_udf(content, edges)
