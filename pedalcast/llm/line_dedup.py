"""Line-level deduplication using winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A run is a sequence of consecutive lines. The minimum line hash in each two-line window is a fingerprint, as is the
hash of each long line, so identical runs are guaranteed to share one. Only positions with a repeated fingerprint are
candidates. These are extended over neighboring lines, and each extension that meets the line or byte threshold is
joined to its first occurrence. Overlapping matches cover longer runs, and a run found in a million documents produces
a million rows rather than one per pair. Boilerplate is often a single short line, which winnowing could miss, so every
line of at least a few words is also fingerprinted.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pedalcast.llm.batches import each_value
from pedalcast.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    carried,
    document_key,
    repartition_if_small,
    skew_join_groups,
    broadcast_if_small,
    restore_columns,
    text_bytes,
)
from pedalcast.sources.folders import store

MIN_LINES = 3
LONG_LINE_BYTES = 200
# A single shorter line is boilerplate if it occurs in this many documents, unless it is trivial (a bracket or "Yes.").
COMMON_LINE_DOCUMENTS = 5
COMMON_LINE_BYTES = 16
SECOND_HASH_SEED = 1
FINGERPRINT_SCHEMA = (
    "place long, tag long, fingerprint long, second_hash long, at int, "
    "hashes array<long>, numbers array<int>, offsets array<int>"
)


def delete_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    long_line_bytes: int | None = LONG_LINE_BYTES,
    common_in: int | None = COMMON_LINE_DOCUMENTS,
) -> DataFrame:
    """Remove duplicate runs of lines from `text`, keeping the first, and list removed line numbers in `deleted_lines`.

    A run is at least `min_lines` consecutive lines, or fewer totaling at least `long_line_bytes`, such as a paragraph.
    A single line of at least `COMMON_LINE_BYTES` also qualifies if it occurs in `common_in` or more distinct documents.
    Occurrences in the input are ordered by `doc_id` (nulls last), then by line number. Lines are split on line feeds,
    numbered from 0, and stripped of surrounding whitespace before hashing and measuring. Runs are matched on at least
    128 hash bits. Blank lines neither count towards a run nor interrupt one, and are removed with an enclosing run.

    Null and empty texts are unchanged. Rows with the same id and text are treated as one document and get the same
    result. Other columns are preserved unless their names collide with an output column.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")

    @F.arrow_udf("string")
    def remove_lines_udf(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_lines, each_value(texts), each_value(numbers)), pa.string()
        )

    fingerprints = store(
        _compute_fingerprints(docs, min_lines, long_line_bytes, common_in)
    )
    repeated_fingerprints = store(
        fingerprints.groupBy("fingerprint").count().filter(F.col("count") > 1)
    )
    runs = store(
        _extend_to_runs(
            skew_join_groups(fingerprints, repeated_fingerprints, ["fingerprint"]),
            min_lines,
            long_line_bytes,
            common_in,
        )
    )

    position = F.struct(*DOCUMENT_KEY_COLUMNS, "first_line")
    # Only short runs need a distinct document count, so only they are also grouped by document.
    run_stats = runs.groupBy("run", "short", F.when(F.col("short"), F.col("tag"))).agg(
        F.min(position).alias("earliest"), F.count("*").alias("count")
    )
    duplicate_runs = (
        run_stats.groupBy("run", "short")
        .agg(
            F.min("earliest").alias("earliest"),
            F.sum("count").alias("count"),
            F.count("*").alias("documents"),
        )
        .filter(
            (F.col("count") > 1)
            & (~F.col("short") | (F.col("documents") >= (common_in or 0)))
        )
    )
    deletions = store(
        skew_join_groups(
            runs, store(duplicate_runs.select("run", "earliest", "count")), ["run"]
        )
        .filter(position > F.col("earliest"))
        .select(
            *DOCUMENT_KEY_COLUMNS,
            F.explode(F.sequence("first_line", "last_line")).alias("line"),
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )
    docs_with_deletions = docs.select(carried(), *document_key(docs)).join(
        broadcast_if_small(deletions), DOCUMENT_KEY_COLUMNS, "left"
    )
    # Send only changed texts to Python. Marking the UDF nondeterministic stops a later filter from evaluating it twice.
    text = F.col("carried.text").cast("string")
    deduplicated_text = remove_lines_udf.asNondeterministic()(
        F.when(F.isnotnull("lines"), text), "lines"
    )
    return restore_columns(
        docs_with_deletions,
        text=F.coalesce(deduplicated_text, text),
        deleted_lines=F.coalesce("lines", F.array()),
    )


def winnow(hashes: list[int], window: int) -> list[int]:
    """Return the distinct positions of the minimum hash in each sliding window, breaking ties to the left."""
    starts = range(len(hashes) - window + 1)
    return sorted(
        {hashes.index(min(hashes[start : start + window]), start) for start in starts}
    )


def _compute_fingerprints(
    docs: DataFrame, min_lines: int, long_line_bytes: int | None, common_in: int | None
) -> DataFrame:
    """Return one row per fingerprint occurrence, with the `hashes` and `numbers` of the lines it can extend over.

    `at` is the 1-based index of the fingerprinted line in those arrays. `offsets` holds the cumulative byte count
    before each line and after the last. A single line can be a run, so `second_hash` guards against the 64-bit hash
    collisions expected among billions of lines.
    """
    window = min_lines if long_line_bytes is None else min(min_lines, 2)
    min_single_line_bytes = inf if long_line_bytes is None else long_line_bytes
    if common_in is not None:
        min_single_line_bytes = min(min_single_line_bytes, COMMON_LINE_BYTES)

    def fingerprint_text(
        text: bytes,
    ) -> Iterator[tuple[int, int, int, list[int], list[int], list[int]]]:
        lines = {
            number: line
            for number, line in enumerate(map(bytes.strip, text.split(b"\n")))
            if line
        }
        numbers = list(lines)
        hashes = [xxh3_64_intdigest(line) - 2**63 for line in lines.values()]
        offsets = list(accumulate(map(len, lines.values()), initial=0))
        for index in {
            *winnow(hashes, window),
            *(
                i
                for i, line in enumerate(lines.values())
                if len(line) >= min_single_line_bytes
            ),
        }:
            start = max(index - min_lines + 1, 0)
            end = index + min_lines
            second_hash = (
                xxh3_64_intdigest(lines[numbers[index]], SECOND_HASH_SEED) - 2**63
            )
            yield hashes[index], second_hash, index - start + 1, hashes[
                start:end
            ], numbers[start:end], offsets[start : end + 1]

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [
                (row_index, *record)
                for row_index, text in enumerate(each_value(batch["bytes"]))
                for record in fingerprint_text(text)
            ]
            if records:
                (
                    row_indices,
                    fingerprints,
                    second_hashes,
                    positions,
                    hashes,
                    numbers,
                    offsets,
                ) = zip(*records)
                yield (
                    batch.select(DOCUMENT_KEY_COLUMNS)
                    .take(pa.array(row_indices))
                    .append_column("fingerprint", pa.array(fingerprints, pa.int64()))
                    .append_column("second_hash", pa.array(second_hashes, pa.int64()))
                    .append_column("at", pa.array(positions, pa.int32()))
                    .append_column("hashes", pa.array(hashes, pa.list_(pa.int64())))
                    .append_column("numbers", pa.array(numbers, pa.list_(pa.int32())))
                    .append_column("offsets", pa.array(offsets, pa.list_(pa.int32())))
                )

    texts = docs.select(*document_key(docs), text_bytes().alias("bytes"))
    return repartition_if_small(texts).mapInArrow(
        fingerprint_batches, FINGERPRINT_SCHEMA
    )


def _extend_to_runs(
    fingerprints: DataFrame,
    min_lines: int,
    long_line_bytes: int | None,
    common_in: int | None,
) -> DataFrame:
    """Extend each fingerprint over neighboring lines into every `run` in which it is the leftmost minimum hash.

    Runs are capped at `min_lines`, because runs of that length cover every longer one. A `short` run is a
    single line that qualifies only if it occurs in enough documents.
    """
    anchor = F.col("at")
    first = F.col("first")
    last = F.col("last")
    max_last = F.least(first + min_lines - 1, F.size("hashes"))
    with_starts = fingerprints.withColumn(
        "first", F.explode(F.sequence(F.lit(1), anchor))
    )
    candidates = with_starts.withColumn("last", F.explode(F.sequence(anchor, max_last)))
    num_lines = last - first + 1
    num_bytes = F.element_at("offsets", last + 1) - F.element_at("offsets", first)
    is_long_enough = num_lines == min_lines
    may_be_common = F.lit(False)
    if long_line_bytes is not None:
        is_long_enough |= num_bytes >= long_line_bytes
    if common_in is not None:
        may_be_common = (
            (num_lines == 1)
            & (num_bytes >= COMMON_LINE_BYTES)
            & (F.col("count") >= common_in)
        )
    run_hashes = F.slice("hashes", first, num_lines)
    is_leftmost_minimum = (
        F.array_position(run_hashes, F.array_min(run_hashes)) == anchor - first + 1
    )
    return candidates.filter(
        (is_long_enough | may_be_common) & is_leftmost_minimum
    ).select(
        *DOCUMENT_KEY_COLUMNS,
        (~is_long_enough).alias("short"),
        F.concat(run_hashes, F.array("second_hash")).alias("run"),
        F.element_at("numbers", first).alias("first_line"),
        F.element_at("numbers", last).alias("last_line"),
    )


def _remove_lines(text: str | None, numbers: list[int] | None) -> str | None:
    if not numbers:
        return text
    to_delete = set(numbers)
    return "\n".join(
        line for number, line in enumerate(text.split("\n")) if number not in to_delete
    )
