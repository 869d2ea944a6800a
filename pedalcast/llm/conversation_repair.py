"""Repair conversation structure using the minimum-cost edits found by `derivations`.

Spark sorts the turns, flags defects and applies the edits; Python only receives one symbol per turn. A typical
conversation fits in one segment and is shuffled once. Longer ones are split into segments processed in parallel: each
is summarised by its minimum-cost spans, and a second search over those spans selects its entry and exit states.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pedalcast.llm import derivations
from pedalcast.llm.derivations import (
    END,
    OTHER,
    START,
    UNUSABLE,
    find_optimal_exit_states,
    find_min_cost_spans,
    apply_edits,
    build_row_steps,
)
from pedalcast.llm.frames import WHITESPACE, skew_join_groups, text_or_empty
from pedalcast.session import get_task_count
from pedalcast.sources.folders import store

SEGMENT_TURNS = 1_000
SEGMENT_BYTES = 16 * 2**20
SENTENCE_TERMINATORS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
DEFECT_TYPES = ("blank", "duplicate", "truncated")
# Output columns that can be summed across the segments of a conversation.
METRIC_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

SEGMENT_KEY = ["conversation", "segment"]
SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "entry": pa.string(),
            "exit": pa.string(),
            "cost": pa.int64(),
            "rank": pa.int32(),
        }
    )
)
OUTPUT_TURNS_TYPE = pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()}))
REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "picks": OUTPUT_TURNS_TYPE}
)


def repair_conversations(
    turns: DataFrame, max_segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Repair each conversation so it is either empty or an optional system turn followed by user/assistant pairs.

    `turns` must have `conv_id`, an integer `turn`, `role` and `text`. Rows are ordered by turn (nulls first), role and
    text, and roles are identified by their first letter. Each row is flagged with the first defect that applies:
    `blank`, `duplicate` (same role and text as an earlier row) or `truncated` (ends mid-sentence). A row is kept (K,
    cost 0), relabelled as user or assistant (R, 2) or deleted (D, 3); blank and duplicate rows are always deleted.
    Empty turns can be inserted (I, 2), and retaining a truncated row costs 1 extra. Ties between minimum-cost repairs
    are broken by the lexicographically smallest `audit`, the string of edit codes.

    The result contains `conv_id`, the counts of missing turn numbers (`gaps`; null on 64-bit overflow), of each defect
    and of `illegal` role transitions, plus `cost`, `audit` and the repaired `turns`. Each conversation produces one row
    with `whole` set to true, unless it has more than `max_segment_turns` rows or could exceed `SEGMENT_BYTES`. In that
    case it produces one row per segment; summing their `METRIC_COLUMNS` and concatenating their audits and turns in
    `segment` order gives exactly the same repair.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Repeated rows count
    as duplicates, empty input gives empty output, and other columns are ignored.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    # Wrap the id in a struct to make joins null-safe.
    conversation_key = F.struct("conv_id").alias("conversation")
    rows = turns.select(
        conversation_key,
        F.col("turn").cast("long").alias("turn"),
        role,
        text_or_empty().alias("text"),
    )
    max_turns_by_size = F.floor(
        SEGMENT_BYTES / (F.max(F.octet_length("text")).cast("long") + 1)
    )
    turns_per_segment = F.greatest(
        F.least(max_turns_by_size, F.lit(max_segment_turns)), F.lit(1)
    ).alias("per_segment")
    sizes = rows.groupBy("conversation").agg(
        turns_per_segment, F.count("*").alias("count")
    )
    oversized = store(sizes.where(F.col("count") > F.col("per_segment")))
    if oversized.isEmpty():
        return _repair_segments(_build_single_segments(rows), whole=True)
    with_sizes = skew_join_groups(rows, oversized, ["conversation"], "left").drop(
        "count"
    )
    repaired = _repair_segments(
        _build_single_segments(with_sizes.where(F.isnull("per_segment"))), whole=True
    )
    return repaired.unionByName(
        _repair_segments(
            _link_segments(
                _split_into_segments(with_sizes.where(F.isnotnull("per_segment")))
            ),
            whole=False,
        )
    )


def _build_single_segments(turns: DataFrame) -> DataFrame:
    """Aggregate each conversation into a single segment."""
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("conversation", "role", "text").orderBy("turn")
        )
        > 1
    )
    flagged_turns = turns.repartition("conversation").withColumns(
        {"seen": is_duplicate, "segment": F.lit(0).cast("long")}
    )
    null_turn = F.lit(None).cast("struct<turn: long, role: string>")
    boundary_columns = {
        "symbols": F.concat("symbols", F.lit(END)),
        "entry": F.lit(START),
        "exit": F.lit(END),
        "before": null_turn,
    }
    return _aggregate_segments(flagged_turns).withColumns(boundary_columns)


def _split_into_segments(turns: DataFrame) -> DataFrame:
    """Split long conversations into segments. Range partitioning lets one conversation span many tasks."""
    sort_columns = ["conversation", "turn", "role"]
    # Samples for the range bounds are collected on the driver, and a text prefix works as well as the full text.
    partitioned = turns.repartitionByRange(
        get_task_count(turns.sparkSession), *sort_columns, F.left("text", F.lit(64))
    )
    content = F.struct("role", F.unhex(F.sha2("text", 256)).alias("digest"))
    helper_columns = {"position": F.monotonically_increasing_id(), "content": content}
    sorted_turns = store(
        partitioned.sortWithinPartitions(*sort_columns, "text").withColumns(
            helper_columns
        )
    )
    dedup_key = ["conversation", "content"]
    first_occurrences = sorted_turns.groupBy(dedup_key).agg(
        F.min("position").alias("first"), F.count("*").alias("count")
    )
    joined = skew_join_groups(
        sorted_turns,
        store(first_occurrences.where(F.col("count") > 1)),
        dedup_key,
        "left",
    )
    is_duplicate = F.col("position") > F.coalesce("first", "position")
    return store(
        _aggregate_segments(
            joined.withColumns(
                {"seen": is_duplicate, "segment": F.expr("position DIV per_segment")}
            )
        )
    )


def _aggregate_segments(flagged_turns: DataFrame) -> DataFrame:
    """Aggregate each segment into its sorted `rows`, their `symbols` and a count per defect type."""
    last_char = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    defect = (
        F.when(last_char == "", "blank")
        .when(F.col("seen"), "duplicate")
        .when(~last_char.isin(*SENTENCE_TERMINATORS), "truncated")
    )
    role_initial = F.left("role", F.lit(1))
    role_code = F.when(role_initial.isin("s", "u", "a"), role_initial).otherwise(OTHER)
    symbol = (
        F.when(F.isnull("fault"), role_code)
        .when(F.col("fault") == "truncated", F.upper(role_code))
        .otherwise(UNUSABLE)
    )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", "seen", "symbol"))
    )
    return (
        flagged_turns.withColumn("fault", defect)
        .withColumn("symbol", symbol)
        .groupBy(SEGMENT_KEY)
        .agg(
            sorted_rows.alias("rows"),
            *(F.count_if(F.col("fault") == name).alias(name) for name in DEFECT_TYPES),
        )
        .withColumn("symbols", F.array_join("rows.symbol", ""))
    )


def _link_segments(segments: DataFrame) -> DataFrame:
    """Add each segment's `entry` and `exit` states in the minimum-cost repair, and the preceding row as `before`.

    This gathers about 1 KB per segment, comparable to its share of the audit, and no text.
    """
    entry_states = tuple(derivations.ROLE_TRANSITIONS)

    def rank_spans(symbols: str) -> list[tuple]:
        spans = [
            span
            for entry_state in entry_states
            for span in find_min_cost_spans(
                build_row_steps(symbols), entry_state
            ).values()
        ]
        sorted_spans = sorted(spans, key=lambda span: span.audit)
        return [
            (span.entry, span.exit, span.cost, rank)
            for rank, span in enumerate(sorted_spans)
        ]

    @F.arrow_udf(from_arrow_type(SPANS_TYPE))
    def summarise_segments(symbols: pa.Array) -> pa.Array:
        return pa.array(map(rank_spans, symbols.to_pylist()), SPANS_TYPE)

    def resolve_boundaries(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("segment")
        exit_states = find_optimal_exit_states(
            [span.values() for span in spans.as_py()] for spans in summaries["spans"]
        )
        previous_turns = summaries["last"].take(
            pa.array([None, *range(len(exit_states) - 1)], pa.int64())
        )
        boundary_columns = {
            "entry": pa.array([START, *exit_states[:-1]]),
            "exit": pa.array(exit_states),
            "before": previous_turns,
        }
        return pa.table(
            {
                "serial": summaries["serial"],
                "segment": summaries["segment"],
                **boundary_columns,
            }
        )

    # Conversation ids can have any type, so pass a numeric surrogate key to Python.
    segment_stats = segments.groupBy("conversation").agg(
        F.max("segment").alias("final"), F.count("*").alias("count")
    )
    keyed_stats = store(
        segment_stats.withColumn("serial", F.monotonically_increasing_id())
    )
    with_end_marker = skew_join_groups(
        segments, keyed_stats, ["conversation"]
    ).withColumn(
        "symbols",
        F.concat(
            "symbols", F.when(F.col("segment") == F.col("final"), END).otherwise("")
        ),
    )
    last_turn = F.struct(
        *(F.element_at(f"rows.{name}", -1).alias(name) for name in ("turn", "role"))
    )
    summaries = with_end_marker.select(
        "serial",
        "segment",
        last_turn.alias("last"),
        summarise_segments("symbols").alias("spans"),
    )
    boundary_schema = "serial long, segment long, entry string, exit string, before struct<turn: long, role: string>"
    return with_end_marker.join(
        store(
            summaries.groupBy("serial").applyInArrow(
                resolve_boundaries, boundary_schema
            )
        ),
        ["serial", "segment"],
    )


def _repair_segments(segments: DataFrame, whole: bool) -> DataFrame:
    def compute_repair(encoded_segment: str) -> tuple:
        entry_state = encoded_segment[0]
        goal_state = encoded_segment[1]
        symbols = encoded_segment[2:]
        span = find_min_cost_spans(build_row_steps(symbols), entry_state, goal_state)[
            goal_state
        ]
        return span.cost, span.audit, apply_edits(symbols, span)

    @F.arrow_udf(from_arrow_type(REPAIR_TYPE))
    def compute_repairs(encoded_segments: pa.Array) -> pa.Array:
        distinct = encoded_segments.dictionary_encode()
        return pa.array(
            map(compute_repair, distinct.dictionary.to_pylist()), REPAIR_TYPE
        ).take(distinct.indices)

    def build_repaired_turn(turn_ref: Column) -> Column:
        row = F.get("rows", turn_ref["row"])
        role = F.coalesce(turn_ref["role"], row["role"])
        text = F.coalesce(row["text"], F.lit(""))
        return F.struct(
            row["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    def is_invalid_transition(row: Column, index: Column) -> Column:
        previous_role = F.coalesce(
            F.get("rows", index - 1)["role"], F.col("before.role")
        )
        return ~F.concat(
            F.left(previous_role, F.lit(1)), F.left(row["role"], F.lit(1))
        ).isin(*VALID_ROLE_TRANSITIONS)

    turn_numbers = F.array_distinct(
        F.array_compact(F.concat(F.array("before.turn"), "rows.turn"))
    )
    missing_count = (
        F.array_max("numbers").cast("decimal(21, 0)")
        - F.array_min("numbers")
        + 1
        - F.size("numbers")
    )
    with_repairs = segments.withColumns(
        {
            "repair": compute_repairs(F.concat("entry", "exit", "symbols")),
            "numbers": turn_numbers,
        }
    )
    return with_repairs.select(
        "conversation.conv_id",
        F.lit(whole).alias("whole"),
        "segment",
        F.zeroifnull(missing_count).try_cast("long").alias("gaps"),
        *DEFECT_TYPES,
        F.size(F.filter("rows", is_invalid_transition)).cast("long").alias("illegal"),
        "repair.cost",
        "repair.audit",
        F.transform("repair.picks", build_repaired_turn).alias("turns"),
    )
