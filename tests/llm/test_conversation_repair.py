"""Tests for conversation repair. All conversations are synthetic."""

import random
import re
from functools import cache
from itertools import groupby, pairwise, product

import pytest

from pedalcast.llm import conversation_repair, queries
from pedalcast.llm.conversation_repair import METRIC_COLUMNS, repair_conversations
from pedalcast.llm.derivations import END, START, find_min_cost_spans, build_row_steps
from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def reference_repair(rows: list[tuple]) -> tuple:
    """Repair one conversation's (turn, role, text) rows by recursing on suffixes. Return its metrics, audit and turns."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        )
    )
    defect_codes, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(WHITESPACE_CHARS)[-1:]
        defect_codes.append(
            "b"
            if not last_char
            else "d" if (role, text) in seen else "" if last_char in ".!?" else "t"
        )
        seen.add((role, text))

    @cache
    def find_best_repair(index: int, prev_role: str, num_inserts: int) -> tuple:
        candidates = (
            [(0, "", ())]
            if index == len(rows) and prev_role in ("", "a")
            else [(float("inf"), "", ())]
        )
        edits = [
            (2, "I", (None, role, ""), index, num_inserts + 1)
            for role in ("user", "assistant")
            if num_inserts < 2
        ]
        if index < len(rows):
            cost, audit, turns = find_best_repair(index + 1, prev_role, 0)
            candidates.append((cost + 3, "D" + audit, turns))
        if index < len(rows) and defect_codes[index] in "t":
            (turn, original_role, text), truncation_cost = rows[index], len(
                defect_codes[index]
            )
            edits.append(
                (truncation_cost, "K", (turn, original_role, text), index + 1, 0)
            )
            edits += [
                (2 + truncation_cost, "R", (turn, role, text), index + 1, 0)
                for role in ("user", "assistant")
            ]
        for edit_cost, edit_code, output_turn, next_index, next_num_inserts in edits:
            if output_turn[1] and prev_role + output_turn[1][0] in (
                "s",
                "u",
                "su",
                "ua",
                "au",
            ):
                cost, audit, turns = find_best_repair(
                    next_index, output_turn[1][0], next_num_inserts
                )
                candidates.append(
                    (cost + edit_cost, edit_code + audit, (output_turn, *turns))
                )
        return min(candidates, key=lambda candidate: candidate[:2])

    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        first[1][:1] + second[1][:1] not in ("su", "ua", "au")
        for first, second in pairwise(rows)
    )
    return (
        gaps,
        *map(defect_codes.count, "bdt"),
        illegal_transitions,
        *find_best_repair(0, "", 0),
    )


def reference_repairs_by_id(rows: list[tuple]) -> dict:
    conv_ids = {row[0] for row in rows}
    return {
        conv_id: reference_repair([row[1:] for row in rows if row[0] == conv_id])
        for conv_id in conv_ids
    }


def collect_repairs(result_df) -> dict:
    """Collect the repairs keyed by conversation id, combining each conversation's segments."""
    repairs_by_id = {}
    for conv_id, group in groupby(
        result_df.orderBy("conv_id", "segment").collect(), lambda row: row.conv_id
    ):
        segments = list(group)
        metrics = (
            sum(segment[name] for segment in segments) for name in METRIC_COLUMNS
        )
        turns = tuple(tuple(turn) for segment in segments for turn in segment.turns)
        repairs_by_id[conv_id] = (
            *metrics,
            "".join(segment.audit for segment in segments),
            turns,
        )
    return repairs_by_id


def make_malformed_turns(num_conversations: int = 120) -> list[tuple]:
    """Generate rows with duplicate turn numbers and nulls in any column except the id.

    The data is skewed: conversation 0 holds about a third of all rows.
    """
    rng, rows = random.Random(0), []
    for conv_id, length in enumerate(
        [2 * num_conversations, *(rng.randint(1, 8) for _ in range(num_conversations))]
    ):
        for i in range(length):
            turn = rng.choice([None, i - 1, *[i] * 9])
            role = rng.choice(
                [
                    None,
                    "",
                    "tool",
                    "agent",
                    "User",
                    "system",
                    *["user", "assistant"] * 6,
                ]
            )
            text = rng.choice(
                [None, " \n", "Again.", f"Cut {i}", f"é{i}! \t", *[f"Turn {i}?"] * 7]
            )
            rows.append((conv_id, turn, role, text))
    return rows


def test_min_cost_search_matches_exhaustive_search():
    def compute_audit_cost(symbols: str, audit: str) -> float:
        """Return an audit's cost, or infinity if it is invalid. The number of output turns determines the expected roles."""
        num_turns = len(audit) - audit.count("D")
        expected_roles = "s" * (num_turns % 2) + "ua" * (num_turns // 2)
        role_iter = iter(expected_roles)
        symbol_iter = iter(symbols)
        cost = 0 if re.fullmatch("(s?(ua)+)?", expected_roles) else float("inf")
        for edit in audit:
            symbol = "" if edit == "I" else next(symbol_iter)
            role = "" if edit == "D" else next(role_iter)
            is_allowed = {
                "K": symbol.lower() == role,
                "R": symbol != "x" and role != "s",
                "I": role != "s",
                "D": True,
            }
            edit_costs = {
                "K": symbol.isupper(),
                "R": 2 + symbol.isupper(),
                "I": 2,
                "D": 3,
            }
            cost += edit_costs[edit] if is_allowed[edit] else float("inf")
        return cost

    for symbols in (
        "".join(letters)
        for length in range(4)
        for letters in product("suaoSAx", repeat=length)
    ):
        edits = [inserts + edit for inserts in ("", "I", "II") for edit in "KRD"]
        audits = map("".join, product(*[edits] * len(symbols), ("", "I", "II")))
        best_span = find_min_cost_spans(build_row_steps(symbols + END), START, END)[END]
        assert (best_span.cost, best_span.audit) == min(
            (compute_audit_cost(symbols, audit), audit) for audit in audits
        )


def test_repairs_match_hand_computed_results(spark):
    rows = [
        *[
            (1, 0, "system", "Be brief."),
            (1, 1, "user", "Why?"),
            (1, 4, "assistant", "Because. "),
        ],
        *[
            (2, 0, "user", "One."),
            (2, 1, "user", "Two"),
            (2, 1, "user", "Two"),
            (2, 2, "assistant", "\t"),
        ],
        (3, 7, "assistant", "Unasked."),
        (4, None, "system", "Alone."),
    ]
    assert collect_repairs(
        repair_conversations(create_df(spark, rows, TURNS_SCHEMA))
    ) == {
        1: (2, 0, 0, 0, 0, 0, "KKK", tuple(row[1:] for row in rows[:3])),
        2: (0, 1, 1, 1, 2, 9, "KRDD", ((0, "user", "One."), (1, "assistant", "Two"))),
        3: (0, 0, 0, 0, 0, 2, "IK", ((None, "user", ""), (7, "assistant", "Unasked."))),
        4: (0, 0, 0, 0, 0, 3, "D", ()),
    }


def test_query_matches_reference_repair(spark, tables):
    rows = [
        tuple(row.values()) for row in tables.query("FROM conversations").to_pylist()
    ]
    assert collect_repairs(
        queries.conversation_repair(spark, tables.folder)
    ) == reference_repairs_by_id(rows)


@pytest.mark.parametrize("segment_turns", [1, 5, 1000])
def test_repair_is_independent_of_segment_size(spark, shuffled_joins, segment_turns):
    rows = make_malformed_turns()
    result_df = repair_conversations(
        create_df(spark, rows, TURNS_SCHEMA).repartition(5), segment_turns
    )
    assert collect_repairs(result_df) == reference_repairs_by_id(rows)
    assert (
        result_df.selectExpr("max(length(replace(audit, 'I')))").first()[0]
        <= segment_turns
    )


def test_handles_edge_case_conversations_and_empty_input(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SEGMENT_BYTES", 6 * 2**20)
    long_text = "word " * 2**20
    rows = [
        (None, None, None, None),
        (None, 3, "user", long_text),
        (None, 3, "user", long_text),
        (-1, 0, "u", "…"),
    ]
    result_df = repair_conversations(
        with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA))
    )
    assert collect_repairs(result_df) == reference_repairs_by_id(rows)
    assert result_df.filter("conv_id IS NULL").count() == 3
    assert repair_conversations(create_df(spark, [], TURNS_SCHEMA)).isEmpty()
    gap_overflow_df = create_df(
        spark,
        [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")],
        TURNS_SCHEMA,
    )
    assert tuple(
        repair_conversations(gap_overflow_df).select("gaps", "audit").first()
    ) == (None, "KK")
