"""Minimum-cost repair of a role sequence via lightest derivation (Knuth, Information Processing Letters 1977).

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. A span represents a
range of rows that, once edited, moves this grammar from one state to another. An item represents the same for all rows
up to a position, and is derived from two antecedents: a shorter item and a span that starts where that item ends.

Each derivation sums the costs and concatenates the audits (strings of edit codes). This is a superior function in
Knuth's sense: the result never weighs less than the item it extends. It is also monotone: given two equal-cost audits
of one item, neither is a prefix of the other, because the suffix could only contain insertions, which have a positive
cost. An item is therefore final the first time it is popped from the priority queue.
"""

import heapq
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

# Grammar states. Intermediate states are named after the first letter of the most recent role.
START, END = "^", "$"
ROLE_TRANSITIONS = {START: "su", "s": "u", "u": "a", "a": "u"}
ACCEPTING_STATES = (START, "a")
# Roles that an edit can assign to a turn.
ROLES = {"u": "user", "a": "assistant"}
# Rows are encoded as their role's initial or OTHER (uppercase if truncated), or as UNUSABLE. END ends the sequence.
OTHER, UNUSABLE = "o", "x"
# Costs of Keep, Relabel, Delete and Insert, plus the penalty for retaining a truncated row.
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1


class Span(NamedTuple):
    """A transition from state `entry` to state `exit` that consumes `steps` positions."""

    entry: str
    exit: str
    steps: int
    cost: int
    audit: str


Step = Mapping[str, Sequence[Span]]


def find_min_cost_spans(
    steps: Sequence[Step], entry_state: str, goal_state: str | None = None
) -> dict[str, Span]:
    """Return the minimum-cost span over all `steps` from `entry_state` per exit state, stopping at `goal_state`."""
    heap = [(0, "", 0, entry_state)]
    visited = set()
    best_spans = {}
    while heap and goal_state not in best_spans:
        cost, audit, position, state = heapq.heappop(heap)
        if (position, state) in visited:
            continue
        visited.add((position, state))
        if position == len(steps):
            best_spans[state] = Span(entry_state, state, position, cost, audit)
            continue
        for span in steps[position].get(state, ()):
            if (position + span.steps, span.exit) not in visited:
                heapq.heappush(
                    heap,
                    (
                        cost + span.cost,
                        audit + span.audit,
                        position + span.steps,
                        span.exit,
                    ),
                )
    return best_spans


def build_row_steps(symbols: str) -> list[Step]:
    """Return the candidate edits for each row. An insertion is attached to the row it precedes."""
    return [_STEPS_BY_SYMBOL[symbol] for symbol in symbols]


def find_optimal_exit_states(
    segments: Iterable[Iterable[tuple[str, str, int, int]]],
) -> list[str]:
    """Return each segment's exit state in the minimum-cost repair of the whole conversation.

    Each segment is given as its minimum-cost spans: (entry, exit, cost, audit rank within the segment). Their audits
    all end with an edit of the same row, so none is a prefix of another and ranks sort the same way as the audits.
    """
    steps = [
        _group_by_entry_state(
            Span(entry_state, exit_state, 1, cost, chr(rank) + exit_state)
            for entry_state, exit_state, cost, rank in spans
        )
        for spans in segments
    ]
    return list(find_min_cost_spans(steps, START, END)[END].audit[1::2])


def apply_edits(symbols: str, span: Span) -> list[tuple[int | None, str | None]]:
    """Apply a span's edits and return (source row index, new role) per output turn, with None where not applicable."""
    state, row_index, turns = span.entry, 0, []
    for edit in span.audit:
        if edit == "K":
            state = symbols[row_index].lower()
            turns.append((row_index, None))
        elif edit != "D":
            state = ROLE_TRANSITIONS[state][-1]
            turns.append((row_index if edit == "R" else None, ROLES[state]))
        row_index += edit != "I"
    return turns


def _candidate_edits(symbol: str) -> Iterable[Span]:
    truncation_penalty = TRUNCATED_COST * symbol.isupper()
    for state, next_states in ROLE_TRANSITIONS.items():
        yield Span(state, next_states[-1], 0, EDIT_COSTS["I"], "I")
        if symbol == END:
            yield from [Span(state, END, 1, 0, "")] if state in ACCEPTING_STATES else []
            continue
        yield Span(state, state, 1, EDIT_COSTS["D"], "D")
        if symbol != UNUSABLE:
            yield Span(
                state, next_states[-1], 1, EDIT_COSTS["R"] + truncation_penalty, "R"
            )
        if symbol.lower() in next_states:
            yield Span(
                state, symbol.lower(), 1, EDIT_COSTS["K"] + truncation_penalty, "K"
            )


def _group_by_entry_state(spans: Iterable[Span]) -> Step:
    spans_by_entry = {}
    for span in spans:
        spans_by_entry.setdefault(span.entry, []).append(span)
    return spans_by_entry


_STEPS_BY_SYMBOL = {
    symbol: _group_by_entry_state(_candidate_edits(symbol))
    for symbol in f"sua{OTHER}SUA{OTHER.upper()}{UNUSABLE}{END}"
}
