import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalcast.llm import queries, substring_dedup, suffix_arrays
from pedalcast.llm.substring_dedup import remove_repeated_substrings
from pedalcast.llm.suffix_arrays import (
    MinimizerSelector,
    longest_previous_factors,
    sort_suffixes,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
)
from tests.support import collect_sorted_rows


def reference_substring_dedup(
    rows: list[tuple], min_length: int, keep_first: bool
) -> list[tuple]:
    """Return each row's ID, removed spans and remaining bytes. With `keep_first`, rows must be sorted by ID."""
    texts = [(text or "").encode() for _, text, *_ in rows]
    window_counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    seen, results = set(), []
    for (doc_id, *_), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            window = text[i : i + min_length]
            if window in seen if keep_first else window_counts[window] > 1:
                removed_mask[i : i + min_length] = True
            if keep_first:
                seen.add(window)
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (
                doc_id,
                tuple(map(tuple, spans.tolist())),
                np.frombuffer(text, "u1")[~removed_mask].tobytes(),
            )
        )
    return results


def collect_dedup_results(result) -> Counter:
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), row.kept) for row in result.collect()
    )


def make_overlapping_corpus() -> list[tuple]:
    """Build a corpus with overlapping excerpts, a substring shared by a third of the texts, duplicates and periodic texts."""
    rng = random.Random(0)
    passages = [random_text(40, seed) for seed in range(4)]

    def sample_excerpt() -> str:
        start = rng.randrange(150)
        return rng.choice(passages)[start : start + rng.randrange(10, 90)]

    texts = [
        "".join(
            random_text(rng.randrange(4), rng.randrange(10**6)) + sample_excerpt()
            for _ in range(3)
        )
        for _ in range(80)
    ]
    texts += [
        f"{random_text(9, 100 + i)}{passages[0][:25]}{random_text(9, 200 + i % 45)}"
        for i in range(50)
    ]
    texts += [texts[0]] * 5 + ["a" * 32, "b" * 33, "c" * 31, "c" * 31]
    texts += ["xyz" * 200, "yzx" * 11, "de" * 17, "fg" * 16 + "f"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_query_matches_brute_force(spark, tiny_tables):
    rows = tiny_tables.frame("SELECT doc_id, text FROM documents").values.tolist()
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, reference_substring_dedup(rows, 400, keep_first=False)
        )
    ]
    result = collect_sorted_rows(queries.suffix_array_dedup(spark, tiny_tables.folder))
    assert [row[:5] for row in result] == sorted(expected)
    assert 0 < sum(row[3] > 0 for row in expected) < len(expected) / 2

    for (_, text), (_, spans, _), row in zip(
        sorted(rows),
        reference_substring_dedup(sorted(rows), 200, keep_first=True),
        result,
    ):
        char_byte_ranges = pairwise(
            accumulate((len(char.encode()) for char in text), initial=0)
        )
        removed_mask = [
            any(start <= low and high <= end for start, end in spans)
            for low, high in char_byte_ranges
        ]
        expected_text = "".join(
            char for char, is_removed in zip(text, removed_mask) if not is_removed
        )
        assert row[5:] == (
            expected_text,
            len(text.encode()) - len(expected_text.encode()),
        )


def test_query_keeps_first_occurrence_of_51_word_passage_and_respects_utf8_boundaries(
    spark, tmp_path
):
    # The characters on either side of the passage differ in only one of their two UTF-8 bytes.
    passage = random_text(51, 0)
    assert len(passage.encode()) < 398
    texts = [f"é{passage}é", f"{random_text(9, 1)}ũ{passage}è", random_text(300, 2)]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = collect_sorted_rows(
        queries.suffix_array_dedup(spark, str(tmp_path)), "doc_id", "n_removed", "text"
    )
    assert result == [
        (0, 0, texts[0]),
        (1, 0, f"{random_text(9, 1)}ũè"),
        (2, 0, texts[2]),
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_splits_skewed_anchors_without_losing_matches(
    spark, shuffled_joins, monkeypatch, keep_first
):
    monkeypatch.setattr(suffix_arrays, "BLOCK_WINDOWS", 100)
    rows = make_overlapping_corpus()
    result = remove_repeated_substrings(
        create_documents_df(spark, rows), 32, keep_first, sorted_bytes=32 * 20
    )
    assert collect_dedup_results(result) == Counter(
        reference_substring_dedup(rows, 32, keep_first)
    )


@pytest.mark.parametrize("length", [1, 32])
def test_keeps_first_occurrence(spark, length):
    rows = make_overlapping_corpus()
    result = remove_repeated_substrings(create_documents_df(spark, rows), length)
    assert collect_dedup_results(result) == Counter(
        reference_substring_dedup(rows, length, True)
    )


def test_handles_edge_case_documents_and_empty_input(odd_docs, no_docs):
    result = remove_repeated_substrings(odd_docs, 20, keep_first=False)
    assert collect_dedup_results(result) == Counter(
        reference_substring_dedup(EDGE_CASE_ROWS, 20, keep_first=False)
    )
    assert_conflicting_columns_preserved(result)
    assert remove_repeated_substrings(no_docs, 20).isEmpty()


def test_texts_without_duplicates_bypass_shuffle_join_when_broadcast_is_disabled(
    odd_docs, shuffled_joins
):
    result = remove_repeated_substrings(
        odd_docs.selectExpr("*", "NULL AS untyped"), 20, keep_first=False
    )
    assert collect_dedup_results(result) == Counter(
        reference_substring_dedup(EDGE_CASE_ROWS, 20, keep_first=False)
    )
    assert_conflicting_columns_preserved(result)
    union_plan = (
        result._jdf.queryExecution().optimizedPlan().treeString().split("Union")[1]
    )
    candidate_filter_pos = union_plan.index("Filter isnotnull(edges")
    bypass_filter_pos = union_plan.index("Filter isnull(edges")
    assert (
        union_plan.count("Join") == 1
        and union_plan.index("Join") < candidate_filter_pos < bypass_filter_pos
    )


def test_keep_first_retains_tied_rows_and_orders_null_ids_last(spark):
    result = remove_repeated_substrings(
        create_documents_df(spark, [(None, "abcdef"), (5, "abcdef"), (5, "abcdef")]), 4
    )
    assert collect_sorted_rows(result, "doc_id", "kept") == [
        (5, b"abcdef"),
        (5, b"abcdef"),
        (None, b""),
    ]


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.text("ab\x00é", min_size=12, max_size=80), st.integers(1, 12))
def test_longest_previous_factors_match_brute_force(text, depth):
    text_bytes = text.encode()
    prefixes = [text_bytes[i : i + depth] for i in range(len(text_bytes) - depth + 1)]
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(text_bytes, np.uint8), np.arange(len(prefixes)), depth
    )
    assert [prefixes[i] for i in suffix_array] == sorted(prefixes)
    expected = [
        max(
            (
                len(os.path.commonprefix([prefix, prefixes[i]]))
                for prefix in prefixes[:i]
            ),
            default=0,
        )
        for i in suffix_array
    ]
    assert longest_previous_factors(suffix_array.astype(int), lcp).tolist() == expected


@settings(max_examples=50, deadline=None, derandomize=True, database=None)
@given(st.text("abc", min_size=6, max_size=200), st.integers(1, 6))
def test_equal_windows_have_equal_anchors(text, anchor_length):
    _, run_lengths, anchors, _ = np.hstack(
        list(MinimizerSelector(6, anchor_length).runs(text.encode()))
    )
    pairs = set(
        zip(
            (text[i : i + 6] for i in range(len(text) - 5)),
            np.repeat(anchors, run_lengths),
            strict=True,
        )
    )
    assert len(pairs) == len(dict(pairs))


def test_segments_with_unskewed_anchors_are_partitioned_by_anchor_only(
    spark, monkeypatch, capsys
):
    original_store = substring_dedup.store
    rows = make_overlapping_corpus()
    monkeypatch.setattr(
        substring_dedup,
        "store",
        lambda df, *args: df.explain() or original_store(df, *args),
    )
    result = remove_repeated_substrings(create_documents_df(spark, rows), 32)
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange hashpartitioning(anchor" in line
    ]
    assert shuffles and not any("bytes#" in line for line in shuffles)
    assert collect_dedup_results(result) == Counter(
        reference_substring_dedup(rows, 32, keep_first=True)
    )
