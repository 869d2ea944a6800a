import random
from collections import Counter

import pytest
from xxhash import xxh3_64_intdigest

from pedalcast.llm import line_dedup, queries
from pedalcast.llm.line_dedup import delete_repeated_lines, winnow
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
)
from tests.support import collect_sorted_rows


def reference_line_dedup(
    rows: list[tuple],
    min_lines: int,
    long_line_bytes: int | None,
    min_doc_freq: int | None = 5,
) -> list:
    seen, results = set(), []
    doc_freqs = Counter(
        line
        for _, text in rows
        for line in set(map(bytes.strip, text.encode().split(b"\n")))
    )
    common_lines = {
        line
        for line, doc_freq in doc_freqs.items()
        if min_doc_freq and doc_freq >= min_doc_freq and len(line) >= 16
    }
    for doc_id, text in sorted(rows):
        lines, deleted = text.encode().split(b"\n"), set()
        non_blank = [line_no for line_no, line in enumerate(lines) if line.strip()]
        runs = [
            non_blank[i : i + min_lines] for i in range(len(non_blank) - min_lines + 1)
        ]
        if long_line_bytes:
            short_runs = [
                non_blank[i : i + size]
                for size in range(1, min_lines)
                for i in range(len(non_blank) - size + 1)
            ]
            runs += [
                run
                for run in short_runs
                if sum(len(lines[line_no].strip()) for line_no in run)
                >= long_line_bytes
            ]
        runs += [
            [line_no]
            for line_no in non_blank
            if lines[line_no].strip() in common_lines and [line_no] not in runs
        ]
        for run in runs:
            content = tuple(lines[line_no].strip() for line_no in run)
            if content in seen:
                deleted.update(range(run[0], run[-1] + 1))
            seen.add(content)
        kept_bytes = b"\n".join(
            line for line_no, line in enumerate(lines) if line_no not in deleted
        )
        results.append((doc_id, kept_bytes.decode(), sorted(deleted)))
    return results


def test_query_matches_brute_force(spark, tables):
    rows = tables.frame("SELECT doc_id, text FROM documents").values.tolist()
    expected = [
        (doc_id, text, len(deleted))
        for doc_id, text, deleted in reference_line_dedup(rows, 3, 200)
    ]
    assert collect_sorted_rows(queries.line_dedup(spark, tables.folder)) == expected
    num_docs_with_duplicate_runs = sum(
        bool(deleted) for _, _, deleted in reference_line_dedup(rows, 3, 200, None)
    )
    assert 0 < num_docs_with_duplicate_runs < len(
        expected
    ) / 3 and num_docs_with_duplicate_runs < sum(row[2] > 0 for row in expected)


@pytest.mark.parametrize("common_in", [3, None])
def test_deduplicates_common_lines_but_keeps_rare_or_very_short_lines(spark, common_in):
    common_line = "Subscribe to our newsletter"
    rare_line = "A line that two documents have"
    rows = [(doc_id, f"Yes.\ntext {doc_id}\n{common_line}") for doc_id in range(4)]
    rows += [(8, f"{rare_line}\none\n{rare_line}"), (9, rare_line), (9, rare_line)]
    expected = [
        (
            doc_id,
            text.removesuffix(f"\n{common_line}") if doc_id and common_in else text,
        )
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(
            delete_repeated_lines(
                create_documents_df(spark, rows), common_in=common_in
            ),
            "doc_id",
            "text",
        )
        == expected
    )


@pytest.mark.parametrize(
    "min_lines, long_line_bytes", [(1, 10), (2, 10), (3, None), (5, 10)]
)
def test_removes_duplicate_runs_even_when_fingerprint_first_occurs_in_another_run(
    spark, shuffled_joins, min_lines, long_line_bytes
):
    rng = random.Random(0)
    lines = ["a", "b", " b\r", "c", "d", "", " ", "quite a long line"]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choices(lines, [9, 5, 4, 9, 9, 3, 1, 1], k=rng.randrange(15))
            ),
        )
        for doc_id in range(150)
    ]
    result = delete_repeated_lines(
        create_documents_df(spark, rows), min_lines, long_line_bytes
    )
    assert collect_sorted_rows(
        result, "doc_id", "text", "deleted_lines"
    ) == reference_line_dedup(rows, min_lines, long_line_bytes)


def test_extends_match_in_both_directions_and_keeps_shorter_repeats(spark):
    rows = [
        (1, "a\nb\nc\nd\ne\nf"),
        (2, "x\nb\nc\n\nd\ne\ny\na\nb"),
        (3, "z\nz\nz\nz\nz"),
    ]
    result = delete_repeated_lines(create_documents_df(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "text") == [
        rows[0],
        (2, "x\ny\na\nb"),
        (3, "z"),
    ]


def test_removes_duplicate_passage_of_two_short_lines(spark):
    first = random_text(27, 1)
    second = random_text(27, 2)
    assert max(len(first.encode()), len(second.encode())) < 200
    rows = [
        (1, f"{first}\n{second}"),
        (2, f"x\n{first}\n\n{second}\ny"),
        (3, f"{second}\n{first}"),
    ]
    result = delete_repeated_lines(create_documents_df(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "text") == [
        rows[0],
        (2, "x\ny"),
        rows[2],
    ]


def test_run_byte_length_excludes_leading_and_trailing_whitespace(spark):
    at_threshold = f"{'é' * 50}\n{'a' * 100}"
    below_threshold = f" {'b' * 100} \n {'c' * 99} "
    result = delete_repeated_lines(
        create_documents_df(
            spark,
            list(
                enumerate(
                    [at_threshold, at_threshold, below_threshold, below_threshold]
                )
            ),
        )
    )
    assert collect_sorted_rows(result, "doc_id", "text") == list(
        enumerate([at_threshold, "", below_threshold, below_threshold])
    )


@pytest.mark.parametrize("min_lines, long_line_bytes", [(1, None), (3, 4)])
def test_single_hash_collision_does_not_delete_line(
    spark, monkeypatch, min_lines, long_line_bytes
):
    monkeypatch.setattr(
        line_dedup,
        "xxh3_64_intdigest",
        lambda line, seed=0: seed and xxh3_64_intdigest(line, seed),
    )
    docs_df = create_documents_df(spark, [(1, "first"), (2, "other"), (3, "first")])
    result = delete_repeated_lines(docs_df, min_lines, long_line_bytes)
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (1, "first"),
        (2, "other"),
        (3, ""),
    ]


def test_winnow_selects_minimum_in_every_window():
    assert winnow([77, 74, 42, 17, 98, 50, 17, 98, 8, 88], 4) == [3, 6, 8]
    assert winnow([1, 2], 3) == []


def test_handles_edge_case_documents_and_empty_input(odd_docs, no_docs):
    result = delete_repeated_lines(odd_docs)
    expected = [
        (doc_id, "" if (doc_id, text) == (None, random_text(90, 1)) else text)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert Counter(collect_sorted_rows(result, "doc_id", "text")) == Counter(expected)
    assert_conflicting_columns_preserved(result)
    assert delete_repeated_lines(no_docs).isEmpty()
