import re
from collections import Counter

import duckdb
import pytest

from pedalcast.llm import exact_dedup, queries, queries_sql
from pedalcast.llm.exact_dedup import (
    drop_exact_duplicates,
    find_in_index,
    grow_directory,
    mark_exact_copies,
)
from pedalcast.sources.folders import store
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
    sha256,
)
from tests.support import assert_same_rows, collect_sorted_rows


def run_reference_sql(docs_df):
    return duckdb.from_arrow(docs_df.select("doc_id", "text").toArrow()).query(
        "documents", queries_sql.EXACT_DUPLICATES_SQL
    )


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    """Compute the expected deduplication result. Assumes document ids are unique."""
    groups = {}
    for doc_id, text in sorted(rows, key=lambda row: (-len(row[1] or ""), row[0])):
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]", "", text or ""), []).append(doc_id)
    return sorted(
        (member_id, ids[0], len(ids), member_id == ids[0], sha256(normalized))
        for normalized, ids in groups.items()
        for member_id in ids
    )


def test_query_matches_reference_sql_without_python_operators(
    spark, tables, capsys, monkeypatch
):
    monkeypatch.setattr(
        exact_dedup, "store", lambda df, *args: df.explain() or store(df, *args)
    )
    marked_df = queries.exact_dedup(spark, tables.folder)
    assert_same_rows(marked_df, tables.query(queries_sql.EXACT_DUPLICATES_SQL))
    marked_df.explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 5 and not any(
        keyword in plans for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


@pytest.mark.parametrize("first_level_bits", [2, 20])
def test_buckets_split_beyond_first_level_and_lookup_prunes_files(
    spark, tmp_path, monkeypatch, first_level_bits
):
    monkeypatch.setattr(exact_dedup, "FIRST_LEVEL_BITS", first_level_bits)
    rows = [(i, random_text(3, i % 700) + " " * (i % 3)) for i in range(1000)]
    assert collect_sorted_rows(
        mark_exact_copies(
            create_documents_df(spark, rows, 6), str(tmp_path), bucket_keys=2
        )
    ) == reference_exact_dedup(rows)
    buckets = (
        spark.read.parquet(str(tmp_path / "buckets"))
        .toArrow()
        .to_pandas()
        .sort_values("key")
    )
    assert (
        buckets.groupby("bucket").size().max() == 2
        and buckets.bucket.is_monotonic_increasing
    )
    assert buckets.bucket.nunique() < 600 and (tmp_path / "subdirectory").exists() == (
        first_level_bits == 2
    )

    # Corrupt every file except the two that hold this text, so the lookup fails if it reads any other.
    for name, predicate in [("buckets", "keep_id = 500"), ("records", "doc_id = 500")]:
        target_file_name = (
            spark.read.parquet(str(tmp_path / name))
            .where(predicate)
            .select("_metadata.file_name")
            .first()[0]
        )
        other_files = [
            file
            for file in (tmp_path / name).glob("part-*")
            if file.name != target_file_name
        ]
        assert len([file.write_bytes(b"corrupt") for file in other_files]) >= 5
    assert collect_sorted_rows(
        find_in_index(
            create_documents_df(spark, [(1, random_text(3, 500))]), str(tmp_path)
        )
    ) == [(1, True, 500)]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    texts = {1: "ab", 2: "a\x0bb", 3: "a\nb", 4: "a\u00a0b", 5: "AB", None: "ab "}
    marked_df = mark_exact_copies(create_documents_df(spark, list(texts.items())))
    assert collect_sorted_rows(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (None, 2, 4, False),
    ]


def test_handles_edge_case_documents_and_empty_input(odd_docs, no_docs):
    assert_same_rows(
        mark_exact_copies(odd_docs), run_reference_sql(odd_docs).to_arrow_table()
    )
    assert mark_exact_copies(no_docs).isEmpty()


@pytest.mark.parametrize("key_bits", [3, 8])
def test_hash_collisions_are_resolved_by_chaining(
    spark, tmp_path, shuffled_joins, key_bits
):
    docs_df = create_documents_df(
        spark,
        [
            (i, random_text(3, i % 150 if i % 3 else -1) + " " * (i % 4))
            for i in range(600)
        ],
    )
    marked_df = mark_exact_copies(
        docs_df, str(tmp_path), bucket_keys=4, key_bits=key_bits
    )
    assert_same_rows(marked_df, run_reference_sql(docs_df).to_arrow_table())
    buckets = spark.read.parquet(str(tmp_path / "buckets")).toArrow().to_pandas()
    assert (
        buckets.chain_length.max() > 1
        and buckets.groupby("bucket").key.nunique().max() <= 4
    )
    assert buckets.sort_values("key").bucket.is_monotonic_increasing


def test_drop_exact_duplicates_keeps_one_complete_row_per_text(odd_docs, no_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert Counter(
        collect_sorted_rows(deduplicated_df, "doc_id", "text", "source")
    ) == Counter(EDGE_CASE_ROWS[i] for i in (2, 3, 5, 8, 9, 10))
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_conflicting_columns_preserved(deduplicated_df)
    assert drop_exact_duplicates(no_docs).isEmpty()


def test_index_lookup_matches_new_documents_by_content(spark, tmp_path, shuffled_joins):
    mark_exact_copies(
        create_documents_df(spark, [(i, random_text(3, i % 40)) for i in range(80)]),
        str(tmp_path),
        4,
        key_bits=3,
    )
    seeds = {100 + i: i % 60 if i % 3 else 7 for i in range(180)}
    new_docs_df = create_documents_df(
        spark,
        [
            (doc_id, random_text(3, seed).replace(" ", "\n"))
            for doc_id, seed in seeds.items()
        ],
    )
    expected = [
        (doc_id, seed < 40, seed if seed < 40 else None)
        for doc_id, seed in seeds.items()
    ]
    assert collect_sorted_rows(find_in_index(new_docs_df, str(tmp_path))) == expected


def test_index_lookup_handles_edge_cases_and_rejects_incomplete_index(
    spark, odd_docs, no_docs, tmp_path
):
    with pytest.raises(FileNotFoundError):
        find_in_index(odd_docs, str(tmp_path))
    mark_exact_copies(
        create_documents_df(spark, [(7, None), (None, random_text(90, 1))]),
        str(tmp_path),
    )
    matches = {"": (True, 7), random_text(90, 1): (True, None)}
    expected = [
        (doc_id, *matches.get((text or "").strip(), (False, None)))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert Counter(
        collect_sorted_rows(find_in_index(odd_docs, str(tmp_path)))
    ) == Counter(expected)
    assert find_in_index(no_docs, str(tmp_path)).isEmpty()


def test_directory_doubling_splits_only_overflowing_buckets():
    assert grow_directory({}, 3, 2) == [0]
    assert grow_directory({0b000: 2, 0b001: 1, 0b110: 2}, 3, 2) == [
        3,
        3,
        2,
        2,
        1,
        1,
        1,
        1,
    ]
    assert grow_directory({0b0: 9}, 1, 2) == [1, 1]
