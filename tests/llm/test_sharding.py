import heapq
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pedalcast.llm import queries
from pedalcast.llm.sharding import assign_shards, assign_to_least_loaded, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, assert_conflicting_columns_preserved
from tests.support import collect_sorted_rows, create_df


def assert_longest_first_assignment(
    sharded_pdf: pd.DataFrame, group_col: str, num_shards: int
) -> None:
    """Assert that shard loads match greedy longest-first assignment, no group spans shards and slots are contiguous."""
    groups = sharded_pdf.groupby(group_col, dropna=False)
    loads = [0] * num_shards
    for size in sorted(groups["size"].sum(), reverse=True):
        loads[loads.index(min(loads))] += size
    assert (
        np.bincount(
            sharded_pdf.shard, sharded_pdf["size"].fillna(0), num_shards
        ).tolist()
        == loads
    )
    assert groups.shard.nunique().max() == 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )


def test_query_balances_bytes_and_colocates_duplicate_texts(spark, tables):
    docs_pdf = tables.frame("SELECT doc_id, text FROM documents")
    sharded_pdf = (
        queries.balanced_sharding(spark, tables.folder)
        .toArrow()
        .to_pandas()
        .merge(docs_pdf)
    )
    assert (
        len(sharded_pdf) == len(docs_pdf)
        and set(sharded_pdf.law) == {"bytes"}
        and sharded_pdf.grown_shard.isna().all()
    )
    assert sharded_pdf["size"].tolist() == [
        len(text.encode()) + 1 for text in sharded_pdf.text
    ]
    assert sharded_pdf.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in sharded_pdf.text
    ]
    assert_longest_first_assignment(sharded_pdf, "text", 16)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=6),
    st.integers(0, 9),
    st.integers(1, 50),
)
def test_bulk_assignment_matches_sequential_assignment(loads, size, count):
    heap = sorted((load, shard) for shard, load in enumerate(loads))
    expected_heap = list(heap)
    expected_counts = Counter()
    for _ in range(count):
        load, shard = heapq.heappop(expected_heap)
        heapq.heappush(expected_heap, (load + size, shard))
        expected_counts[shard] += 1
    assert assign_to_least_loaded(heap, size, count) == expected_counts and sorted(
        heap
    ) == sorted(expected_heap)


def test_assignment_with_skewed_groups_and_sizes_is_independent_of_partitioning(
    spark, shuffled_joins
):
    rows = [(i, i if i % 3 else None, 5 if i % 2 else i % 40) for i in range(3000)]
    df = create_df(spark, rows, "doc_id long, family long, size long")
    first_df, second_df = (
        assign_shards(df.repartition(num_partitions), 5, F.col("size"), F.col("family"))
        for num_partitions in (2, 9)
    )
    assert_longest_first_assignment(first_df.toArrow().to_pandas(), "family", 5)
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)


def test_writes_edge_case_documents_partitioned_by_shard_in_slot_order(
    odd_docs, tmp_path
):
    sized_df = odd_docs.withColumns(
        {"size": F.octet_length("text"), "slot": F.lit("old")}
    )
    sharded_df = assign_shards(sized_df, 3, F.col("size"), F.sha2("text", 256))
    assert_conflicting_columns_preserved(sharded_df)
    assert_longest_first_assignment(sharded_df.toArrow().to_pandas(), "text", 3)

    write_shards(sharded_df, str(tmp_path / "shards"))
    slots_per_shard = [
        [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_per_shard) and sum(
        map(len, slots_per_shard)
    ) == len(EDGE_CASE_ROWS)


def test_accepts_empty_input_and_rejects_zero_shards(no_docs):
    assert assign_shards(no_docs, 4, F.lit(1), F.col("text")).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(no_docs, 0, F.lit(1), F.col("text"))


def test_query_treats_null_text_as_empty_string(spark, tmp_path):
    docs_df = spark.sql("VALUES (1, NULL), (2, ''), (3, 'é') AS docs(doc_id, text)")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_rows(
        queries.balanced_sharding(spark, str(tmp_path)),
        "doc_id",
        "size",
        "text_crc32",
        "shard",
    )
    assert actual == [(1, 1, 0, 1), (2, 1, 0, 1), (3, 3, zlib.crc32("é".encode()), 0)]
