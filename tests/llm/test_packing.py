import os
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from pedalcast.llm import queries, tokens
from pedalcast.llm.packing import assemble_sequences, best_fit, lower_bound, pack
from pedalcast.llm.tokens import tokenize_into_pieces
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, create_df


def get_tokenizer_path(file_name: str = queries.TOKENIZER_FILE_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def expected_pieces(
    rows: list[tuple], tokenizer_file: str, max_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(token_ids[start:][:max_length]),
                    token_ids[start:][:max_length].tobytes(),
                )
            )
    return pieces


def count_valid_sequences(packed_pdf: pd.DataFrame, capacity: int) -> int:
    packed_pdf = packed_pdf.fillna({"length": 0}).sort_values(
        ["sequence_id", "offset", "length"]
    )
    end_offsets = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (end_offsets - packed_pdf.length == packed_pdf.offset).all() and (
        end_offsets <= capacity
    ).all()
    return packed_pdf.sequence_id.nunique()


@pytest.mark.parametrize(
    "name, by_word",
    [
        (queries.TOKENIZER_FILE_NAME, True),
        (queries.TOKENIZER_FILE_NAME, False),
        ("byte_bpe_50k.json", False),
    ],
)
def test_pieces_match_full_text_tokenization(odd_docs, monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "PORTION_BYTES", 300)
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 5000)
    pieces_df = tokenize_into_pieces(
        odd_docs, get_tokenizer_path(name), 100, 1, by_word
    )
    assert Counter(collect_sorted_rows(pieces_df)) == Counter(
        expected_pieces(EDGE_CASE_ROWS, name, 100)
    )


def test_by_word_rejects_whitespace_sensitive_tokenizer(odd_docs):
    with pytest.raises(ValueError, match="white space"):
        tokenize_into_pieces(
            odd_docs, get_tokenizer_path("byte_bpe_50k.json"), 100, 1, by_word=True
        )


def test_query_packs_sample_within_one_sequence_of_optimal(spark, tables):
    packed_df = queries.best_fit_packing(spark, tables.folder)
    docs = tables.frame("SELECT doc_id, text FROM documents").values.tolist()
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1]))
        for piece in expected_pieces(docs, queries.TOKENIZER_FILE_NAME, 4096)
    ]
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    packed_pdf = packed_df.toArrow().to_pandas()
    assert (
        count_valid_sequences(packed_pdf, 4096)
        <= np.ceil(packed_pdf.length.sum() / 4096) + 1
    )


def test_assemble_sequences_preserves_every_piece(odd_docs):
    sequences_df = assemble_sequences(
        pack(
            tokenize_into_pieces(odd_docs, get_tokenizer_path(), 512, 1, by_word=True),
            512,
        )
    )
    actual = [
        (doc_id, token_bytes[4 * start : 4 * end])
        for _, length, token_bytes, doc_ids, offsets in sequences_df.collect()
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], length])
    ]
    expected = expected_pieces(EDGE_CASE_ROWS, queries.TOKENIZER_FILE_NAME, 512)
    assert Counter(actual) == Counter((piece[0], piece[-1]) for piece in expected)


def test_best_fit_selects_sequence_with_least_remaining_capacity():
    sequence_ids, offsets = best_fit(np.array([7, 5, 4, 1, 3]), 10)
    assert sequence_ids.tolist() == [0, 1, 1, 1, 0] and offsets.tolist() == [
        0,
        0,
        5,
        9,
        7,
    ]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 30).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(0, capacity), max_size=6)
        )
    )
)
def test_lower_bound_is_between_volume_bound_and_optimum(case):
    capacity, lengths = case
    min_sequences = min(
        len(set(best_fit(np.array(order, int), capacity)[0]))
        for order in set(permutations(lengths))
    )
    assert (
        np.ceil(sum(lengths) / capacity)
        <= lower_bound(np.array(lengths, int), capacity)
        <= min_sequences
    )


@pytest.mark.parametrize(
    "lengths, bound", [([51] * 9, 9), ([34] * 9, 5), ([80] * 4 + [30] * 6, 6)]
)
def test_lower_bound_accounts_for_unusable_capacity(lengths, bound):
    assert lower_bound(np.array(lengths), 100) == bound


def test_exchanges_reduce_sequence_count_in_partitions_with_optimality_gap(
    spark, shuffled_joins
):
    lengths = np.random.default_rng(0).integers(200, 560, 3000).tolist()
    pieces_df = create_df(spark, zip(lengths), "length int")
    before_pdf, after_pdf = (
        pack(pieces_df, 1000, 100, exchanges).toArrow().to_pandas()
        for exchanges in (0, 3)
    )
    assert before_pdf.gap.max() > 0 and sorted(after_pdf.length) == sorted(lengths)
    assert count_valid_sequences(after_pdf, 1000) < count_valid_sequences(
        before_pdf, 1000
    )


def test_packs_duplicate_null_and_full_capacity_lengths(spark):
    rows = [(5, "old")] * 4 + [(None, "old"), (0, None), (10, None)]
    pieces_df = with_conflicting_columns(
        create_df(spark, rows, "length int, gap string")
    )
    packed_df = pack(pieces_df, 10)
    assert_conflicting_columns_preserved(packed_df)
    assert count_valid_sequences(packed_df.toArrow().to_pandas(), 10) == 3
    assert collect_sorted_rows(packed_df, "gap") == [(0,)] * 7
    with pytest.raises(ValueError, match="1 pieces"):
        pack(pieces_df, 9)


def test_empty_input_yields_no_pieces(no_docs):
    assert pack(queries.encode_documents(no_docs), 10).isEmpty()


@pytest.mark.parametrize(
    "change", ["none", "keep_case", "split_at_spaces", "add_token"]
)
def test_plain_word_fast_path_preserves_token_ids(spark, tmp_path, change):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    if change == "keep_case":
        tokenizer.normalizer = normalizers.NFC()
    elif change == "split_at_spaces":
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    elif change == "add_token":
        tokenizer.add_tokens(["uick"])
    tokenizer.save(tokenizer_path := str(tmp_path / "tokenizer.json"))
    rows = [(1, "The QUICK, quick fox's den... (Really?!) It's 42nd; J\u030cust e.g.")]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, rows), tokenizer_path, 100, 1, by_word=True
    )
    assert collect_sorted_rows(pieces_df) == expected_pieces(rows, tokenizer_path, 100)


def test_pack_matches_reference_best_fit_decreasing(spark):
    lengths = np.random.default_rng(0).integers(1, 100, 400).tolist()
    loads = []
    expected = []
    for length in sorted(lengths, reverse=True):
        loads.append(0)
        best_bin = loads.index(max(load for load in loads if load + length <= 100))
        expected.append((length, loads[best_bin]))
        loads[best_bin] += length
    packed_df = pack(create_df(spark, zip(lengths), "length long"), 100)
    assert collect_sorted_rows(packed_df, "length", "offset") == sorted(expected)
    assert collect_sorted_rows(
        packed_df.groupBy("sequence_id").sum("length"), "sum(length)"
    ) == sorted(zip(filter(None, loads)))
