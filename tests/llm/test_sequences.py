from collections import Counter

import numpy as np
import pytest

from pedalcast.llm import queries
from pedalcast.llm.packing import assemble_sequences, pack, pack_and_assemble
from tests.llm.test_packing import expected_pieces
from tests.support import create_df

PIECES_SCHEMA = "doc_id long, length int, ids binary, home string"


def create_random_pieces_df(spark, lengths):
    rng = np.random.default_rng(1)
    rows = [
        (i % 500 or None, length, rng.bytes(4 * length), "other")
        for i, length in enumerate(lengths)
    ]
    return create_df(spark, rows + rows[:3], PIECES_SCHEMA)


def collect_sequence_counts(sequences_df) -> Counter:
    return Counter(
        (*row[:2], bytes(row.ids), tuple(row.doc_ids), tuple(row.offsets))
        for row in sequences_df.collect()
    )


def get_shuffle_write_bytes(executed_df) -> int:
    """Return the shuffle bytes written by the DataFrame's final executed plan. Reused exchanges are counted once."""
    total_bytes = 0
    stack = [executed_df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("shuffleBytesWritten").value()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total_bytes


@pytest.mark.parametrize("exchanges", [0, 3])
def test_pack_and_assemble_matches_two_step_pipeline(spark, shuffled_joins, exchanges):
    pieces_df = create_random_pieces_df(
        spark, [0, 100, *np.random.default_rng(0).integers(20, 56, 1500).tolist()]
    )
    expected = collect_sequence_counts(
        assemble_sequences(pack(pieces_df, 100, 100, exchanges))
    )
    assert (
        collect_sequence_counts(pack_and_assemble(pieces_df, 100, 100, exchanges))
        == expected
    )


def test_pack_and_assemble_shuffles_token_ids_once_instead_of_twice(
    spark, shuffled_joins
):
    lengths = np.random.default_rng(0).geometric(1 / 300, 4000).clip(max=2048).tolist()
    pieces_df = create_random_pieces_df(spark, lengths)
    fused_df = pack_and_assemble(pieces_df, 2048, 1000)
    two_step_df = assemble_sequences(pack(pieces_df, 2048, 1000))
    assert collect_sequence_counts(fused_df) == collect_sequence_counts(two_step_df)
    assert 1 < get_shuffle_write_bytes(fused_df) / (4 * sum(lengths)) < 1.2
    assert get_shuffle_write_bytes(two_step_df) / (4 * sum(lengths)) > 2


def test_empty_input_yields_no_sequences(spark, shuffled_joins):
    assert pack_and_assemble(create_df(spark, [], PIECES_SCHEMA), 10).isEmpty()


def test_training_sequences_preserve_token_ids_of_every_document(spark, tiny_tables):
    actual = [
        (doc_id, bytes(token_bytes[4 * start : 4 * end]))
        for _, length, token_bytes, doc_ids, offsets in queries.training_sequences(
            spark, tiny_tables.folder
        ).collect()
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], length])
    ]
    docs = tiny_tables.frame("SELECT doc_id, text FROM documents").values.tolist()
    assert Counter(actual) == Counter(
        (piece[0], piece[-1])
        for piece in expected_pieces(docs, queries.TOKENIZER_FILE_NAME, 4096)
    )
