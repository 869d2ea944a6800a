"""Test each operator on texts that exceed the Arrow batch size and differ only at the very end."""

import pytest

from pedalcast.llm import queries
from pedalcast.llm.exact_dedup import mark_exact_copies
from pedalcast.llm.line_dedup import delete_repeated_lines
from pedalcast.llm.mixing import word_count
from pedalcast.llm.near_dedup import group_near_copies
from pedalcast.llm.quality import score_quality, train_quality_model
from pedalcast.llm.substring_dedup import remove_repeated_substrings
from pedalcast.session import ARROW_BATCH_BYTES
from pedalcast.sources.folders import store
from tests.llm.corpora import create_documents_df, random_text
from tests.support import collect_sorted_rows, create_df

NUM_WORDS = 700_000
LONG_TEXT = " ".join(map(str, range(NUM_WORDS)))
TEXT_SUFFIX = random_text(100, 0)


@pytest.fixture(scope="module")
def docs(spark):
    assert len(LONG_TEXT) > ARROW_BATCH_BYTES
    return store(
        create_documents_df(
            spark,
            [
                (1, TEXT_SUFFIX),
                (2, f"{LONG_TEXT}\n{TEXT_SUFFIX}"),
                (3, f"{LONG_TEXT} {TEXT_SUFFIX}"),
                (4, f"{LONG_TEXT} end"),
            ],
        )
    )


def test_marks_exact_duplicates(docs):
    assert collect_sorted_rows(mark_exact_copies(docs), "doc_id", "keep_id") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 4),
    ]


def test_groups_near_duplicates(docs):
    assert collect_sorted_rows(group_near_copies(docs), "doc_id", "component_id") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
    ]


def test_removes_duplicate_suffix(docs):
    pair_df = docs.filter("doc_id < 3")
    assert collect_sorted_rows(delete_repeated_lines(pair_df), "doc_id", "text") == [
        (1, TEXT_SUFFIX),
        (2, LONG_TEXT),
    ]
    deduplicated_rows = collect_sorted_rows(
        remove_repeated_substrings(pair_df, 400), "doc_id", "kept"
    )
    assert deduplicated_rows == [
        (1, TEXT_SUFFIX.encode()),
        (2, f"{LONG_TEXT}\n".encode()),
    ]


def test_counts_all_words_and_tokens(docs):
    last_doc_df = docs.filter("doc_id = 4")
    assert last_doc_df.select(word_count()).first()[0] == NUM_WORDS + 1
    # Expect one token per digit, plus one for the final word and one for the EOS token.
    assert (
        queries.encode_documents(last_doc_df).groupBy().sum("length").first()[0]
        == len(LONG_TEXT.replace(" ", "")) + 2
    )


def test_quality_scores(spark, docs):
    model = train_quality_model(
        docs, create_df(spark, [(1, 1), (2, 0)], "doc_id long, label int")
    )
    first, second, third, fourth = (
        score
        for _, score in collect_sorted_rows(
            score_quality(docs, model), "doc_id", "score"
        )
    )
    assert first > 0.5 > fourth and second == third
