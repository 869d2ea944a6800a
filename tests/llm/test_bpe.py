import json
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pedalcast.llm import queries
from pedalcast.llm.bpe import build_lexicon, decode_ids, encode_texts
from pedalcast.llm.merges import MergeTable
from pedalcast.llm.transducer import LABELS, Transducer, compile_transducer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
    sha256,
)
from tests.support import collect_sorted_rows, create_df

WORD_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Wide and invisible spaces, a combining accent, and two Hangul letters that compose.
SPECIAL_CODE_POINTS = [
    0x85,
    0xA0,
    0x1680,
    0x2003,
    0x2028,
    0x3000,
    0x200B,
    0xFEFF,
    0x301,
    0x1112,
    0x1161,
]
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x00\x1c",
    *map(chr, SPECIAL_CODE_POINTS),
    *[
        "  ",
        "'s",
        "'LL",
        "''t",
        "it's",
        "e\N{COMBINING ACUTE ACCENT}",
        "İ",
        "ΟΔΟΣ",
        "ǅ",
        "ß",
        "ﬁ",
        "한",
        "漢字",
        "😀",
    ],
    *[
        "12",
        "½",
        "the",
        "The",
        "cat.",
        "...",
        "a" * 70,
        "<|endoftext|>",
        "<|startoftext|>",
        "<|end",
        "</w>",
    ],
]


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*EDGE_CASE_FRAGMENTS, *" " * 20], k=rng.randrange(30)))
        for _ in range(count)
    ]
    unicode_sample = (
        chr(code_point)
        for code_point in range(0, 0x110000, 37)
        if not 0xD800 <= code_point < 0xE000
    )
    return [*texts, " a".join(unicode_sample)]


def load_transducer(content: bytes, folder: Path) -> Transducer:
    path = folder / f"lexicon-{len(list(folder.iterdir()))}"
    path.write_bytes(content)
    return Transducer(str(path))


def look_up(transducer: Transducer, words: list[bytes]) -> list[list[int] | None]:
    found_mask, ids, counts = transducer.look_up(
        np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)])
    )
    return [
        token_ids.tolist() if found else None
        for found, token_ids in zip(found_mask, np.split(ids, np.cumsum(counts)))
    ]


def test_query_matches_reference_tokenizer(spark, tables):
    tokenizer = Tokenizer.from_file(WORD_BPE_PATH)
    expected = []
    for doc_id, text in tables.frame(
        "SELECT doc_id, text FROM documents ORDER BY 1"
    ).values:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, tables.folder)) == expected


@pytest.mark.parametrize("max_words", [0, 10_000])
@pytest.mark.parametrize("file", [WORD_BPE_PATH, BYTE_BPE_PATH], ids=["word", "byte"])
def test_edge_case_texts_match_reference_tokenizer_for_any_lexicon_size(
    spark, file, max_words
):
    texts = make_edge_case_texts(3000)
    tokenizer = Tokenizer.from_file(file)
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    result_df = decode_ids(
        encode_texts(docs_df, file, build_lexicon(docs_df, file, max_words)), file
    )
    _, ids, decoded = map(
        list, zip(*collect_sorted_rows(result_df, "doc_id", "ids", "decoded"))
    )
    assert ids == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert decoded == [
        tokenizer.decode(token_ids, skip_special_tokens=False) for token_ids in ids
    ]
    assert (decoded == texts) == (file == BYTE_BPE_PATH)


def test_lexicon_contains_most_frequent_words_and_is_used_for_encoding(spark, tmp_path):
    docs_df = create_documents_df(
        spark,
        [
            (i, " often" * 9 + " less" * 3 + " fewer" * 3 + f" once{i}")
            for i in range(3)
        ],
    )
    words = [b" often", b" less", b" fewer", b" once1"]
    tokenizer = Tokenizer.from_file(WORD_BPE_PATH)
    ids = [tokenizer.encode(word.decode()).ids for word in words]
    assert look_up(
        load_transducer(build_lexicon(docs_df, WORD_BPE_PATH), tmp_path), words
    ) == [*ids[:3], None]
    assert look_up(
        load_transducer(build_lexicon(docs_df, WORD_BPE_PATH, max_words=2), tmp_path),
        words,
    ) == [ids[0], None, None, None]
    overridden_df = encode_texts(
        create_documents_df(spark, [(1, " less often")]),
        WORD_BPE_PATH,
        compile_transducer([b" often"], [[7, 8]]),
    )
    assert overridden_df.first().ids == [*ids[1], 7, 8]


def test_handles_edge_case_documents_and_empty_input(spark, odd_docs, no_docs):
    result_df = decode_ids(
        encode_texts(odd_docs.withColumn("IDS", F.lit(0)), BYTE_BPE_PATH), BYTE_BPE_PATH
    )
    assert Counter(collect_sorted_rows(result_df, "doc_id", "decoded")) == Counter(
        (row[0], row[1] or "") for row in EDGE_CASE_ROWS
    )
    assert_conflicting_columns_preserved(result_df)
    assert decode_ids(encode_texts(no_docs, WORD_BPE_PATH), WORD_BPE_PATH).isEmpty()
    assert collect_sorted_rows(
        encode_texts(create_documents_df(spark, [(1, None), (2, "")]), WORD_BPE_PATH),
        "ids",
    ) == [([],), ([],)]
    invalid_utf8_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert (
        decode_ids(encode_texts(invalid_utf8_df, BYTE_BPE_PATH), BYTE_BPE_PATH)
        .first()
        .decoded
        == "a�b"
    )


def test_encodes_text_larger_than_batch_and_very_long_word(spark):
    tokenizer = Tokenizer.from_file(WORD_BPE_PATH)
    passage = f" {random_text(1000, 0)}"
    word = random_text(20_000, 1).replace(" ", "")
    expected = [
        (1, tokenizer.encode(passage).ids * 800),
        (2, tokenizer.encode(word).ids),
    ]
    result_df = encode_texts(
        create_documents_df(spark, [(1, passage * 800), (2, word)]), WORD_BPE_PATH
    )
    assert collect_sorted_rows(result_df, "doc_id", "ids") == expected


@pytest.mark.parametrize("file", [WORD_BPE_PATH, BYTE_BPE_PATH], ids=["word", "byte"])
def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, file):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(file)
    id_lists = [
        [rng.randrange(rng.choice([256, 60_000])) for _ in range(rng.randrange(9))]
        for _ in range(500)
    ]
    ids_df = create_df(
        spark, enumerate([*id_lists, None, [None, -4, 300]]), "at long, ids array<long>"
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False)
        for ids in [*id_lists, [], [300]]
    ]
    assert collect_sorted_rows(decode_ids(ids_df, file), "at", "decoded") == list(
        enumerate(expected)
    )


def test_rejects_tokenizer_that_does_not_encode_words_independently(no_docs, tmp_path):
    tokenizer_config = json.loads(Path(BYTE_BPE_PATH).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="each word on its own"):
        encode_texts(no_docs, str(tmp_path / "prefixed.json"))


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text("ab\x00", max_size=5).map(str.encode),
        st.lists(st.integers(0, 2), max_size=3),
    )
)
def test_transducer_accepts_exactly_the_lexicon_and_is_minimal(
    tmp_path_factory, lexicon
):
    transducer = load_transducer(
        compile_transducer(list(lexicon), list(lexicon.values())),
        tmp_path_factory.mktemp("lexicon"),
    )
    prefixes = sorted(
        {word[:length] for word in lexicon for length in range(len(word) + 1)}
    )
    lookup_words = [*prefixes, *(prefix + b"b" for prefix in prefixes), b"", b"\xff"]
    assert look_up(transducer, lookup_words) == list(map(lexicon.get, lookup_words))

    def compute_residual(prefix: bytes) -> frozenset:
        ids_by_suffix = {
            word[len(prefix) :]: tuple(ids)
            for word, ids in lexicon.items()
            if word.startswith(prefix)
        }
        num_emitted = (
            len(os.path.commonprefix(list(ids_by_suffix.values()))) if prefix else 0
        )
        return frozenset(
            (suffix, ids[num_emitted:]) for suffix, ids in ids_by_suffix.items()
        )

    assert len(np.unique(transducer.keys // LABELS)) == len(
        set(map(compute_residual, prefixes))
    )


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(*[st.integers(0, 4)] * 3),
        max_size=12,
        unique_by=lambda merge: merge[:2],
    ),
    st.lists(st.sampled_from([0, 1, 2, 7, 48, 49, 90]), max_size=6),
)
def test_merges_apply_by_rank_then_position_in_short_and_long_words(merges, lengths):
    def reference_merge(word: list[int]) -> list[int]:
        for *pair, merged in merges:
            for i in range(len(word) - 1):
                if word[i : i + 2] == pair:
                    return reference_merge([*word[:i], merged, *word[i + 2 :]])
        return word

    words = [
        np.random.default_rng(seed).integers(0, 3, length).tolist()
        for seed, length in enumerate(lengths)
    ]
    ids, counts = MergeTable(merges).apply(
        np.array(sum(words, []), int), np.array(lengths, int)
    )
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts))[:-1]
    ] == list(map(reference_merge, words))
