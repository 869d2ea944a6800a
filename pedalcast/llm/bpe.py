"""Byte-pair encoding and decoding, with a precomputed lexicon of the corpus's frequent words to speed up encoding.

A word here is a raw byte sequence including its leading whitespace character. Spark counts all words, and the most
frequent are compiled with their token ids into a `transducer`, which each executor fetches once and memory-maps.
Other words go through the tokenizer's own normalizer and pre-tokenizer, followed by the exact `merges`. The lexicon
therefore affects only encoding speed, never the output.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pedalcast.llm.batches import each_value, chunk_by_budget, concat_ranges
from pedalcast.llm.frames import (
    WHITESPACE,
    carried,
    repartition_if_small,
    restore_columns,
    text_or_empty,
)
from pedalcast.llm.merges import NO_SYMBOL, MergeTable
from pedalcast.llm.transducer import Transducer, compile_transducer
from pedalcast.sources.folders import Folder, store

MAX_LEXICON_WORDS = 250_000
MAX_WORD_BYTES = 48
# Compiling a word costs about as much as applying the BPE merges to it this many times.
MIN_WORD_COUNT = 4
PORTION_BYTES = 2 * 2**20
# UTF-8 lead bytes of the non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Fast path: most unseen Latin-script words are a space, letters and trailing punctuation, which map per character.
LATIN1_LETTERS = "".join(char for char in map(chr, range(256)) if char.isalpha())
TRAILING_PUNCTUATION = "!,.:;?"
SIMPLE_WORD_PATTERN = re.compile(f"( [{LATIN1_LETTERS}]+)([{TRAILING_PUNCTUATION}]*)")
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def build_lexicon(
    docs: DataFrame, tokenizer_file: str, max_words: int = MAX_LEXICON_WORDS
) -> bytes:
    """Build a serialized transducer for up to `max_words` of the most frequent words in the `text` column.

    Words with equal counts are included or excluded together. The lexicon is empty if no word is frequent enough.
    """
    words = _collect_frequent_words(docs, max_words)
    ids, counts = _Model(_load_tokenizer_definition(tokenizer_file)).merge_words(
        words.cast(pa.string()).to_pylist()
    )
    return compile_transducer(
        words.to_pylist(), _to_list_array(ids, counts).to_pylist()
    )


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    lexicon: bytes | None = None,
    decode: bool = False,
) -> DataFrame:
    """Encode each full `text` as `ids`, matching the tokenizers library without special tokens, truncation or padding.

    `tokenizer_file` defines a byte-level BPE in that library's format. `lexicon` comes from `build_lexicon` with the
    same tokenizer and any corpus; by default it is built from `docs`. Null text is treated as empty, and invalid UTF-8
    as U+FFFD. Rows are encoded independently, including duplicates. Other columns are kept unless they share a name
    with an output column.

    With `decode`, the same Python worker also adds the output of `decode_ids`, as a second would double memory use.
    """
    spark = docs.sparkSession
    lexicon_name = f"lexicon-{uuid.uuid4().hex}"
    folder = Folder.scratch(spark, lasting=True)
    folder.write_bytes(
        lexicon_name,
        build_lexicon(docs, tokenizer_file) if lexicon is None else lexicon,
    )
    spark.sparkContext.addFile((folder / lexicon_name).path)
    broadcast = spark.sparkContext.broadcast(
        {"definition": _load_tokenizer_definition(tokenizer_file)}
    )

    @F.arrow_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _get_or_build_cached(broadcast, _Model)
        transducer = Transducer(SparkFiles.get(lexicon_name))
        for texts in filter(len, batches):
            chunks = []
            for ids in (
                _encode(texts[start:stop], model, transducer)
                for start, stop in _chunk_texts(texts)
            ):
                decoded = (
                    _get_or_build_cached(broadcast, _Spellings).join(ids)
                    if decode
                    else pa.nulls(len(ids), pa.string())
                )
                chunks.append(
                    pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])
                )
            yield pa.concat_arrays(chunks)
            # Otherwise Arrow retains the freed word tables' memory for the worker's lifetime, across all later jobs.
            pa.default_memory_pool().release_unused()

    text = _to_valid_utf8_bytes(
        F.coalesce(F.col("carried.text").cast("string"), F.lit(""))
    )
    # Mark the UDF nondeterministic so that the optimizer does not re-evaluate it for each downstream use of the ids.
    encoded = repartition_if_small(docs.select(carried())).withColumn(
        "encoded", encode.asNondeterministic()(text)
    )
    return restore_columns(
        encoded,
        **{
            field: F.col("encoded")[field] for field in ["ids", "decoded"][: 1 + decode]
        },
    )


def decode_ids(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode `ids` into a `decoded` column, matching the tokenizers library with special tokens included.

    Null and unknown ids are skipped, and a null or empty array decodes to an empty string. Rows are decoded
    independently, including duplicates. Other columns are kept, but an existing `decoded` column is replaced.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(
        {"definition": _load_tokenizer_definition(tokenizer_file)}
    )

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _get_or_build_cached(broadcast, _Spellings).join(id_lists)

    ids = F.coalesce(F.col("carried.ids"), F.array())
    return restore_columns(df.select(carried()), decoded=decode(ids))


class _Model:
    """BPE encoder for words that are not in the lexicon."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self.merges = MergeTable(
            [
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in pairs
            ]
        )
        # Token id of each byte-level character, indexed by code point: row 0 within a pre-token, row 1 at its end.
        chars = list(map(chr, range(ord(max(_byte_level_alphabet())) + 1)))
        self.symbols = np.array(
            [
                [vocabulary.get(char + end, NO_SYMBOL) for char in chars]
                for end in ("", suffix)
            ]
        )
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        added_token_pattern = "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        self.any_added = re.compile(
            f"({added_token_pattern})" if self.added else "(?!)"
        )

        tokenizer = Tokenizer.from_str(
            json.dumps(
                {**config, "model": {**config["model"], "vocab": {}, "merges": []}}
            )
        )
        self.normalise = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {
            ord(char): "".join(self.pieces(f"{char}a"))[:-1]
            for char in f" {LATIN1_LETTERS}{TRAILING_PUNCTUATION}"
        }
        probe = f" {LATIN1_LETTERS}", TRAILING_PUNCTUATION
        self.takes_plain_words = self.pieces("".join(probe)) == [
            part.translate(self.spelling) for part in probe
        ]
        self.takes_plain_words &= not any(
            SIMPLE_WORD_PATTERN.fullmatch(f" a{content}") for content in self.added
        )

    def pieces(self, text: str) -> list[str]:
        return [pre_token for pre_token, _ in self.split(self.normalise(text))]

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words, returning their concatenated token ids and the token count per word."""
        pre_tokens = []
        word_offsets = [0]
        added_token_ids = {}
        for word in words:
            if (
                simple_match := self.takes_plain_words
                and SIMPLE_WORD_PATTERN.fullmatch(word)
            ):
                pre_tokens += [
                    part.translate(self.spelling)
                    for part in simple_match.groups()
                    if part
                ]
            else:
                for index, part in enumerate(self.any_added.split(word)):
                    if index % 2:
                        added_token_ids[len(pre_tokens)] = self.added[part]
                    pre_tokens += ["!"] if index % 2 else self.pieces(part)
            word_offsets.append(len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        ends = np.cumsum(np.fromiter(map(len, pre_tokens), np.int64))
        symbols = self.symbols[0, code_points]
        symbols[ends - 1] = self.symbols[1, code_points[ends - 1]]
        # Replace each added token's single-character placeholder with its id.
        symbols[ends[list(added_token_ids)] - 1] = list(added_token_ids.values())
        in_vocabulary = symbols != NO_SYMBOL
        ids, counts = self.merges.apply(
            symbols[in_vocabulary],
            np.diff(np.cumsum(in_vocabulary)[ends - 1], prepend=0),
        )
        return ids, np.diff(np.append(0, np.cumsum(counts))[word_offsets])


class _Spellings:
    """Lookup table from token id to decoded bytes. Without a decoder, raw tokens are joined with spaces."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokens = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
        char_to_byte = (
            {char: byte for byte, char in enumerate(_byte_level_alphabet())}
            if config["decoder"]
            else {}
        )

        def decode_token(token: str) -> bytes:
            return (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )

        token_bytes = (
            decode_token(tokens[token_id]) if token_id in tokens else None
            for token_id in range(max(tokens) + 2)
        )
        self.spellings = pa.array(token_bytes, pa.binary())
        self.separator = b"" if config["decoder"] else b" "
        self.known = self.spellings.is_valid().to_numpy(zero_copy_only=False)

    def join(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy().clip(-1, len(self.known) - 1)
        offsets = np.append(0, np.cumsum(id_lists.value_lengths()))
        unknown_indices = np.flatnonzero(~self.known[ids])
        offsets = pa.array(
            offsets - np.searchsorted(unknown_indices, offsets), pa.int32()
        )
        tokens = pa.ListArray.from_arrays(
            offsets, self.spellings.take(np.delete(ids, unknown_indices))
        )
        texts = each_value(pc.binary_join(tokens, self.separator))
        return pa.array((text.decode(errors="replace") for text in texts), pa.string())


def _load_tokenizer_definition(tokenizer_file: str) -> str:
    """Read the tokenizer JSON and validate that this module can reproduce its encoding and decoding exactly."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    words = [" One,", " two ", "\tit's\n", "\n4 "]
    full_text_ids, *per_word_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in ["".join(words), *words]
    )
    if (
        config["model"]["type"] != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or (config["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
        or any(map(config["model"].get, UNSUPPORTED_MODEL_OPTIONS))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in UNSUPPORTED_TOKEN_OPTIONS
        )
        or any(
            char in token["content"]
            for token in config["added_tokens"]
            for char in WHITESPACE
        )
        or full_text_ids != list(chain.from_iterable(per_word_ids))
    ):
        raise ValueError(
            f"{tokenizer_file} is not a plain byte-level BPE that encodes each word on its own"
        )
    return definition


def _byte_level_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible in Latin-1, otherwise the next unused code point from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _get_or_build_cached[T](broadcast: Broadcast, factory: Callable[[str], T]) -> T:
    """Build an object from the tokenizer definition, cached in the broadcast value that a worker keeps across tasks."""
    if factory.__name__ not in broadcast.value:
        broadcast.value[factory.__name__] = factory(broadcast.value["definition"])
    return broadcast.value[factory.__name__]


def _to_valid_utf8_bytes(text: Column) -> Column:
    return F.make_valid_utf8(text).cast("binary")


def _collect_frequent_words(docs: DataFrame, max_words: int) -> pa.Array:
    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            for start, stop in _chunk_texts(texts):
                counts = pa.RecordBatch.from_struct_array(
                    _split_words(texts[start:stop])[0].value_counts()
                )
                yield counts.filter(
                    pc.less_equal(pc.binary_length(counts["values"]), MAX_WORD_BYTES)
                )

    texts = repartition_if_small(
        docs.select(_to_valid_utf8_bytes(text_or_empty()).alias("text"))
    )
    totals = (
        texts.mapInArrow(count_words, "values binary, counts long")
        .groupBy("values")
        .agg(F.sum("counts"))
    )
    frequent_words = store(
        totals.toDF("word", "times").filter(F.col("times") >= MIN_WORD_COUNT)
    )
    # Safe to collect: a corpus of N words has fewer than sqrt(2 * N) distinct word frequencies.
    frequency_cutoff, cumulative_words = 0, 0
    for frequency, num_words in sorted(
        frequent_words.groupBy("times").count().collect(), reverse=True
    ):
        cumulative_words += num_words
        if cumulative_words > max_words:
            frequency_cutoff = frequency
            break
    return (
        frequent_words.filter(F.col("times") > frequency_cutoff)
        .toArrow()["word"]
        .combine_chunks()
    )


def _chunk_texts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    return chunk_by_budget(pc.binary_length(texts).to_numpy(), PORTION_BYTES)


def _get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes, and the offsets that delimit each value."""
    _, offsets_buffer, data_buffer = (values := values.cast(pa.binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts into a flat array of words, and return it with the offsets that delimit each text.

    A word starts at the last character of a whitespace run. If the next character might also be whitespace, it is safe
    to skip the split.
    """
    data, offsets = _get_data_and_offsets(texts)
    is_space = np.isin(np.arange(256), list(WHITESPACE.encode()))
    is_non_space = ~is_space & ~np.isin(
        np.arange(256), list(MULTIBYTE_SPACE_LEAD_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space[data[:-1]] & is_non_space[data[1:]]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return words, np.searchsorted(word_offsets, offsets)


def _encode(texts: pa.Array, model: _Model, transducer: Transducer) -> pa.Array:
    words, text_offsets = _split_words(texts)
    distinct = words.dictionary_encode()
    in_lexicon, lexicon_ids, counts = transducer.look_up(
        *_get_data_and_offsets(distinct.dictionary)
    )
    starts = np.cumsum(counts) - counts
    fallback_ids, counts[~in_lexicon] = model.merge_words(
        distinct.dictionary.filter(~in_lexicon).cast(pa.string()).to_pylist()
    )
    starts[~in_lexicon] = (
        len(lexicon_ids) + np.cumsum(counts[~in_lexicon]) - counts[~in_lexicon]
    )
    word_indices = distinct.indices.to_numpy()
    ids = np.append(lexicon_ids, fallback_ids).astype(np.int32)[
        concat_ranges(starts[word_indices], counts[word_indices])
    ]
    return _to_list_array(
        ids, np.diff(np.append(0, np.cumsum(counts[word_indices]))[text_offsets])
    )


def _to_list_array(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids, pa.int32())
    )
