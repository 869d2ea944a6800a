"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pedalcast.llm.batches import each_value, chunk_by_budget, concat_ranges
from pedalcast.llm.frames import document_id, repartition_if_small, text_or_empty

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
TOKEN_ID_DTYPE = np.dtype("<u4")
PORTION_BYTES = 4 * 2**20
REMEMBERED_BYTES = 32 * 2**20
TEXT_BATCH_SIZE = 256
TRAILING_PUNCTUATION = '!"#$%&)*,.:;?'
SIMPLE_WORD_PATTERN = re.compile(f"([A-Za-z]+)([{TRAILING_PUNCTUATION}]*)")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split the result into pieces of at most `max_length` tokens.

    Each output row has the `doc_id`, the `piece` index, the `start` and `length` of the piece within the document,
    and the token `ids` as little-endian 32-bit integers. A null or empty text yields only `eos_id`. Every row is
    encoded, including duplicates and rows without an id; other columns are ignored.

    `by_word` encodes each distinct word only once, which is several times faster. It requires a tokenizer that
    discards whitespace and encodes whitespace-separated words independently.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word and not _ignores_white_space(Tokenizer.from_str(definition)):
        raise ValueError(
            f"{tokenizer_path} encodes white space, so it cannot be applied word by word"
        )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = (
                _CachingWordEncoder if by_word else _TextEncoder
            )(broadcast_state.value["definition"])
        for batch in batches:
            for start, stop in chunk_by_budget(
                pc.binary_length(batch["text"]).to_numpy(), PORTION_BYTES
            ):
                ids, counts = broadcast_state.value["encoder"].encode(
                    batch["text"][start:stop]
                )
                ids_with_eos = np.insert(ids, np.cumsum(counts), eos_id)
                yield _split_into_pieces(
                    batch["doc_id"][start:stop], ids_with_eos, counts + 1, max_length
                )
                # Otherwise Arrow holds the freed word tables' memory for the worker's lifetime, across later jobs.
                pa.default_memory_pool().release_unused()

    texts_df = docs.select(
        document_id(docs).alias("doc_id"), text_or_empty().alias("text")
    )
    return repartition_if_small(texts_df).mapInArrow(encode_partition, PIECE_SCHEMA)


class _TextEncoder:
    def __init__(self, definition: str):
        # Disable tokenizer parallelism because each Spark task gets one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        encoded_batches = [
            _flatten(self._id_lists(batch))
            for batch in batched(each_value(texts), TEXT_BATCH_SIZE)
        ]
        return tuple(map(np.concatenate, zip(*encoded_batches)))

    def _id_lists(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class _CachingWordEncoder(_TextEncoder):
    """Encoder that tokenizes only uncached words and caches the results, up to `REMEMBERED_BYTES`."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.words = pa.array([], pa.string())
        self.ids = np.empty(0, TOKEN_ID_DTYPE)
        self.counts = np.empty(0, np.int64)
        self.tokenize = self.tokenizer.model.tokenize
        # The fast path requires lowercasing, splitting off punctuation runs, and no added tokens within simple words.
        probes = [
            "a",
            "Cats.",
            "McDONALDS!!",
            f"{string.ascii_letters}{TRAILING_PUNCTUATION}",
        ]
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        self.takes_plain_words = list(map(self._plain_ids, probes)) == self._id_lists(
            probes
        ) and not any(
            SIMPLE_WORD_PATTERN.fullmatch(f"a{content}") for content in added_tokens
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        # Look up cached words in the batch dictionary, not the reverse, to keep the hash table small.
        dict_indices = (
            pc.index_in(self.words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_hits = np.flatnonzero(dict_indices >= 0)
        cache_indices[dict_indices[cache_hits]] = cache_hits
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))

        new_batches = (
            new_words.slice(start, TEXT_BATCH_SIZE)
            for start in range(0, len(new_words), TEXT_BATCH_SIZE)
        )
        ids, counts = map(
            np.concatenate,
            zip((self.ids, self.counts), *map(self._encode_words, new_batches)),
        )
        if (
            self.words.nbytes + new_words.nbytes + ids.nbytes + counts.nbytes
            <= REMEMBERED_BYTES
        ):
            self.words, self.ids, self.counts = (
                pa.concat_arrays([self.words, new_words]),
                ids,
                counts,
            )
        word_indices = cache_indices[dict_encoded.indices.to_numpy()]
        lengths = counts[word_indices]
        token_offsets = np.concatenate([[0], np.cumsum(lengths)])
        return ids[
            concat_ranges((np.cumsum(counts) - counts)[word_indices], lengths)
        ], np.diff(token_offsets[word_lists.offsets.to_numpy()])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        fast_path_ids = [
            self._plain_ids(word) if self.takes_plain_words else None
            for word in word_list
        ]
        fallback_ids = iter(
            self._id_lists(
                [word for word, ids in zip(word_list, fast_path_ids) if ids is None]
            )
        )
        return _flatten(
            [next(fallback_ids) if ids is None else ids for ids in fast_path_ids]
        )

    def _plain_ids(self, word: str) -> list[int] | None:
        """Encode a word directly with the tokenizer's model, skipping the slower pre- and post-processing.

        Returns None if the word does not match `SIMPLE_WORD_PATTERN`.
        """
        match = SIMPLE_WORD_PATTERN.fullmatch(word)
        return match and [
            token.id
            for part in match.groups()
            if part
            for token in self.tokenize(part.lower())
        ]


def _flatten(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE), np.fromiter(
        map(len, id_lists), np.int64
    )


def _ignores_white_space(tokenizer: Tokenizer) -> bool:
    sample = " One, two\tthree\n\nfour "
    text_encoding, *word_encodings = tokenizer.encode_batch(
        [sample, *sample.split()], add_special_tokens=False
    )
    return text_encoding.ids == [
        token_id for encoding in word_encodings for token_id in encoding.ids
    ]


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-counts // max_length)
    row_idx = np.repeat(np.arange(len(counts)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(counts), piece_counts)
    start = piece_idx * max_length
    length = np.minimum(counts[row_idx] - start, max_length)
    offsets = np.concatenate([[0], np.cumsum(length) * TOKEN_ID_DTYPE.itemsize])
    packed_ids = pa.Array.from_buffers(
        pa.large_binary(),
        len(row_idx),
        [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
    )
    columns = [
        doc_ids.take(row_idx),
        piece_idx.astype(np.int32),
        start,
        length,
        packed_ids.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
