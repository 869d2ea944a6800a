"""Learn word vectors by random indexing (Kanerva et al., CogSci 2000) and pool them into document vectors.

Every word has a fixed, sparse index vector with a few random entries of 1 and -1. Its context vector is the sum of
the index vectors of its neighbors across the corpus. Words are hashed into a fixed number of buckets, so the table
size is independent of the corpus and no word is out of vocabulary.
"""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from pedalcast.llm.batches import each_value, chunk_by_budget
from pedalcast.llm.frames import repartition_if_small, text_bytes

NUM_HASH_BUCKETS = 2**15
DIMENSIONS = 32
INDEX_VECTOR_SIGNS = (1, -1, 1, -1)
CONTEXT_WINDOW = 2
# Partial sums are merged in this many stripes (contiguous bucket ranges), each aggregated independently.
NUM_STRIPES = 256
STRIPE_SCHEMA = "stripe long, sums binary"
PORTION_BYTES = 4 * 2**20
NUM_FEATURES = 3 * DIMENSIONS + 3
# A word's shape preserves its length and symbols, and maps all other bytes to their character class.
WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


def learn_context_vectors(docs: DataFrame, seed: int) -> np.ndarray:
    """Compute each hash bucket's L2-normalized context vector over the whole corpus. Zero vectors stay zero.

    The sums are integers, so the result does not depend on row order or partitioning.
    """

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        nonzero_dims = _index_vector_dimensions(seed)
        sums = np.zeros((NUM_HASH_BUCKETS, DIMENSIONS), np.int64)
        for batch in batches:
            for start, stop in chunk_by_budget(
                pc.binary_length(batch[0]).to_numpy(), PORTION_BYTES
            ):
                sums += _context_sums(each_value(batch[0][start:stop]), nonzero_dims)
        stripes = sums.reshape(NUM_STRIPES, -1)
        nonzero_stripes = np.flatnonzero(stripes.any(axis=1))
        yield pa.record_batch(
            {
                "stripe": nonzero_stripes,
                "sums": pa.array(
                    [stripes[i].tobytes() for i in nonzero_stripes], pa.binary()
                ),
            }
        )

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(sums, np.int64)
            for batch in batches
            for sums in each_value(batch["sums"])
        )
        yield pa.record_batch({"stripe": [key[0].as_py()], "sums": [total.tobytes()]})

    partials_df = repartition_if_small(
        docs.select(text_bytes().alias("bytes"))
    ).mapInArrow(compute_partial_sums, STRIPE_SCHEMA)
    context_vectors = np.zeros((NUM_HASH_BUCKETS, DIMENSIONS))
    for stripe, sums in (
        partials_df.groupBy("stripe")
        .applyInArrow(merge_partial_sums, STRIPE_SCHEMA)
        .collect()
    ):
        context_vectors.reshape(NUM_STRIPES, -1)[stripe] = np.frombuffer(sums, np.int64)
    return (
        context_vectors
        / np.maximum(np.linalg.norm(context_vectors, axis=1, keepdims=True), 1)
    ).astype(np.float32)


class Pooler:
    """Pools word vectors into one feature vector per text.

    A word's vector is its context vector concatenated with the index vector of its shape, which helps with rare words.
    The features are the mean word vector, the standard deviation of the context vectors, and three measures of length
    and lexical diversity.
    """

    def __init__(self, context_vectors: np.ndarray, seed: int):
        self.moments = np.hstack([context_vectors, context_vectors**2])
        self.index_vectors = index_vectors(seed)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return a row of `NUM_FEATURES` values for each text, given as bytes. Texts without words get all zeros."""
        pooled = np.zeros((len(texts), NUM_FEATURES), np.float32)
        for row, text in zip(pooled, each_value(texts)):
            words = hash_words(text)
            if len(words):
                buckets, word_freqs = _term_frequencies(words)
                shape_buckets, shape_freqs = _term_frequencies(
                    hash_words(text.translate(WORD_SHAPE_TABLE))
                )
                mean, mean_square = (word_freqs @ self.moments[buckets]).reshape(2, -1)
                lexical_stats = [
                    np.log1p(len(words)),
                    np.log1p(len(buckets)),
                    len(buckets) / len(words),
                ]
                std = np.sqrt(np.maximum(mean_square - mean**2, 0))
                row[:] = np.concatenate(
                    [
                        mean,
                        shape_freqs @ self.index_vectors[shape_buckets],
                        std,
                        lexical_stats,
                    ]
                )
        return pooled


def hash_words(text: bytes) -> np.ndarray:
    return (
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64) % NUM_HASH_BUCKETS
    ).astype(np.int32)


def index_vectors(seed: int) -> np.ndarray:
    vectors = np.zeros((NUM_HASH_BUCKETS, DIMENSIONS), np.float32)
    np.put_along_axis(
        vectors, _index_vector_dimensions(seed), INDEX_VECTOR_SIGNS, axis=1
    )
    return vectors


def _index_vector_dimensions(seed: int) -> np.ndarray:
    """Return the dimensions in which each bucket's index vector holds `INDEX_VECTOR_SIGNS`."""
    return (
        np.random.default_rng(seed)
        .random((NUM_HASH_BUCKETS, DIMENSIONS))
        .argsort(axis=1)[:, : len(INDEX_VECTOR_SIGNS)]
    )


def _term_frequencies(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, counts = np.unique(buckets, return_counts=True)
    return distinct, counts.astype(np.float32) / len(buckets)


def _context_sums(texts: Iterable[bytes], nonzero_dims: np.ndarray) -> np.ndarray:
    # Pad with a sentinel bucket so no window spans two texts. Its sums go to an extra row and column, dropped below.
    padding = np.full(CONTEXT_WINDOW, NUM_HASH_BUCKETS)
    width = DIMENSIONS + 1
    words = np.concatenate(
        [part for text in texts for part in (hash_words(text), padding)]
    )
    row_offsets = words * width
    sums = np.zeros((NUM_HASH_BUCKETS + 1) * width, np.int64)
    for sign, dimensions in zip(INDEX_VECTOR_SIGNS, nonzero_dims.T):
        word_dims = np.append(dimensions, DIMENSIONS).astype(np.int8)[words]
        for distance in range(1, CONTEXT_WINDOW + 1):
            np.add.at(sums, row_offsets[distance:] + word_dims[:-distance], sign)
            np.add.at(sums, row_offsets[:-distance] + word_dims[distance:], sign)
    return sums.reshape(-1, width)[:NUM_HASH_BUCKETS, :DIMENSIONS]
