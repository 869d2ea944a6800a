"""Corpus jobs that run the operators with production settings on the Parquet tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm.bpe import encode_texts
from pedalcast.llm.conversation_repair import repair_conversations
from pedalcast.llm.exact_dedup import mark_exact_copies
from pedalcast.llm.fingerprints import count_near_duplicates, simhash
from pedalcast.llm.frames import repartition_if_small, text_bytes
from pedalcast.llm.line_dedup import delete_repeated_lines
from pedalcast.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from pedalcast.llm.near_dedup import group_near_copies
from pedalcast.llm.packing import pack, pack_and_assemble
from pedalcast.llm.quality import score_quality, train_quality_model
from pedalcast.llm.sharding import assign_shards
from pedalcast.llm.substring_dedup import RemovalConfig, compare_removals
from pedalcast.llm.tiles import to_hex
from pedalcast.llm.tokens import tokenize_into_pieces
from pedalcast.llm.url_filter import VOCABULARY, Rule, classify_urls, parse_vocabulary
from pedalcast.llm.whitening import fit_whitening, whiten
from pedalcast.session import limit_arrow_batch_size
from pedalcast.sources.folders import store

TOKENIZER_FILE_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 4096
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
MIN_QUALITY = 0.7
MIN_REPEAT_BYTES = 400
# 50 words at 4 bytes each (three letters and a space). A 50-word passage is rarely shorter.
PASSAGE_BYTES = 200
NUM_SHARDS = 16
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
WHITENED_COMPONENTS = 32


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read an input table and limit the session's Arrow batch size. Jobs, not operators, must set this limit."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE_NAME
    )


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize `docs` into pieces that fit in one sequence, each with its token `ids` and their checksum."""
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(tokenizer_dir),
        SEQUENCE_LENGTH,
        EOS_TOKEN_ID,
        by_word=True,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def mix_documents(sized_docs: DataFrame) -> DataFrame:
    """Build a data mixture the size of the corpus, cycling through source weights of 5, 2 and 1."""
    return mix_sources(
        sized_docs,
        assign_cyclic_weights(sized_docs, SOURCE_WEIGHTS),
        budget_share=1.0,
        max_epochs=MAX_EPOCHS,
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the `quality` labels that are not held out, and score all of `docs`."""
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return score_quality(docs, train_quality_model(docs, train_labels))


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the 4,096-token training sequences."""
    return pack(
        encode_documents(read_table(spark, data_dir), tokenizer_dir).drop("ids"),
        SEQUENCE_LENGTH,
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packed training sequences, each with its token ids and document start offsets."""
    return pack_and_assemble(
        encode_documents(read_table(spark, data_dir), tokenizer_dir), SEQUENCE_LENGTH
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture, including repeats."""
    mixed = mix_documents(
        store(
            read_table(spark, data_dir).select(
                "doc_id", "source", word_count().alias("size")
            )
        )
    )
    sampled_words = F.col("size") * F.col("copies")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def url_filtering(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule or term hits."""
    vocabulary = (
        parse_vocabulary(Path(vocabulary_file).read_text(encoding="utf-8"))
        if vocabulary_file
        else VOCABULARY
    )
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        URL_RULES,
        vocabulary,
    ).drop("url")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the document to keep in each group of exact duplicates, ignoring whitespace."""
    return mark_exact_copies(read_table(spark, data_dir))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return score_documents(docs, labels).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by repeated 400-byte substrings, and deduplicate its text.

    `text` is the deduplicated corpus, which keeps only the first occurrence of each repeated passage.
    """
    docs = read_table(spark, data_dir).select("doc_id", "text")
    remove_all = RemovalConfig(MIN_REPEAT_BYTES, keep_first=False)
    remove_later = RemovalConfig(PASSAGE_BYTES, whole_characters=True)
    return compare_removals(docs, every=remove_all, later=remove_later).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("every.kept")).alias("n_removed"),
        F.size("every.spans").cast("long").alias("n_spans"),
        F.sha2("every.kept", 256).alias("kept_sha256"),
        F.col("later.kept").cast("string").alias("text"),
        (F.col("n_bytes") - F.length("later.kept")).alias("n_later_removed"),
    )


def balanced_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards of nearly equal byte size, co-locating identical texts."""
    docs = read_table(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.unhex(F.sha2(text_bytes(), 256)).alias("digest"),
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(docs, NUM_SHARDS, F.col("size"), F.col("digest"))
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and count the lines deleted per document."""
    cleaned = delete_repeated_lines(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "text", F.size("deleted_lines").cast("long").alias("n_deleted_lines")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the number of other documents within Hamming distance 3."""
    docs = repartition_if_small(read_table(spark, data_dir).select("doc_id", "text"))
    fingerprints = store(
        docs.select("doc_id", simhash(F.col("text")).alias("fingerprint"))
    )
    return count_near_duplicates(fingerprints, MAX_HAMMING_DISTANCE).withColumn(
        "fingerprint", to_hex(F.col("fingerprint"))
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate group."""
    grouped = group_near_copies(
        read_table(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return grouped.withColumn("fingerprint", to_hex(F.col("fingerprint")))


def conversation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after a minimum-cost structural repair, with its faults and the edits made."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))


def bpe_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as BPE token ids."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return encode_texts(docs, resolve_tokenizer_path(tokenizer_dir)).drop("text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return encode_texts(
        docs, resolve_tokenizer_path(tokenizer_dir), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the top 32 principal components, scaled to unit variance."""
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return whiten(
        embeddings, fit_whitening(embeddings, max_components=WHITENED_COMPONENTS)
    ).drop("embedding")
