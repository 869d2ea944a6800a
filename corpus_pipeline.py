"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. Every stage processes full texts of
any length, treats null text as empty, and returns no rows for empty input. All but the last preserve the input
columns, regardless of their names or contents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm import queries
from pedalcast.llm.frames import WHITESPACE, carried, restore_columns
from pedalcast.llm.line_dedup import delete_repeated_lines
from pedalcast.llm.mixing import explode_copies, word_count
from pedalcast.llm.near_dedup import drop_near_duplicates
from pedalcast.llm.packing import pack
from pedalcast.sources.folders import Folder, scratch_scope, store
from pedalcast.sources.stored import ParquetTable


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose quality classifier score is at or above the threshold.

    The score depends only on the text, so duplicate rows get the same result and nulls in other columns have no effect.
    """
    labels = queries.read_table(spark, sf_dir, "labels")
    scored = queries.score_documents(docs.select(carried(), "doc_id", "text"), labels)
    return restore_columns(scored.filter(F.col("score") >= queries.MIN_QUALITY))


def delete_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left with only whitespace.

    Documents are ordered by id, nulls last, with ties broken by text hash. Duplicate rows count as one document and all
    get its result. Texts that were already null or blank are kept. `n_chars`, if present, is updated for changed texts.
    """
    without_text = carried().withField("text", F.lit("")).alias("carried")
    cleaned = delete_repeated_lines(docs.select(without_text, "doc_id", "text"))
    is_changed = F.size("deleted_lines") > 0
    row = F.col("carried").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_changed, F.length("text")).otherwise(F.col("carried.n_chars")),
        )
    return restore_columns(
        cleaned.filter(
            ~is_changed | F.col("text").rlike(f"[^{WHITESPACE}]")
        ).withColumn("carried", row)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of documents that are near-duplicates before or after line deduplication.

    The smallest id is kept, nulls last, with ties broken by text hash. Duplicate rows collapse to one, and all null and
    blank texts form one group. The original texts come from the `documents` table in `sf_dir`, if it exists.
    """
    original_docs = (
        queries.read_table(spark, sf_dir)
        if (Folder(spark, sf_dir) / "documents.parquet").exists()
        else None
    )
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE, original_docs
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of words. Copies keep their id.

    A null source is treated as a separate source and sorts last. Every row counts, including duplicates and null ids,
    and a row without words uses none of its source's budget. Sampling is seeded, so reruns are reproducible.
    """
    sized_docs = docs.select(carried(), "doc_id", "source", word_count().alias("size"))
    return restore_columns(explode_copies(queries.mix_documents(sized_docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its chunks into training sequences. The last column holds each chunk's token ids.

    Duplicate rows and rows with a null id are all packed. An empty text becomes just the end token, and a long text is
    split into several chunks. Chunks of equal length are packed in scan order. Other columns are dropped.
    """
    packed = pack(queries.encode_documents(docs), queries.SEQUENCE_LENGTH)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeats),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output as Parquet for the next stage.

    Once a stage has written its output, its scratch tables and the previous stage's output are released.
    """
    docs = queries.read_table(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        output_folder = Folder.scratch(spark)
        with scratch_scope():
            docs = store(stage(spark, docs, sf_dir), output_folder / name)
        if previous_folder:
            previous_folder.release()
        previous_folder = output_folder
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str, resume: bool = False
) -> DataFrame:
    """Run the pipeline, checkpointing each stage's output in `output_dir` as a table named after the stage.

    Existing checkpoints raise `FileExistsError` unless `resume` is set, in which case completed stages are read back
    instead of recomputed. Only resume an interrupted run over the same documents.
    """
    checkpoints = {
        name: ParquetTable(Folder(spark, output_dir) / name) for name, _ in STAGES
    }
    if not resume and any(table.exists() for table in checkpoints.values()):
        raise FileExistsError(
            f"{output_dir} holds the results of an earlier run; resume it or name a new folder"
        )
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope():
            docs = (
                checkpoints[name].read()
                if checkpoints[name].exists()
                else checkpoints[name].write(stage(spark, docs, sf_dir))
            )
    return docs
