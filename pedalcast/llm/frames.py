"""Table helpers that the corpus operators share."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NullType

from pedalcast.operators.joins import can_broadcast, skewed_lookup_join
from pedalcast.session import ARROW_BATCH_BYTES, get_task_count

# Tasks that hold batches of texts have little room for broadcast tables.
BROADCAST_BYTES = 32 * 2**20
WHITESPACE = " \t\n\x0b\x0c\r"
DOCUMENT_KEY_COLUMNS = ["place", "tag"]


def text_or_empty() -> Column:
    """The column `text`, with null read as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def document_id(docs: DataFrame) -> Column:
    """The column `doc_id` as a 64-bit number. Raises `TypeError` unless it has an integer type."""
    kind = docs.select("doc_id").schema[0].dataType
    if not isinstance(kind, IntegralType | NullType):
        raise TypeError(
            f"doc_id must be an integer, not {kind.simpleString()}; xxhash64 makes one of any other id"
        )
    return F.col("doc_id").cast("long")


def document_key(docs: DataFrame) -> list[Column]:
    """Two numbers, never null, that identify a document and order it by `doc_id`, nulls last.

    Rows with one id but different texts are different documents. Rows equal in both are the same document.
    """
    place = F.coalesce(document_id(docs), F.lit(2**63 - 1))
    return [place.alias("place"), F.xxhash64("doc_id", text_or_empty()).alias("tag")]


def repartition_if_small(texts: DataFrame) -> DataFrame:
    """Spread a table over the cores if the files behind it are too small to occupy them. This runs nothing."""
    sources = texts._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(
        int(str(sources.apply(at).stats().sizeInBytes()))
        for at in range(sources.size())
    )
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts.repartition(cores) if size <= cores * ARROW_BATCH_BYTES else texts


def carried() -> Column:
    """All columns of the caller's table in one, where no working column can clash with them."""
    return F.struct("*").alias("carried")


def restore_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """The `carried` columns followed by `results`, which replace any columns of the same names."""
    kept = [
        name
        for name in rows.schema["carried"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *(F.col("carried").getField(name).alias(name) for name in kept),
        *(value.alias(name) for name, value in results.items()),
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Whether `table` is measured to be small enough for a broadcast to tasks that hold texts."""
    return can_broadcast(table, BROADCAST_BYTES)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast if `table` is measured to fit one; otherwise its join is left to shuffle."""
    return F.broadcast(table) if is_broadcastable(table) else table


def skew_join_groups(
    rows: DataFrame, groups: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Give each row the columns of its group. A group whose `count` of rows is large is spread over tasks."""
    return skewed_lookup_join(
        rows, groups, key, how, BROADCAST_BYTES, key_counts=groups
    )


def select_one_row_per_document(docs: DataFrame, staying: DataFrame) -> DataFrame:
    """One row, with all its columns, of each document that `staying` lists with its key and `count` of rows."""
    keyed = docs.select(carried(), *document_key(docs))
    repeated = F.col("count") > 1
    single = keyed.join(
        broadcast_if_small(staying.filter(~repeated)), DOCUMENT_KEY_COLUMNS, "left_semi"
    )
    # Only the few rows that are there several times need to be brought together to pick one, in a second scan.
    if staying.filter(repeated).isEmpty():
        return restore_columns(single)
    picked = keyed.join(
        broadcast_if_small(staying.filter(repeated)), DOCUMENT_KEY_COLUMNS, "left_semi"
    ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
    return restore_columns(single.unionByName(picked))


def with_running_total(
    rows: DataFrame, by: Sequence[str], weight: Column, name: str
) -> DataFrame:
    """Add the sum of `weight` over the earlier rows of each group, in the order of `lot`, a 64-bit hash.

    Groups are cut into blocks of lots, each summed on its own and shifted by the blocks before it, so a group
    of any size is spread over all tasks. The `by` columns must not be null, and `rows` is read twice.
    """
    blocks = rows.withColumn(
        "block", F.floor(F.col("lot") / 2.0**64 * get_task_count(rows.sparkSession))
    )
    so_far = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shift = F.sum("block_total").over(so_far.partitionBy(*by).orderBy("block")) - F.col(
        "block_total"
    )
    totals = blocks.groupBy(*by, "block").agg(F.sum(weight).alias("block_total"))
    shifted = blocks.join(
        totals.select(*by, "block", shift.alias("block_shift")), [*by, "block"]
    )
    within = (
        F.sum(weight).over(so_far.partitionBy(*by, "block").orderBy("lot")) - weight
    )
    return shifted.select(*rows.columns, (F.col("block_shift") + within).alias(name))
